"""Removing passages that recur anywhere in the corpus, found by automata over words."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.key_filter import key_filter, may_hold, passes
from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, stored
from sanatorio.llm.winnowing import window_minima
from sanatorio.llm.words import Words, column_bytes, rolling, signed

WINDOW = 35
GRAM = 8
SLICE_BYTES = 1 << 20


def _grams(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows' starts, the gram each picks as its fingerprint, and all grams' hashes."""
    size = min(GRAM, window)
    grams = rolling(words.hashes, size)
    starts, picked = window_minima(grams, words.first, window - size + 1)
    fits = starts + window <= np.repeat(words.first[1:], words.counts)[starts]
    return starts[fits], picked[fits], grams


def _fingerprints(window: int, batch: pa.RecordBatch) -> dict | None:
    _, picked, grams = _grams(Words(*column_bytes(batch.column("text"))), window)
    return {"fingerprint": signed(grams[np.unique(picked)])} if len(picked) else None


def _candidates(window: int, shared, batch: pa.RecordBatch) -> dict | None:
    """Windows whose fingerprint occurs again, as far as the filter can tell."""
    words = Words(*column_bytes(batch.column("text")))
    starts, picked, grams = _grams(words, window)
    starts = starts[may_hold(shared.value, grams[picked])]
    if not len(starts):
        return None
    text = np.searchsorted(words.first, starts, "right") - 1
    return {"phrase": signed(rolling(words.hashes, window)[starts]), "doc_id": batch.column("doc_id").take(pa.array(text)),
            "start": (starts - words.first[text]).astype(np.int32)}


def _cover(starts: list[int], window: int) -> Iterator[int]:
    """Few of the recurring windows that together cover the same words."""
    end = -1
    for at, after in zip(starts, [*starts[1:], None]):
        # Needed unless the next window still touches what is covered so far.
        if after is None or after > max(end, at):
            if at + window > end:
                yield at
                end = at + window


def _removed(window: int, batch: pa.RecordBatch) -> dict:
    """Compile the recurring phrases of these texts into one automaton and run all texts through it."""
    words = Words(*column_bytes(batch.column("text")))
    _, symbols = np.unique(words.hashes, return_inverse=True)
    bounds = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for (a, _), starts in zip(bounds, batch.column("starts").to_pylist()):
        for at in _cover(sorted(starts or ()), window):
            automaton.add_word(tuple(symbols[a + at:a + at + window].tolist()), 1)
    change = np.zeros(len(symbols) + 1, np.int64)
    if len(automaton):
        automaton.make_automaton()
        for a, z in bounds:
            ends = np.fromiter((end for end, _ in automaton.iter(tuple(symbols[a:z].tolist()))), np.int64) + a + 1
            change[ends - window] += 1
            change[ends] -= 1
    gone = np.cumsum(change)[:-1] > 0
    data = words.data.tobytes()
    kept = [b" ".join([data[s:e] for s, e in zip(words.starts[a:z][stay].tolist(), words.ends[a:z][stay].tolist())])
            for a, z in bounds for stay in [~gone[a:z]]]
    return {"doc_id": batch.column("doc_id"), "n_words": words.counts,
            "n_removed": np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first]), "text": pa.array(kept, pa.binary()).cast(pa.string())}


def drop_recurring_phrases(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts anywhere else.

    All occurrences go, the first one too, and those within one text count.
    Each window picks a fingerprint; only windows whose fingerprint recurs are
    counted exactly.  What recurs is compiled into automata, one for each run
    of texts that a task handles, which find all occurrences there.  Gives the
    remaining words joined by single spaces; null and empty texts have none.
    Rows that repeat a text are occurrences of their own.
    """
    kind, texts = id_type(docs, id_col), keyed_text(docs, id_col, text_col)
    fingerprints = map_texts(texts, functools.partial(_fingerprints, window), "fingerprint bigint")
    again = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(again, F.col("fingerprint")))
    # Finding the candidates again costs less than storing them.
    windows = map_texts(texts, functools.partial(_candidates, window, shared), f"phrase bigint, doc_id {kind}, start int",
                        slice_bytes=SLICE_BYTES)
    recurring = windows.groupBy("phrase").agg(F.count("*").alias("n")).filter("n > 1").select("phrase")
    found = stored(windows.join(recurring, "phrase").groupBy(F.col("doc_id").alias("_id"))
                   .agg(F.sort_array(F.collect_set("start")).alias("starts")), "recurring-windows")
    # Texts without any recurring passage needn't be shuffled to meet their passages.
    hit = passes(key_filter(found, F.xxhash64("_id")), F.xxhash64("doc_id"))
    marked = (texts.filter(hit).join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
              .union(texts.filter(~hit).withColumn("starts", F.lit(None).cast("array<int>"))))
    return map_texts(marked, functools.partial(_removed, window), f"doc_id {kind}, n_words bigint, n_removed bigint, text string",
                     slice_bytes=SLICE_BYTES)


def recurring_phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 35 words that recur in the corpus."""
    return drop_recurring_phrases(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
