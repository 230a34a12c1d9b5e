"""Language-model scores of texts: corpus word counts and a subword lattice model."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.language import held_out
from sanatorio.llm.lattice import learn, pieces, word_log_probabilities
from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, stored
from sanatorio.llm.words import ASCII_LOWER, NON_SPACE, Words, column_bytes, signed, slices

FREQUENT_WORDS = 400_000
SMOOTHING = 0.1
_WORD_BYTES = 1 << 24


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct lower-cased words with their uses in training texts, combined over many texts."""
    keys, uses, names, held = [], [], [], 0

    def combined() -> pa.RecordBatch:
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(place, np.concatenate(uses), len(first)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"word": pa.concat_arrays(names).take(pa.array(first)), "n": total})

    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(*column_bytes(part.column("text")), NON_SPACE, ASCII_LOWER)
            if not len(words.hashes):
                continue
            key, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            training = part.column("doc_id").to_numpy(zero_copy_only=False)[words.owner]
            keys.append(key)
            uses.append(np.bincount(place, training, len(key)))
            names.append(pa.array([w.lower() for w in words.texts(first)], pa.binary()))
            held += names[-1].nbytes
            if held > _WORD_BYTES:
                yield combined()
                keys, uses, names, held = [], [], [], 0
    if keys:
        yield combined()


def _valued(tokenizer_dir: str | None, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's hash, count and log10 probability summed over its segmentations."""
    for batch in batches:
        words = batch.column("word")
        data, offsets = column_bytes(words)
        value = word_log_probabilities(pieces(tokenizer_dir), shared.value, words.to_pylist())[:, 0] / np.log(10)
        yield pa.RecordBatch.from_pydict({"key": signed(Words(data, offsets, NON_SPACE).hashes),
                                          "n": batch.column("n"), "value": value})


def _summed(shared, batch: pa.RecordBatch) -> dict:
    """Sums over each text's frequent words, and the hashes of its other words."""
    keys, known, base, value = shared.value
    words = Words(*column_bytes(batch.column("text")), NON_SPACE, ASCII_LOWER)
    hashes, owner, texts = signed(words.hashes), words.owner, batch.num_rows
    at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
    found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
    at, rest = at[found], np.concatenate(([0], np.cumsum(~found)))[words.first]
    total = lambda of: np.bincount(owner[found], of[at], texts).astype(float)
    return {"doc_id": batch.column("doc_id"), "n_tokens": words.counts + 1, "n_known": total(known).astype(np.int64),
            "base": total(base), "value": total(value),
            "rest": pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(hashes[~found]))}


def _frequent(words: DataFrame, limit: int) -> DataFrame:
    """The most frequent words: all those with at least some count, so chosen that ``limit`` holds."""
    level = F.floor(F.log2("n") * 8).cast("int")
    sizes = words.filter("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    least, held = None, 0
    for row in sizes:
        held += row["count"]
        if held > limit:
            break
        least = row["level"]
    return words.filter((F.col("n") > 0) & (level >= least) if least is not None else F.lit(False))


def score_texts(docs: DataFrame, training, tokenizer_dir: str | None = None, frequent_words: int = FREQUENT_WORDS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with models learned from the rows where the column ``training`` is true.

    ``base_score`` adds up smoothed log10 frequencies of the lower-cased
    words and of the text's end.  ``score`` is the log10 probability of the
    text under piece probabilities, over all segmentations.  Every word of the
    corpus is counted.  Scoring looks up the most frequent words, at most
    ``frequent_words``, in a table that all tasks hold, and joins the others
    to the word table.  A null or empty text is its end alone.  Repeated rows
    are scored each; without training rows all words are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(training, F.lit(False)).cast("double").alias("doc_id"),
                        F.col(f"`{text_col}`").alias("text"))
    ends = texts.filter("doc_id = 1").count()
    counts = stored(texts.mapInArrow(_counted, "word binary, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    spoken, distinct = counts.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tokens, kinds = spoken + ends, distinct + (ends > 0)

    model = learn(counts.filter("n > 0").select(F.lit(0).cast("bigint").alias("model"), "word", "n"), [ends],
                  tokenizer_dir)
    end_value = float(np.log10(max(1 - np.exp(model).sum(), 1e-12)))
    shared = spark.sparkContext.broadcast(model)
    words = stored(counts.mapInArrow(functools.partial(_valued, tokenizer_dir, shared),
                                     "key bigint, n bigint, value double"), "word-values")

    whole = SMOOTHING * (kinds + 1) + tokens
    frequency = lambda n: F.log10((n + F.lit(SMOOTHING)) / F.lit(whole))
    known = F.when(F.col("n") > 0, 1).otherwise(0)
    top = (_frequent(words, frequent_words).select("key", known.alias("known"), frequency(F.col("n")).alias("base"), "value")
           .toArrow().sort_by("key"))
    table = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in top.column_names))
    summed = map_texts(keyed_text(docs, id_col, text_col), functools.partial(_summed, table),
                       f"doc_id {id_type(docs, id_col)}, n_tokens bigint, n_known bigint, base double, value double, "
                       "rest array<bigint>")
    summed = stored(summed.withColumn("row", F.monotonically_increasing_id()), "text-sums")
    rest = (summed.select("row", F.explode("rest").alias("key")).join(words, "key")
            .groupBy(F.col("row").alias("_row")).agg(F.sum(known).alias("_known"), F.sum(frequency(F.col("n"))).alias("_base"),
                                                     F.sum("value").alias("_value")))
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return summed.join(rest, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "n_tokens", (add("n_known", "_known") + int(ends > 0)).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (add("base", "_base") + frequency(F.lit(ends))).alias("base_score"),
        (add("value", "_value") + F.lit(end_value)).alias("score"))


def likelihood_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    scored = score_texts(read(spark, folder, "documents"), ~held_out(0, 10))
    return scored.select("doc_id", held_out(0, 10).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
