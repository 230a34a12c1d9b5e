"""Language identification by unigram pieces, summed over all segmentations."""

from __future__ import annotations

import functools
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.lattice import known_words, learn
from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, row_type, stored
from sanatorio.llm.words import Words, byte_class, column_bytes
from sanatorio.operators.keys import dense_positions

SAMPLE_TEXTS = 3000
UNDETERMINED = "und"
# Runs of ASCII letters and of anything that is not ASCII.
LETTERS = byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_CHARACTER = ~byte_class(range(0x80, 0xC0))  # every UTF-8 byte but continuations


def _count(batch: pa.RecordBatch) -> dict | None:
    words = Words(*column_bytes(batch.column("text")), LETTERS)
    if not len(words.hashes):
        return None
    names, place = words.distinct()
    model = batch.column("doc_id").to_numpy(zero_copy_only=False)[words.owner]
    pair, n = np.unique(model * len(names) + place, return_counts=True)
    return {"model": pair // len(names), "word": pa.array(names, pa.binary()).take(pa.array(pair % len(names))), "n": n}


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
          sample_texts: int | None = SAMPLE_TEXTS, tokenizer_dir: str | None = None) -> tuple[list[str], np.ndarray]:
    """Learn piece probabilities for each language named in ``docs``.

    About ``sample_texts`` whole texts of each language are used, or all if
    there are fewer; a hash of the text picks them.  None uses every text.
    """
    named = docs.select(F.col(f"`{lang_col}`").alias("lang"), F.lower(F.col(f"`{text_col}`")).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, 0))
    if sample_texts is not None:
        share = F.create_map(*[F.lit(x) for k in languages for x in (k, sample_texts / sizes[k])])
        named = named.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        sizes = {k: min(n, sample_texts) for k, n in sizes.items()}
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    counted = map_texts(named.select(number[F.col("lang")].cast("bigint").alias("doc_id"), "text"), _count,
                        "model bigint, word binary, n bigint")
    words = stored(counted.groupBy("model", "word").agg(F.sum("n").alias("n")), "language-words")
    return languages, learn(words, [sizes[k] for k in languages], tokenizer_dir)


def _predict(tokenizer_dir: str | None, shared, batch: pa.RecordBatch) -> dict:
    name, (languages, model) = shared.value
    lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
    if languages:
        words = Words(*column_bytes(batch.column("text")), LETTERS)
        by_word = known_words(name, tokenizer_dir, model).look_up(words)
        total = np.stack([np.bincount(words.owner, by_word[:, k], batch.num_rows) for k in range(len(languages))], 1)
        odds = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        score = np.where(lettered, odds.max(1) / odds.sum(1), 0.0)
        characters = np.concatenate(([0], np.cumsum(_CHARACTER[words.data], dtype=np.int64)))
        length = np.bincount(words.owner, characters[words.ends] - characters[words.starts] + 1, batch.num_rows)
        fit = total.max(1) / np.maximum(length, 1)
        names = pa.array(languages, pa.string()).take(pa.array(best))
    else:
        score, fit = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
        names = pa.nulls(batch.num_rows, pa.string())
        lettered = np.zeros(batch.num_rows, bool)
    return {"doc_id": batch.column("doc_id"), "lang_pred": pc.if_else(pa.array(lettered), names, UNDETERMINED),
            "score": score, "fit": pa.array(fit, mask=~lettered)}


def identify_language(docs: DataFrame, model: tuple[list[str], np.ndarray], tokenizer_dir: str | None = None,
                      whole: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of every whole text and its probability among those learned.

    A null text, a text without any letter and every text when no language
    was learned get ``und`` with score 0.  ``fit`` is the log probability per
    character under that language, null for ``und``; unlike the score it
    is low for a language that was not learned.  Repeated rows are judged each.
    ``whole`` adds the row itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, model))
    texts = keyed_text(docs, id_col, text_col, whole).withColumns({
        "lettered": F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), "text": F.lower("text")})
    return map_texts(texts, functools.partial(_predict, tokenizer_dir, shared),
                     f"doc_id {id_type(docs, id_col)}, lang_pred string, score double, fit double" + row_type(docs, whole))


def usual_fit(found: DataFrame, lang_col: str = "lang") -> DataFrame:
    """The median ``fit`` of all texts with each label, as ``lang`` and ``usual``.

    ``found`` comes from ``identify_language`` with whole rows.  The values
    are numbered in one order over all tasks, so that none has to hold those
    of a whole language.
    """
    fits = found.select(F.col("row").getField(lang_col).alias("lang"), "fit").dropna()
    placed = dense_positions(fits, ["lang", "fit"], "place")
    ends = placed.groupBy("lang").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # The one or two places in the middle.
    middle = F.abs(2 * F.col("place") - F.col("first") - F.col("last")) <= 1
    return placed.join(F.broadcast(ends), "lang").filter(middle).groupBy("lang").agg(F.avg("fit").alias("usual"))


def held_out(fold: int, of: int, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the part kept from training, by a checksum of its key."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(of)) == fold


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a label."""
    docs = read(spark, folder, "documents")
    found = identify_language(docs, train(docs.filter(~held_out(2, 4))))
    return found.select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
