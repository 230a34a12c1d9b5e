"""Corpus preparation in stages, from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns of the documents table; the last returns their places in
the sequences.  ``folder`` holds the other tables, such as the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.decontamination import drop_contaminated
from sanatorio.llm.language import UNDETERMINED, identify_language, train, usual_fit
from sanatorio.llm.line_dedup import without_repeated_lines
from sanatorio.llm.near_duplicates import drop_near_duplicates
from sanatorio.llm.packing import pack_documents
from sanatorio.llm.tables import read, stored

MIN_LANGUAGE_SCORE = 0.5
# How far a text's log probability per character may lie below zero, as a multiple of its language's median.
MAX_MISFIT = 2.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that the labels name.

    The score compares only those languages with each other; a text in
    another one is told by how badly even the best of them fits.  Every
    labelled text counts, both for the languages and for their usual fit.
    """
    found = stored(identify_language(docs, train(docs, sample_texts=None), whole=True), "language-fit")
    usual = usual_fit(found)
    known = found.filter((found["lang_pred"] != UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE))
    judged = known.join(F.broadcast(usual), known["lang_pred"] == usual["lang"])
    return judged.filter(judged["fit"] >= MAX_MISFIT * judged["usual"]).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier document holds."""
    return without_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
