"""The corpus stages one after another on the small sample."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_all_that_is_left(spark, small_db):
    docs = spark.read.parquet(os.path.join(small_db, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_db).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_db).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_texts_in_unlearned_languages_go_and_others_stay(spark, small_db):
    docs = spark.read.parquet(os.path.join(small_db, "documents.parquet"))
    # Made-up sentences in Polish, Finnish and Russian, without a label.
    foreign = ["Każdego ranka stary rybak schodził do portu i patrzył na morze",
               "Joka aamu vanha kalastaja käveli satamaan ja katsoi merta",
               "Каждое утро старый рыбак спускался в порт и смотрел на море"]
    more = spark.createDataFrame([(-1 - i, t, None, "x", len(t)) for i, t in enumerate(foreign)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.union(more), small_db).collect()}
    assert kept == {r.doc_id for r in docs.filter(docs["text"].rlike(r"\p{L}")).collect()}


def test_languages_are_learned_from_every_labelled_text(spark, small_db):
    # A made-up text with so many copies that a sample of its language may miss it.
    docs = spark.range(12_000).selectExpr("id AS doc_id", "'the old boat left the harbour' AS text", "'en' AS lang")
    assert corpus_pipeline.keep_known_languages(spark, docs, small_db).count() == 12_000
