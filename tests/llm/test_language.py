"""Piece lattices against listing all segmentations, and language accuracy on held-out texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sanatorio.llm.language import held_out, identify_language, language_report, train, usual_fit
from sanatorio.llm.lattice import Lattice, pieces, word_log_probabilities
from tests.llm.samples import odd_texts, text_table


def _all_ways(vocabulary, text, weights):
    if not text:
        return 1.0
    return sum(np.exp(weights[value >> 8]) * _all_ways(vocabulary, text[size:], weights)
               for size in range(1, len(text) + 1)
               if (value := vocabulary.automaton.get(text[:size], None)) is not None)


def test_forward_sums_all_segmentations():
    vocabulary = pieces(None)
    model = np.log(np.stack([vocabulary.prior, np.roll(vocabulary.prior, 7)], 1))
    words = [b"the", b"x", "año".encode(), b"nation", b"\xff#"]
    got = word_log_probabilities(vocabulary, model, words)
    for word, row in zip(words, got):
        for k in (0, 1):
            assert np.exp(row[k]) == pytest.approx(_all_ways(vocabulary, " " + word.decode("latin-1"), model[:, k]))


def test_forward_and_backward_agree():
    vocabulary = pieces(None)
    lattice = Lattice(vocabulary, [b"internationally", b"z", b"q" * 300])
    weights = np.log(vocabulary.prior)[lattice.piece][:, None]
    assert np.allclose(lattice.forward(weights)[lattice.last], lattice.backward(weights)[lattice.first])


def test_held_out_accuracy(spark, small_db):
    docs = spark.read.parquet(os.path.join(small_db, "documents.parquet"))
    rows = language_report(spark, small_db).filter("held_out").join(docs, "doc_id").filter("lang IS NOT NULL").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_odd_texts(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(1, "the house is on the hill", "en"), (2, "das Haus steht auf dem Berg", "de"),
                                  (3, None, "fr"), (4, "x", None)], "doc_id bigint, text string, lang string")
    model = train(docs)
    assert model[0] == ["de", "en"]
    rows = identify_language(text_table(spark, texts), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= r.score <= 1
    untrained = identify_language(docs, train(docs.limit(0))).collect()
    assert {r.lang_pred for r in untrained} == {"und"}
    assert docs.filter(held_out(0, 1)).count() == 4


def test_usual_fit_is_the_median_of_all_labelled_texts(spark):
    fits = {"de": [-1.5, -1.25, -4.0], "en": [-2.0, -1.0, -1.0, -3.0, -1.5, None], "fr": [None], None: [-9.0]}
    found = spark.createDataFrame([((k,), x) for k, v in fits.items() for x in v], "row struct<lang: string>, fit double")
    assert {r.lang: r.usual for r in usual_fit(found.repartition(3)).collect()} == {"de": -1.5, "en": -1.5}


def test_training_without_a_sample_counts_every_text(spark):
    # Copies of one text are in a sample together or not at all; this one is not.
    docs = spark.range(12_000).selectExpr("id AS doc_id", "'the old boat left the harbour' AS text", "'en' AS lang")
    vocabulary = pieces(None)
    words = [b"harbour", b"boat"]
    unlearned, learned = (word_log_probabilities(vocabulary, train(docs, sample_texts=n)[1], words) for n in (3000, None))
    assert (learned > unlearned + 3).all()
