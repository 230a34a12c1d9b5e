"""Text scores against counting words in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sanatorio.llm.likelihood import score_texts
from tests.llm.samples import odd_texts, text_table


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_base_score_equals_direct_count(spark, frequent):
    rng = random.Random(1)
    texts = odd_texts()[:4] + odd_texts()[5:] + [" ".join(rng.choice(["The", "the", "Él", "cat", "sat\n", "x1"])
                                                          for _ in range(30)) for _ in range(20)]
    train = [t for i, t in enumerate(texts) if i % 3]
    count = Counter(w for t in train for w in _tokens(t))
    whole = sum(count.values())
    rows = score_texts(text_table(spark, texts), F.col("doc_id") % 3 != 0, frequent_words=frequent).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = _tokens(texts[r.doc_id])
        base = sum(math.log10((count[w] + 0.1) / (whole + 0.1 * (len(count) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), whole)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_model_prefers_text_like_its_training(spark):
    train = ["the old house on the hill is white"] * 20
    docs = text_table(spark, train + ["the house is old", "zqx vvk jjw qpz"])
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 20).collect()}
    assert scores[20] > scores[21] + 5


def test_nothing_to_learn_from(spark):
    rows = score_texts(text_table(spark, ["a b", None]), F.lit(False)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.base_score) and math.isfinite(r.score) for r in rows)
    assert score_texts(text_table(spark, []), F.lit(True)).count() == 0
