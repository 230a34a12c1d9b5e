"""Recurring passages against counting every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sanatorio.llm.phrases import drop_recurring_phrases
from tests.llm.samples import odd_texts, text_table


def _expected(texts, size):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if count[tuple(w[i:i + size])] > 1 for k in range(size)}
        yield len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


@pytest.mark.parametrize("window", [4, 35])
def test_equals_counting_all_windows(spark, window):
    rng = random.Random(window)
    passages = [" ".join(f"w{rng.randrange(40)}" for _ in range(rng.randrange(2 * window))) for _ in range(25)]
    texts = odd_texts() + [" \n".join(rng.choice(passages) if rng.random() < .7 else f"u{rng.randrange(10**6)}"
                                      for _ in range(rng.randrange(9))) for _ in range(60)]
    rows = {r.doc_id: tuple(r)[1:] for r in drop_recurring_phrases(text_table(spark, texts), window).collect()}
    for i, want in enumerate(_expected(texts, window)):
        assert rows[i] == want, texts[i]


def test_empty_table(spark):
    assert drop_recurring_phrases(text_table(spark, [])).count() == 0
