"""Repetition rules against counting every window directly."""

from __future__ import annotations

import random

import numpy as np

from sanatorio.llm.repetition import judge_repetition, suffix_array
from tests.llm.samples import odd_texts, text_table


def _expected(text):
    text = text or ""
    words = [w for w in text.encode().split()]
    seen, hit = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            hit.update(i + k for i in starts for k in range(5))
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(hit), len(words) < 10 or 100 * len(hit) > 20 * len(words))


def test_measures_equal_direct_counts(spark):
    rng = random.Random(3)
    texts = odd_texts() + ["".join(rng.choice(["a ", "b ", "c\n", "é ", "a b c d e f "]) for _ in range(rng.randrange(80)))
                           for _ in range(60)]
    rows = judge_repetition(text_table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == _expected(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_suffixes_are_sorted_within_owners():
    rng = np.random.RandomState(5)
    symbols = rng.randint(0, 3, 300).astype(np.uint64)
    owner = np.sort(rng.randint(0, 5, 300))
    order, lcp = suffix_array(symbols, owner)
    ends = np.searchsorted(owner, owner, "right")
    for j in range(299):
        a, b = order[j], order[j + 1]
        same = 0
        while owner[a] == owner[b] and a + same < ends[a] and b + same < ends[b] and symbols[a + same] == symbols[b + same]:
            same += 1
        assert lcp[j] == same


def test_long_repeat_is_dropped_and_clean_text_kept(spark):
    words = [f"w{i}" for i in range(3000)]
    clean = " ".join(words)
    twice = " ".join(words[:300] + ["x"] + words)
    rows = {r.doc_id: r for r in judge_repetition(text_table(spark, [clean, twice])).collect()}
    assert rows[0].kept and not rows[1].kept and rows[1].longest_repeat == 300 and not rows[1].base_failed


def test_each_limit_on_long_repeats_decides_alone(spark):
    words = [f"w{i}" for i in range(3000)]
    clean = " ".join(words[:300] + ["x"] + words[:10])
    many = " ".join(words[:800] + [w for k in range(0, 60, 12) for w in [f"x{k}", *words[k:k + 12]]])
    passage = " ".join(words[:2000] + ["x"] + words[:100])
    rows = {r.doc_id: r for r in judge_repetition(text_table(spark, [clean, many, passage])).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert rows[0].kept and rows[0].longest_repeat == 10
    assert not rows[1].kept and rows[1].longest_repeat == 12 and 0.1 < rows[1].long_repeat_share < 0.2
    assert not rows[2].kept and rows[2].longest_repeat == 100 and rows[2].long_repeat_share < 0.1


def test_empty_table(spark):
    assert judge_repetition(text_table(spark, [])).count() == 0
