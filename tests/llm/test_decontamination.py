"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from sanatorio.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.samples import odd_texts, text_table


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, other in items:
        other = _words(other)
        for i in range(max(len(other) - 9, 1) if other else 0):
            window = other[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [200_000, 7])
def test_equals_direct_search(spark, block):
    rng = random.Random(4)
    draw = lambda n: " ".join(rng.choice(["Alpha", "beta,", "gamma", "É", "d9"]) for _ in range(n))
    items = [(1, draw(25)), (2, draw(10)), (3, "one two"), (4, None), (5, "?!"), (6, "Solo"), (1, draw(12)), (20, draw(9))]
    texts = odd_texts()[:-1] + [draw(40) for _ in range(10)] + ["x one. TWO y", "solo", "one", "the " + items[0][1]]
    texts += [items[0][1], items[1][1][:-3]]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = find_contamination(text_table(spark, texts), benchmark, block_windows=block).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == _expected(texts[r.doc_id], items), texts[r.doc_id]


def test_only_clean_rows_stay(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id bigint, text string")
    docs = text_table(spark, ["x a b c d e f g h i j y", "a b c d e f g h i", None])
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
