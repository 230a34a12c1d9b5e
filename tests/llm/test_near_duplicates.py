"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from sanatorio.llm.near_duplicates import _differences, _links_apart, drop_near_duplicates, group_near_duplicates
from tests.llm.samples import odd_texts, text_table


def _expected(texts, size, percent):
    sets = []
    for t in texts:
        w = [x.lower() for x in (t or "").encode().split()]
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= percent * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = odd_texts()[:-1]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 300))]
        family = [words]
        for _ in range(rng.randrange(16)):
            copy = list(rng.choice(family))
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            family.append(copy)
        texts += [" ".join(w) for w in family]
    rng.shuffle(texts)
    docs = text_table(spark, texts)
    want = _expected(texts, size, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, size, percent).collect()}
    assert got == want
    kept = drop_near_duplicates(docs, size, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, g) in want.items() if i == g)


@pytest.mark.parametrize("percent", [80, 85])
def test_members_apart_from_the_centre_find_all_their_links(spark, percent):
    rng = random.Random(percent)
    family = [set(range(100))]
    for _ in range(250):
        copy = set(family[0] if rng.random() < 0.4 else rng.choice(family))
        for _ in range(rng.randrange(12)):
            if rng.random() < 0.7:
                copy.discard(rng.randrange(100))
            if rng.random() < 0.6:
                copy.add(100 + rng.randrange(60))
        family.append(copy)

    def similar(a, b):
        return 100 * len(family[a] & family[b]) >= percent * len(family[a] | family[b])

    near = {i for i in range(len(family)) if similar(i, 0)}
    want = {(a, b) for b in range(1, len(family)) for a in range(1, b) if similar(a, b) and not {a, b} <= near}
    assert any(family[a] - family[0] and {a, b}.isdisjoint(near) for a, b in want)
    sets = spark.createDataFrame([(i, list(s)) for i, s in enumerate(family)], "node bigint, shingles array<bigint>")
    groups = spark.createDataFrame([(0, i, len(s), 0 if i in near else i, i not in near) for i, s in enumerate(family) if i],
                                   "centre bigint, node bigint, n bigint, component bigint, apart boolean")
    got = {tuple(sorted(row)) for row in _links_apart(_differences(groups, sets), percent).collect()}
    assert got == want


def test_empty_table(spark):
    assert group_near_duplicates(text_table(spark, [])).count() == 0
