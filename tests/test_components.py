"""Connected components against a union-find in plain Python."""

from __future__ import annotations

import random

from sanatorio.operators.components import connected_components


def _expected(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def _found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_chains_in_any_order(spark):
    names = list(range(300))
    random.Random(2).shuffle(names)
    for order in (range(300, 0, -1), names):
        links = list(zip(list(order)[:-1], list(order)[1:]))
        assert _found(spark, links) == _expected(links)


def test_random_links_nulls_and_loops(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(5, None), (None, None), (7, 7), (900, 900)]
    assert _found(spark, links) == _expected(links)
    assert _found(spark, []) == {}
