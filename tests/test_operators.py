"""Generic operators: dense positions, ranking with ties, crosstabs, lookups, components."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sanatorio.operators.keys import dense_positions, lookup_unique
from sanatorio.operators.ranking import page, rank_within, top_k_with_ties
from sanatorio.operators.reshape import crosstab_keyed, crosstab_positional
from sanatorio.plans.quality import clusters_by_shared_keys


def test_dense_positions_are_gapless_and_ordered_for_any_partitioning(spark):
    ids = random.Random(1).sample(range(10**9), 500)
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    for parts in (1, 3, 7):
        got = sorted((r.k, r.p) for r in dense_positions(df.repartition(parts), ["k"], col="p", partitions=parts)
                     .collect())
        assert [p for _, p in got] == list(range(1, 501))


def test_top_k_keeps_ties_and_is_empty_below_k(spark):
    df = spark.createDataFrame([(c, n) for c, n in zip("abcde", [5, 4, 3, 3, 1])], "g string, n bigint")
    assert top_k_with_ties(df, "n", 3).count() == 4
    assert top_k_with_ties(df.limit(2), "n", 3).count() == 0


def test_rank_within_partitions(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (1, "c", 1), (2, "d", 9)], "y int, k string, v int")
    got = sorted((r.y, r.k, r.rango) for r in rank_within(df, ["y"], [F.desc("v")], 1).collect())
    assert got == [(1, "a", 1), (1, "b", 1), (2, "d", 1)]


def test_page_positions(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    got = [r.posicion for r in page(df, [F.desc("k")], 95, 10).orderBy("posicion").collect()]
    assert got == [96, 97, 98, 99, 100]


def test_crosstabs(spark):
    df = spark.createDataFrame([("x", 2, 4), ("x", 3, 1), ("y", None, 7)], "r string, c bigint, v bigint")
    pos = {r.r: tuple(r)[1:] for r in crosstab_positional(df, "r", "c", "v", ["a", "b", "c"]).collect()}
    key = {r.r: tuple(r)[1:] for r in crosstab_keyed(df, "r", "c", "v", [1, 2, 3], ["a", "b", "c"]).collect()}
    assert pos == {"x": (4, 1, None), "y": (7, None, None)}
    assert key == {"x": (None, 4, 1), "y": (None, None, None)}


def test_lookup_unique_counts(spark):
    table = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id bigint, k string")
    req = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string")
    got = {r.k: (r._n, r._id) for r in lookup_unique(req, table, ["k"], "id").collect()}
    assert got == {"a": (2, None), "b": (1, 3), "c": (0, None), None: (0, None)}


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(60), f"k{rnd.randrange(40)}") for _ in range(120)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if k in by_key:
            a, b = find(by_key[k]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = n
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r.node: r.component for r in clusters_by_shared_keys(df, "node", "key").collect()}
    multi = {n for n, k in edges if sum(1 for m, j in set(edges) if j == k) >= 2}
    assert got == {n: find(n) for n in multi}


def test_running_max_carries_across_buckets(spark):
    from sanatorio.operators.keys import running_max
    rnd = random.Random(3)
    vals = [rnd.choice([None, rnd.randrange(100)]) for _ in range(60)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(vals)], "pos bigint, v int")
    got = {r.pos: r.m for r in running_max(df, "pos", F.col("v"), "m", bucket_rows=7).collect()}
    best, want = None, {}
    for i, v in enumerate(vals):
        if v is not None:
            best = v if best is None else max(best, v)
        want[i + 1] = best
    assert got == want


def test_number_within_groups_matches_row_number(spark):
    from sanatorio.operators.keys import number_within_groups
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3, None]), i) for i in range(80)]
    df = spark.createDataFrame(rows, "g bigint, k bigint")
    got = {r.k: r.n for r in number_within_groups(df, ["g"], ["k"], "n", bucket_rows=5).collect()}
    seen, want = {}, {}
    for g, k in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1])):
        seen[g] = seen.get(g, 0) + 1
        want[k] = seen[g]
    assert got == want


def test_running_sums_match_cumulative_sums(spark):
    from sanatorio.operators.keys import running_sums
    rnd = random.Random(11)
    rows = [(k, rnd.choice([0, 1]), rnd.randrange(5)) for k in rnd.sample(range(10**6), 300)]
    df = spark.createDataFrame(rows, "k bigint, a int, b int")
    got = {r.k: (r.a_acum, r.b_acum) for r in running_sums(df.repartition(5), ["k"], ["a", "b"]).collect()}
    sa = sb = 0
    want = {}
    for k, a, b in sorted(rows):
        sa, sb = sa + a, sb + b
        want[k] = (sa, sb)
    assert got == want


def test_connected_components_long_chain(spark):
    # A made-up chain of 300 nodes, each sharing one key with the next.
    edges = [(i, f"k{i}") for i in range(300)] + [(i + 1, f"k{i}") for i in range(299)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r.node: r.component for r in clusters_by_shared_keys(df, "node", "key").collect()}
    assert got == {i: 0 for i in range(300)}
