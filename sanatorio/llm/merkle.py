"""Merkle manifests of a table: digests per row, per group and for the whole table, with each row's proof.

Rows are ranked within their group.  The digits of a rank, to the base of
the fanout, are the row's way down its group's tree, so grouping by all but
the last digit collects siblings, and so on: each grouping nests the nodes of
the one before.  This happens within blocks of a fixed number of rows.  The
blocks' own digests are the rows of the next pass, which is that many times
smaller.  Proofs are read off the nested nodes on the way back, so only
blocks are ever joined, never rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanatorio.llm.tables import stored
from sanatorio.operators.keys import dense_positions

FANOUT = 8
# A block is a subtree of FANOUT ** LEVELS rows.
LEVELS = 3
BLOCK = FANOUT ** LEVELS
PATH = "array<struct<place:int,others:array<string>>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of values written one after the other: UTF-8 length, colon and text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    def parent(node: Column, step: Column) -> Column:
        before = F.slice(step["others"], F.lit(1), step["place"])
        after = F.slice(step["others"], step["place"] + 1, F.lit(FANOUT))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(path, leaf, parent)


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes (tree, at, n, digest, item), with the tree over them nested in ``kids``.

    ``n`` is the number of nodes in the whole tree; a level that has only one
    node left passes its digest on unchanged.
    """
    digits = [F.pmod(F.floor(F.col("at") / FANOUT ** k), F.lit(FANOUT)).cast("int").alias(f"d{k}") for k in range(LEVELS)]
    rows = nodes.select("tree", "n", F.floor(F.col("at") / BLOCK).alias("block"), *digits, "digest",
                        F.col("item").alias("below")).repartition("tree", "block")
    for level in range(LEVELS):
        keys = ["tree", "block", "n", *[f"d{k}" for k in range(level + 1, LEVELS)]]
        kid = F.struct(F.col(f"d{level}").alias("place"), "digest", "below")
        rows = rows.groupBy(keys).agg(F.array_sort(F.collect_list(kid)).alias("below"))
        joined = F.sha2(F.array_join(F.col("below.digest"), ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("n") > FANOUT ** level, joined).otherwise(F.col("below")[0]["digest"]))
    return rows.select("tree", "block", "n", "digest", F.col("below").alias("kids"))


def _unrolled(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes of blocks again, each with its siblings on all levels put before the block's ``path``."""
    rows = blocks.select("tree", "n", "path", F.col("block").alias("at"), "kids", *carried)
    for level in reversed(range(LEVELS)):
        rows = rows.select("tree", "n", "path", "at", *carried, F.col("kids.digest").alias("run"),
                           F.posexplode("kids").alias("place", "kid"))
        step = F.struct("place", F.filter("run", lambda _, i: i != F.col("place")).alias("others"))
        path = F.when(F.col("n") > FANOUT ** level, F.concat(F.array(step), "path")).otherwise(F.col("path"))
        rows = rows.select("tree", "n", path.alias("path"), (F.col("at") * FANOUT + F.col("place")).alias("at"), *carried,
                           F.col("kid.digest").alias("digest"), F.col("kid.below").alias("kids"))
    return rows.withColumnRenamed("kids", "item")


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks and so on, until each tree is down to one."""
    passes = []
    while True:
        passes.append(stored(_rolled_up(nodes), "digest-blocks"))
        upper = F.ceil(F.col("n") / BLOCK)
        if (passes[-1].agg(F.max(upper)).first()[0] or 0) <= 1:
            return passes
        nodes = passes[-1].select("tree", F.col("block").alias("at"), upper.alias("n"), "digest", F.lit(None).cast("int").alias("item"))


def _proved(passes: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes of the first pass with proofs that start from those of the trees' tops."""
    above = tops.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(passes):
        found = _unrolled(blocks.drop("digest").join(above, ["tree", "block"]), carried)
        above = found.select("tree", F.col("at").alias("block"), "path", *carried)
    return found


def manifest(rows: DataFrame, fields: list[str], group: str, key: str = "doc_id",
             received: Mapping[str, str] | None = None) -> DataFrame:
    """Digests and proofs of every row, which show later whether a row is still the published one.

    ``leaf`` is the digest of the row's ``fields``.  In each group, leaves are
    ordered by key; every eight neighbours become the digest of their digests
    until one is left, the group's ``subroot``.  Subroots, ordered by group,
    lead to ``root`` in the same way.  ``path`` holds the siblings on each
    level from the leaf up, and the row's place among them.

    ``received`` names columns with values to check in place of some fields;
    ``received_leaf`` is then the digest with these.

    Null groups form the first group, and null keys come first in theirs.
    Rows that repeat a key are leaves of their own, ordered by digest.  An
    empty table gives no rows.  Other columns are ignored, whatever their names.
    """
    def digest(names: Mapping[str, str]) -> Column:
        return row_digest([F.col(f"`{names.get(f, f)}`") for f in fields])

    leaves = stored(rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"), digest({}).alias("leaf"),
                                (digest(received) if received else F.lit(None).cast("string")).alias("received")), "leaves")
    numbered = dense_positions(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("leaf")], col="_at", start=0)
    groups = numbered.groupBy("group").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    groups = dense_positions(groups, [F.asc_nulls_first("group")], col="tree", start=0).withColumnRenamed("group", "_group")
    placed = numbered.join(groups, numbered["group"].eqNullSafe(groups["_group"]))
    passes = _passes(placed.select("tree", (F.col("_at") - F.col("first")).alias("at"), "n", F.col("leaf").alias("digest"),
                                   F.struct("key", "received").alias("item")))

    subroots = passes[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(groups.count()).alias("n"),
                                 "digest", F.lit(None).cast("int").alias("item"))
    upper = _passes(subroots)
    root = upper[-1].select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    tops = _proved(upper, root, ["root"]).select(F.col("at").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    found = _proved(passes, tops, ["root", "subroot"])
    return found.select(F.col("item.key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path",
                        *[F.col("item.received").alias("received_leaf")] * bool(received))


def verification(proofs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Whether each received row still leads to the published root, from a manifest with ``received``."""
    siblings = F.array_join(F.flatten(F.col("path.others")), "")
    checked = proofs.withColumn("folded_root", folded(F.col("received_leaf"), F.col("path")))
    return checked.select(key, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
