"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, stored
from sanatorio.llm.words import ASCII_LOWER, NON_SPACE, Words, column_bytes, mix, rolling, signed
from sanatorio.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A pair at 80 % shares at least one of 40 bands of 7 values with probability 0.9999.
BANDS, ROWS = 40, 7
SLOTS = 1 << 20
_ROWS_AT_ONCE = 4096


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The two permutations of the slots; the second as all its windows of one signature's length."""
    draw = np.random.RandomState(71)
    first, second = draw.permutation(SLOTS), draw.permutation(SLOTS).astype(np.int32)
    circle = np.concatenate([second, second[:BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(circle, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinate k is the least value of the second permutation, shifted by k, over the permuted shingles."""
    first, shifted = _permutations()
    slots = first[shingles >> np.uint64(44)]
    return np.minimum.reduce([shifted[slots[at:at + _ROWS_AT_ONCE]].min(0) for at in range(0, len(slots), _ROWS_AT_ONCE)])


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per text; a shorter text is one shingle."""
    rolled, sets = rolling(words.hashes, size), []
    for a, z in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        sets.append(np.unique(rolled[a:z - size + 1]) if z - a >= size else rolling(words.hashes[a:z], z - a)[:z > a])
    return sets


def _set_key(shingles: np.ndarray) -> list[int]:
    """128 bits that name a set."""
    return signed(np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5BD1E995)).sum()], np.uint64)).tolist()


def _sketch(size: int, batch: pa.RecordBatch) -> dict:
    sets = shingle_sets(Words(*column_bytes(batch.column("text")), NON_SPACE, ASCII_LOWER), size)
    # Each coordinate is scrambled with its number before a band's are added up.
    place = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(32)
    bands = [signed(mix(signature(s).astype(np.uint64) | place).reshape(BANDS, ROWS).sum(1)) if len(s) else None for s in sets]
    return {"doc_id": batch.column("doc_id"), "n": [len(s) for s in sets],
            "key": pa.array([_set_key(s) for s in sets], pa.list_(pa.int64())), "bands": pa.array(bands, pa.list_(pa.int64()))}


def _sets(size: int, batch: pa.RecordBatch) -> dict | None:
    """The shingles of the rows whose set is the wanted one."""
    sets = shingle_sets(Words(*column_bytes(batch.column("text")), NON_SPACE, ASCII_LOWER), size)
    wanted = batch.column("key").to_pylist()
    keep = [i for i, s in enumerate(sets) if _set_key(s) == wanted[i]]
    if not keep:
        return None
    return {"node": batch.column("doc_id").take(pa.array(keep)),
            "shingles": pa.array([signed(sets[i]) for i in keep], pa.list_(pa.int64()))}


def _reaches(common: Column, a: str, b: str, percent: int) -> Column:
    """Whether sets of the sizes in columns ``a`` and ``b`` are similar enough with so many in common."""
    return 100 * common >= percent * (F.col(a) + F.col(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _differences(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """What each member of a group has beyond the group's centre, and what it lacks."""
    own = sets.select("node", F.col("shingles").alias("x"))
    central = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("y"))
    return (groups.join(own, "node").join(central, "centre")
            .withColumn("added", F.array_sort(F.array_except("x", "y")))
            .withColumn("missing", F.array_sort(F.array_except("y", "x")))
            .withColumn("n_added", F.size("added")).withColumn("n_missing", F.size("missing")).drop("x", "y"))


def _links_apart(differences: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of members that aren't similar to their group's centre.

    Sets a and b differ in what their differences from the centre don't have
    in common.  When a differs too much from the centre to be linked with it, a
    link with b needs a certain number of common differences.  Those of each
    member are put in order, the ones that fewest members share first, so the
    first common one lies early in b's.  Members are joined on such differences
    alone; what a whole branch of copies has in common comes last and joins none.
    """
    own, other = 100 + percent, 100 - percent
    size = F.col("n_added") + F.col("n_missing")
    shared = ["centre", "node", "n", "component", "apart", "size"]
    sized = differences.withColumn("size", size)
    parts = sized.select(*shared, F.lit(True).alias("is_added"), F.explode("added").alias("shingle")).union(
        sized.select(*shared, F.lit(False).alias("is_added"), F.explode("missing").alias("shingle")))
    key = ["centre", "is_added", "shingle"]
    mixed = (parts.groupBy(key).agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"),
                                    F.max("apart").alias("any")).filter("low < high AND any").select(*key, "members"))
    # What can still be common from this difference on.
    onwards = (Window.partitionBy("centre", "node").orderBy(F.desc("members"), "is_added", "shingle")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    central = differences.select("centre", (F.col("n") - F.col("n_added") + F.col("n_missing")).alias("m")).distinct()
    parts = stored(parts.join(mixed, key).withColumn("rest", F.count("*").over(onwards)).join(central, "centre"), "differences-by-shingle")

    early = parts.filter(2 * own * F.col("rest") > own * F.col("size") + other * (F.col("m") - F.col("n")))
    x = parts.filter("apart").select(*key, *[F.col(c).alias(f"{c}_a") for c in [*shared[1:], "rest"]])
    y = early.select(*key, *[F.col(c).alias(f"{c}_b") for c in [*shared[1:], "rest"]])
    needed = own * (F.col("size_a") + F.col("size_b")) - other * (F.col("n_a") + F.col("n_b"))
    pairs = x.join(y, key).filter((F.col("component_a") != F.col("component_b"))
                                  & (~F.col("apart_b") | (F.col("node_a") < F.col("node_b")))
                                  & (2 * own * F.least("rest_a", "rest_b") >= needed))
    pairs = pairs.select("centre", F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()

    sides = [differences.select("centre", F.col("node").alias(side), F.col("n").alias(f"n_{side}"), size.alias(f"size_{side}"),
                                F.col("added").alias(f"added_{side}"), F.col("missing").alias(f"missing_{side}")) for side in "ab"]
    both = pairs.join(sides[0], ["centre", "a"]).join(sides[1], ["centre", "b"])
    common = F.size(F.array_intersect("added_a", "added_b")) + F.size(F.array_intersect("missing_a", "missing_b"))
    return both.filter(own * (F.col("size_a") + F.col("size_b") - 2 * common) <= other * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _links(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links that connect all similar nodes, without comparing every pair of a bucket.

    Each bucket's members are compared with its centre, the member that meets
    most others over all buckets; in a family of edited copies that is the
    original.  Members that this leaves apart are compared with those that
    differ from the centre in the same places.  A shingle found in no other
    candidate can't be common to two of them, so the counts of such shingles
    rule out many comparisons beforehand.
    """
    buckets = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(buckets.join(shared, "bucket"), "buckets")
    met = buckets.groupBy("node").agg(F.sum("members").alias("met"))
    wanted = nodes.select("node", "key").join(met.select("node"), "node")
    texts = docs.join(wanted, docs["doc_id"] == wanted["node"]).select("doc_id", "text", "key")
    sets = stored(map_texts(texts, functools.partial(_sets, size),
                            f"node {id_type(nodes, 'node')}, shingles array<bigint>"), "shingle-sets")
    own = (sets.select("node", F.explode("shingles").alias("s")).groupBy("s")
           .agg(F.count("*").alias("c"), F.min("node").alias("node")).filter("c = 1")
           .groupBy("node").agg(F.count("*").alias("own")))
    members = stored(buckets.select("bucket", "node", "n").join(met.join(own, "node", "left"), "node").select(
        "bucket", "node", "n", "met", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")), "members")

    centre = members.groupBy("bucket").agg(F.max(F.struct("met", "node", "n", "common")).alias("centre"))
    groups = members.join(centre, "bucket").select(
        F.col("centre.node").alias("centre"), F.col("centre.n").alias("m"), F.col("centre.common").alias("other"),
        "node", "n", "common").filter("node != centre").distinct()
    # A member that shares too little with all others together needs no comparison.
    groups = stored(groups.filter(100 * F.col("common") >= percent * F.col("n")), "groups")
    stars = groups.filter(_reaches(F.least("common", "other"), "n", "m", percent))
    first = stored(_confirmed(stars.select(F.col("node").alias("a"), F.col("centre").alias("b")), sets, percent), "links")

    found = stored(connected_components(first, "a", "b"), "components")
    central = found.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    placed = groups.join(found, "node", "left").join(central, "centre", "left").select(
        "centre", "node", "n", F.coalesce("component", "node").alias("component"),
        (F.coalesce("component", "node") != F.coalesce("main", "centre")).alias("apart"))
    split = (placed.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.max("apart").alias("any")).filter("low < high AND any").select("centre"))
    differences = stored(_differences(placed.join(split, "centre"), sets), "differences")
    return first.union(_links_apart(differences, percent))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of word shingles.

    Two documents are linked when their lower-cased shingles have a Jaccard
    similarity of at least ``min_percent``.  Documents with equal sets form
    one node of the graph.  Gives each row its set's size and the smallest id
    of its group.  Null texts and texts without words are linked with
    nothing; rows that repeat an id and text are each returned.
    """
    texts = keyed_text(docs, id_col, text_col)
    sketches = stored(map_texts(texts, functools.partial(_sketch, shingle_words),
                                f"doc_id {id_type(docs, id_col)}, n bigint, key array<bigint>, bands array<bigint>"), "sketches")
    nodes = stored(sketches.filter("n > 0").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.count("*").alias("copies")),
        "nodes")
    groups = connected_components(_links(nodes, texts, shingle_words, min_percent), "a", "b")
    # Only sets with copies or links have another document to name.
    named = (nodes.join(groups, "node", "left").filter("copies > 1 OR component IS NOT NULL")
             .select(F.col("key").alias("_key"), F.coalesce("component", "node").alias("component")))
    return (sketches.join(named, (F.col("key") == F.col("_key")) & (F.col("n") > 0), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns of ``docs``."""
    groups = group_near_duplicates(docs, shingle_words, min_percent)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85 % of their three-word shingles in common."""
    groups = group_near_duplicates(read(spark, folder, "documents"), 3, 85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
