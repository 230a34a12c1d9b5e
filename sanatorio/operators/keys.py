"""Key operators: unique lookups by natural key and dense id assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sanatorio.session import materialise


def lookup_unique(requests: DataFrame, table: DataFrame, keys: list[str], id_col: str,
                  prefix: str = "_") -> DataFrame:
    """Attach to each request the number of ``table`` rows with equal ``keys`` and the id if unique.

    Adds ``<prefix>n`` (0 when nothing matches) and ``<prefix>id`` (the
    matching id when exactly one row matches, else NULL).  Equality is plain
    SQL equality: a NULL key matches nothing.  The table side is reduced to
    one row per key before the join, so repeated keys never multiply
    requests.
    """
    matches = (table.select(*keys, id_col).dropna(subset=keys)
               .groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}cnt"),
                                   F.min(id_col).alias(f"{prefix}min")))
    cond = None
    renamed = matches.select(*[F.col(k).alias(f"{prefix}k_{k}") for k in keys],
                             f"{prefix}cnt", f"{prefix}min")
    for k in keys:
        c = requests[k] == renamed[f"{prefix}k_{k}"]
        cond = c if cond is None else cond & c
    out = requests.join(renamed, cond, "left")
    n = F.coalesce(F.col(f"{prefix}cnt"), F.lit(0)).cast("bigint")
    return (out.withColumn(f"{prefix}n", n)
            .withColumn(f"{prefix}id", F.when(n == 1, F.col(f"{prefix}min")))
            .drop(f"{prefix}cnt", f"{prefix}min", *[f"{prefix}k_{k}" for k in keys]))


def left_lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on a numeric ``key`` that many ``rows`` may lack.

    Rows without a key match nothing; they are dealt over the tasks by the
    column ``spread_by`` instead of meeting in one.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(0)
    return (rows.withColumn("_spread", spread)
            .join(table.withColumn("_spread", (F.col(key) * 0).cast("bigint")), [key, "_spread"], "left").drop("_spread"))


def dense_positions(df: DataFrame, order: list[Column | str], col: str = "posicion",
                    start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows 1..N (plus ``start - 1``) in a total ``order``, without a single-partition sort.

    The rows are range-partitioned and sorted within partitions, then
    materialised with ``checkpoint()`` (to the shared checkpoint folder) so
    that the per-partition row counts and the per-row positions are taken
    from the same partitioning.  Each row's position is its partition's
    offset (a running sum over the small table of partition counts) plus its
    index within the partition.  ``order`` must be a total order (unique),
    or positions among ties are arbitrary.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    indexed = (ranged.sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .transform(materialise))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    # One row per partition: the broadcast is bounded by the partition count.
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (indexed.join(F.broadcast(offsets), "_pid")
            .withColumn(col, (F.col("_off") + local + start_col).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def running_max(df: DataFrame, pos: str, value: Column, out: str, bucket_rows: int = 1 << 20) -> DataFrame:
    """Running maximum of ``value`` over rows in the order of the dense position column ``pos``.

    Positions 1..N are cut into buckets of ``bucket_rows`` consecutive rows,
    so every window partition holds at most ``bucket_rows`` rows whatever
    the data's keys; each bucket then takes the maximum of all earlier
    buckets from the small table of per-bucket maxima (N / bucket_rows rows).
    """
    b = F.floor((F.col(pos) - 1) / F.lit(bucket_rows))
    framed = df.withColumn("_b", b).withColumn("_v", value)
    local = F.max("_v").over(Window.partitionBy("_b").orderBy(pos)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = framed.groupBy("_b").agg(F.max("_v").alias("_bmax"))
    carry = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    # The carry table has one row per bucket; adaptive execution broadcasts it
    # only when its measured size allows.
    return (framed.withColumn("_local", local).join(carry, "_b", "left")
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_b", "_v", "_local", "_carry"))


def number_within_groups(df: DataFrame, group: list[str], order: list[Column | str], out: str,
                         bucket_rows: int = 1 << 20) -> DataFrame:
    """1-based position of each row within its group, in ``order`` (a total order within groups).

    Rows are numbered in one global (group, order) sequence through range
    partitions; a row starts its group when the previous position belongs to
    another group, and its position is its distance from the latest start
    (a bucketed running maximum).  A group holding a large share of the
    rows is thereby spread over many tasks instead of being sorted in one.
    """
    numbered = dense_positions(df, [*group, *order], col="_pos")
    prev = numbered.select((F.col("_pos") + 1).alias("_pos"), F.lit(True).alias("_has_prev"),
                           *[F.col(g).alias(f"_prev_{g}") for g in group])
    same = F.col("_has_prev")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_prev_{g}"))
    flagged = numbered.join(prev, "_pos", "left").withColumn(
        "_start", F.when(~F.coalesce(same, F.lit(False)), F.col("_pos")))
    scanned = running_max(flagged, "_pos", F.col("_start"), "_head")
    return (scanned.withColumn(out, (F.col("_pos") - F.col("_head") + 1).cast("bigint"))
            .drop("_pos", "_start", "_head", "_has_prev", *[f"_prev_{g}" for g in group]))


def running_sums(df: DataFrame, order: list[Column | str], cols: list[str], suffix: str = "_acum") -> DataFrame:
    """Inclusive running sums of ``cols`` in a total ``order``, without a single-partition sort.

    Rows are range-partitioned and sorted within partitions, materialised,
    and each row's sum is the total of all earlier partitions (a running sum
    over the small table of per-partition totals) plus the running sum within
    its own partition, which holds about 1/n of the rows whatever the keys.
    """
    indexed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .transform(materialise))
    totals = indexed.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in cols])
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition: the broadcast is bounded by the partition count.
    out = indexed.join(F.broadcast(offsets), "_pid")
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", (F.sum(c).over(within) + F.col(f"_o_{c}")).cast("bigint"))
    return out.drop("_pid", "_mid", *[f"_o_{c}" for c in cols])
