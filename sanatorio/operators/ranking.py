"""Ranking operators: top-k with ties, per-group rank cut-offs and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, score: str, k: int) -> DataFrame:
    """Rows whose ``score`` is at least the score of the k-th row in descending order.

    Ties with the k-th row are kept.  With fewer than k rows the result is
    empty.  ``df`` is expected to be already aggregated (one row per group),
    so the k-th score is found by an ordered limit (each task keeps only its
    own top k) and joined back as a one-row broadcast.
    """
    kth = (df.select(F.col(score).alias("_kth"))
           .orderBy(F.desc_nulls_last(score)).offset(k - 1).limit(1))
    return (df.crossJoin(F.broadcast(kth))
            .filter(F.col(score) >= F.col("_kth")).drop("_kth"))


def rank_within(df: DataFrame, partition: list[str], order: list[Column], limit: int,
                rank_col: str = "rango") -> DataFrame:
    """Rows whose rank (1 + number of strictly better rows) in their partition is <= limit.

    Spark turns ``rank() <= limit`` into a group limit applied before the
    shuffle as well as after it, so each task forwards only its own top rows
    per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.rank().over(w))
            .filter(F.col(rank_col) <= F.lit(limit)))


def page(df: DataFrame, order: list[Column], skip: int, n: int,
         position_col: str = "posicion") -> DataFrame:
    """Rows ``skip+1 .. skip+n`` of the ordering, with their 1-based position.

    Planned as an ordered limit of ``skip + n`` rows (a bounded top-k per
    task), never a global sort of the whole table.
    """
    top = df.orderBy(*order).limit(skip + n)
    w = Window.orderBy(*order)
    # The window runs over at most skip + n rows.
    return (top.withColumn(position_col, F.row_number().over(w).cast("bigint"))
            .filter(F.col(position_col) > F.lit(skip)))
