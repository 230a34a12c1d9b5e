"""Reshaping: positional and keyed cross-tabulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def crosstab_positional(df: DataFrame, row: str, category: str, value: str,
                        names: list[str]) -> DataFrame:
    """Spread each row key's values over ``names`` left to right by category order.

    Categories are ordered ascending with NULL last; the i-th present category
    fills the i-th column whatever its actual value, extra categories are
    dropped and missing cells stay NULL.  ``df`` holds one row per
    (row, category), already aggregated, so the window and pivot run on a
    small table.
    """
    w = Window.partitionBy(row).orderBy(F.asc_nulls_last(category))
    slots = df.withColumn("_slot", F.row_number().over(w))
    slots = slots.filter(F.col("_slot") <= len(names))
    out = slots.groupBy(row).pivot("_slot", list(range(1, len(names) + 1))).agg(F.first(value))
    return out.select(row, *[F.col(str(i + 1)).alias(n) for i, n in enumerate(names)])


def crosstab_keyed(df: DataFrame, row: str, category: str, value: str,
                   keys: list, names: list[str]) -> DataFrame:
    """One column per listed category key; categories not listed add no column.

    Every row key present in ``df`` gives a row, even when none of its
    categories is listed.
    """
    out = df.groupBy(row).pivot(category, keys).agg(F.first(value))
    return out.select(row, *[F.col(str(k)).alias(n) for k, n in zip(keys, names)])
