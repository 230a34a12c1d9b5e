"""A filter of fixed size that tells which 64-bit keys a table can't hold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 27


def key_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """A bit for each leading part of a key in the table.

    Takes 16 MB whatever the table's size.  The more keys, the more others
    pass as well, so an exact step has to follow.
    """
    slot = F.shiftrightunsigned("_key", 64 - BITS)
    rows = keys.select(key.alias("_key")).groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, CAST(shiftrightunsigned(_key, {64 - BITS}) & 63 AS int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.view(np.uint64) >> np.uint64(64 - BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def passes(table: np.ndarray, key: Column) -> Column:
    """Whether the filter lets a row's key pass."""
    shared = SparkSession.active().sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, keys.to_numpy()))

    return test(key)
