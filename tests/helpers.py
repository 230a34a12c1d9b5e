"""Test helpers: compare a Spark result with DuckDB SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from sanatorio.sources.schema import SCHEMAS


def duck(db_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(db_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, Decimal("NaN"))
        return (1, Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, Decimal):
        return (1, v.normalize())
    if isinstance(v, int) and not isinstance(v, bool):
        return (1, Decimal(v).normalize())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None))
    return (1, v)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str):
    got = rows_of(spark_df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
