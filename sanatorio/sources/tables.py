"""Typed access to the hospital tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  Reads always
use the declared schema, so column pruning and filter pushdown reach the
Parquet scan and a renamed or retyped column cannot slip in silently.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sanatorio.sources.schema import SCHEMAS


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every file of the table has the declared columns and types.

    Files are looked at one by one, as a column missing from some of them
    doesn't show in the table's common schema.  Only their footers are read.
    """
    def fields(schema: StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    files = [unquote(f) for f in read_table(spark, base, name).inputFiles()]
    want = fields(SCHEMAS[name])
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, got in zip(files, pool.map(lambda f: fields(spark.read.parquet(f).schema), files)):
            if got != want:
                raise SchemaMismatch(f"{name}: expected {want}, found {got} in {file}")


class Tables:
    """The hospital tables of one database, by name.

    ``source`` is either a folder holding ``<name>.parquet`` files or a
    mapping from table name to an already built DataFrame (used by tests and
    by jobs that work on staged rows).
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame] | "Tables"):
        self.spark = spark
        if isinstance(source, Tables):
            self._frames = dict(source._frames)
            self.base = source.base
        elif isinstance(source, Mapping):
            self._frames = dict(source)
            self.base = None
        else:
            self._frames = {}
            self.base = str(source)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced."""
        out = Tables(self.spark, self)
        out._frames.update(frames)
        return out


def as_tables(spark: SparkSession, source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
