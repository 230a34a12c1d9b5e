"""Typed loading: raw Parquet tables in, de-duplicated typed tables out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sanatorio.sources.schema import TABLE_NAMES
from sanatorio.sources.tables import check_schema, read_table, table_path


def load_typed_tables(spark: SparkSession, source: str, output: str | None = None,
                      tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Read each raw table with its declared schema, drop exact repeats and write it typed.

    A file whose columns or types differ from the declaration fails the job
    before anything is written.  Each table is written to
    ``<output>/<name>.parquet`` in overwrite mode, so a rerun replaces it.
    Returns one row per table: rows read, rows written and repeats dropped.
    Without ``output`` the tables go to the folder ``tablas`` under the
    shared checkpoint folder.
    """
    from sanatorio.session import ensure_checkpoint_dir

    out = output or os.path.join(ensure_checkpoint_dir(spark), "tablas")
    for name in tables:
        check_schema(spark, source, name)
    counts = []
    for name in tables:
        raw = read_table(spark, source, name)
        read = raw.count()
        raw.distinct().write.mode("overwrite").parquet(table_path(out, name))
        written = spark.read.parquet(table_path(out, name)).count()
        counts.append((name, read, written, read - written))
    return spark.createDataFrame(counts, "tabla string, leidas bigint, escritas bigint, repetidas bigint")


LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS tabla, CAST((SELECT count(*) FROM {n}) AS BIGINT) AS leidas, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS BIGINT) AS escritas, "
    f"CAST((SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS BIGINT) AS repetidas"
    for n in TABLE_NAMES)



