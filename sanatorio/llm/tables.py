"""Reading the text tables and handing their rows to Arrow functions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.words import slices
from sanatorio.session import scratch_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keyed_text(df: DataFrame, id_col: str, text_col: str, whole: bool = False) -> DataFrame:
    """Only the key and the text, as columns ``doc_id`` and ``text``, whatever else the table holds.

    ``whole`` adds the complete row as the column ``row``.
    """
    return df.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"),
                     *[F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")] * whole)


def row_type(df: DataFrame, whole: bool) -> str:
    """The schema text of the column ``row``, to append to that of an operator's own columns."""
    return f", row {df.schema.simpleString()}" if whole else ""


def id_type(df: DataFrame, id_col: str) -> str:
    return df.schema[id_col].dataType.simpleString()


def map_texts(df: DataFrame, make: Callable[[pa.RecordBatch], dict | None], schema: str,
              text_col: str = "text", slice_bytes: int = 1 << 22) -> DataFrame:
    """Apply ``make`` to runs of rows with a bounded amount of text each.

    ``make`` gets a record batch and returns the output columns by name, or
    None when the run gives no rows.  A column ``row`` is passed on.
    """
    return df.mapInArrow(functools.partial(_mapped, make, text_col, slice_bytes), schema)


def _mapped(make, text_col: str, slice_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, text_col, slice_bytes):
            out = make(part)
            if out is not None:
                if "row" in part.schema.names:
                    out["row"] = part.column("row")
                yield pa.RecordBatch.from_pydict(out)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    For results that several later steps use: nothing is computed twice, and
    a lost executor costs no more than reading again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
