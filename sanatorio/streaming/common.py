"""Shared pieces of the streaming jobs.

Every job reads a landing folder where Parquet files arrive, with the
declared schema, and keeps exactly-once results across restarts this way:

* cross-batch state (de-duplication, running aggregates) lives in the
  query's checkpoint folder;
* each micro-batch writes its output to ``<table>/lote=<batchId>`` in
  overwrite mode, so a batch replayed after a failure replaces its own
  earlier output instead of adding to it;
* tables with keys and running totals are kept in buckets, of which a batch
  rewrites only those it touches (:mod:`sanatorio.streaming.upserts`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sanatorio.sources.schema import SCHEMAS

BATCH_COL = "lote"

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, backed up to the checkpoint) rather than
    in executor memory, unless the session already names a state store."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current in (None, DEFAULT_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_landing(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``landing``, with ``table``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_batches(spark: SparkSession, base: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame:
    """All rows written by micro-batches (optionally only those before batch ``before``)."""
    if schema is not None and not folder_exists(spark, base):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(base)
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    return df.drop(BATCH_COL)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          until_caught_up: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``.

    With ``until_caught_up`` the query processes everything available now
    (in as many batches as the source's per-batch limit gives) and stops.
    """
    use_disk_state(stream.sparkSession)
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append") -> None:
    """Process everything available now, then return (re-raising a failure)."""
    query = start(stream, handler, checkpoint, True, output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
