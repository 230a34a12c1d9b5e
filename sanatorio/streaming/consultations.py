"""Streaming ingestion of consultations with quarantine of rows breaking the value rules."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.functions.columns import valid_time
from sanatorio.streaming.common import read_batches, read_landing, run, write_batch

def consultation_problem():
    """Name of the first value rule a consultation breaks, or NULL."""
    return (F.when(F.col("fecha").isNull(), "fecha")
            .when(F.col("hora").isNull() | ~valid_time(F.col("hora")), "hora")
            .when(F.col("precio").isNull() | (F.col("precio") <= 0), "precio")
            .when(F.col("id_especialidad").isNull(), "especialidad"))


def ingest_consultations(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         files_per_batch: int | None = 1) -> None:
    """Keep one row per consultation; clean rows to ``<out>/consultas``, others to ``<out>/cuarentena``.

    Batches are stored as they arrive, however late; repeats are exact copies
    and fold into one row when the tables are read.
    """
    clean_dir, quarantine_dir = os.path.join(out, "consultas"), os.path.join(out, "cuarentena")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("motivo", consultation_problem()).persist()
        write_batch(tagged.filter(F.col("motivo").isNull()).drop("motivo"), clean_dir, batch_id)
        write_batch(tagged.filter(F.col("motivo").isNotNull()), quarantine_dir, batch_id)
        tagged.unpersist()

    run(read_landing(spark, landing, "consulta", files_per_batch), handle, checkpoint)


def quarantined_consultations(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(out, "cuarentena"), "id_consulta bigint, motivo string")
    return rows.select("id_consulta", "motivo").dropDuplicates(["id_consulta"])


def clean_consultations(spark: SparkSession, out: str) -> DataFrame:
    from sanatorio.sources.schema import SCHEMAS

    rows = read_batches(spark, os.path.join(out, "consultas"), SCHEMAS["consulta"].simpleString())
    return rows.dropDuplicates(["id_consulta"]).select(*SCHEMAS["consulta"].fieldNames())
