"""A patient register that grows by daily batches of registration requests.

The store holds the new rows of every commit in a folder of its own, and a
manifest that names the days each finished commit covers.  Readers take the
stored tables and the commits that the manifest names, so all tables of a
commit become visible at once, and what a stopped run left is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.operators.keys import dense_positions, left_lookup
from sanatorio.plans.registration import register_batch, write_new_rows
from sanatorio.session import scratch_path
from sanatorio.sources.tables import Tables, as_tables

MANIFEST = "lote date, carpeta string"
NEW_ROWS = {
    "municipio": "catalogo string, clave bigint, etiqueta string, numero int, padre bigint, lote date",
    "direccion": "id_direccion bigint, calle string, cpostal string, numerocalle int, id_municipio bigint, lote date",
    "persona": "id_persona bigint, nombre string, paterno string, materno string, correo string, nacimiento date, "
               "telefono string, id_genero bigint, id_direccion bigint, lote date",
    "paciente": "id_paciente bigint, curp string, id_persona bigint, id_tiposangre bigint, lote date"}


def finished_days(spark: SparkSession, store: str) -> DataFrame:
    """The committed days and the folder of each one's commit."""
    # A new store gets an empty manifest, so that reading it is no error.
    spark.createDataFrame([], MANIFEST).write.mode("ignore").parquet(os.path.join(store, "manifiesto"))
    return spark.read.schema(MANIFEST).parquet(os.path.join(store, "manifiesto"))


def added_rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The rows that finished commits added to a table, with the day of their batch."""
    # One name per commit, so as many as there were runs.
    folders = [r.carpeta for r in finished_days(spark, store).select("carpeta").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], NEW_ROWS[table])
    return spark.read.schema(NEW_ROWS[table]).parquet(*[os.path.join(store, f, table) for f in folders])


def current_tables(spark: SparkSession, source: str | Tables, store: str) -> Tables:
    """The stored tables with the rows of all finished commits."""
    t = as_tables(spark, source)
    new = {name: added_rows(spark, store, name).drop("lote") for name in NEW_ROWS}
    return t.with_tables(catalogo=t.catalogo.unionByName(new["municipio"]),
                         **{name: t[name].unionByName(new[name]) for name in ("direccion", "persona", "paciente")})


def commit_requests(spark: SparkSession, source: str | Tables, store: str, requests: DataFrame) -> DataFrame:
    """Register the requests of all days that aren't finished yet; return their outcomes.

    A day's batch sees the rows of all earlier ones.  Days that are pending
    together are decided together, in order of day and request: that gives the
    same rows and ids as one after the other, as a request sees what every
    earlier one creates.  New rows are checked against the stored ones and
    written parents first; the manifest comes last.
    """
    pending = (requests.withColumn("lote", F.to_date("recibido"))
               .join(finished_days(spark, store).select("lote"), "lote", "left_anti"))
    ordered = dense_positions(pending, [F.asc("lote"), F.asc("request_id")], col="_orden")
    days = ordered.select(F.col("_orden").alias("request_id"), F.col("request_id").alias("_request_id"), "lote")
    tables = current_tables(spark, source, store)
    folder = f"lotes-{uuid.uuid4().hex}"
    result, rows = register_batch(spark, tables, ordered.drop("request_id").withColumnRenamed("_orden", "request_id"))
    dated = {name: new.join(days, "request_id").drop("request_id", "_request_id") for name, new in rows.items()}
    write_new_rows(tables, dated, os.path.join(store, folder))
    ordered.select("lote", F.lit(folder).alias("carpeta")).distinct().coalesce(1).write.mode("append").parquet(
        os.path.join(store, "manifiesto"))
    return result.join(days, "request_id").drop("request_id").withColumnRenamed("_request_id", "request_id")


def patient_register(spark: SparkSession, source: str | Tables, store: str) -> DataFrame:
    """Every patient, stored and new, with residence and the day of the batch that created the row."""
    t = current_tables(spark, source, store)
    stored = as_tables(spark, source).paciente.withColumn("lote", F.lit(None).cast("date"))
    patients = stored.unionByName(added_rows(spark, store, "paciente"))
    homes = left_lookup(t.persona.select("id_persona", "id_direccion"), t.direccion.select("id_direccion", "id_municipio"),
                        "id_direccion", "id_persona")
    return left_lookup(patients, homes, "id_persona", "id_paciente").select(
        "id_paciente", "curp", "id_persona", "id_tiposangre", "id_direccion", "id_municipio", "lote")


def commit_registrations(spark: SparkSession, source: str | Tables, store: str | None = None) -> DataFrame:
    """Register all requests day by day and return the resulting patient register.

    Without ``store`` a new one is started under the shared checkpoint folder.
    """
    store = store or scratch_path(spark, "padron")
    commit_requests(spark, source, store, as_tables(spark, source).solicitud_paciente)
    return patient_register(spark, source, store)
