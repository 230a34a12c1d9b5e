"""Streaming patient registration.

Requests arrive in ``recibido`` order, which is also request order (a
request arriving after a later one was registered stops the stream).  Each
micro-batch is registered with the batch job against the stored tables plus
every row created by earlier micro-batches, so outcomes and ids equal those
of registering the whole table at once.  Created rows and outcomes are
written per batch (parents first) and a replayed batch overwrites its own
output, so a restart writes no row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from sanatorio.plans.registration import register_batch, validate_new_rows
from sanatorio.sources.tables import as_tables
from sanatorio.streaming.common import read_batches, read_landing, run, write_batch

NEW_TABLES = ["municipio", "direccion", "persona", "paciente"]
NEW_ROW_SCHEMAS = {
    "municipio": "catalogo string, clave bigint, etiqueta string, numero int, padre bigint, request_id bigint",
    "direccion": "id_direccion bigint, calle string, cpostal string, numerocalle int, id_municipio bigint, "
                 "request_id bigint",
    "persona": "id_persona bigint, nombre string, paterno string, materno string, correo string, nacimiento date, "
               "telefono string, id_genero bigint, id_direccion bigint, request_id bigint",
    "paciente": "id_paciente bigint, curp string, id_persona bigint, id_tiposangre bigint, request_id bigint",
}
OUTCOME_SCHEMA = "request_id bigint, estatus string, error string, id_persona bigint, id_paciente bigint"


def current_tables(spark: SparkSession, source, out: str, before: int | None = None):
    """Stored tables plus the rows created by micro-batches before ``before``."""
    t = as_tables(spark, source)
    created = {n: read_batches(spark, os.path.join(out, n), NEW_ROW_SCHEMAS[n], before).drop("request_id")
               for n in NEW_TABLES}
    return t.with_tables(
        catalogo=t.catalogo.unionByName(created["municipio"]),
        direccion=t.direccion.unionByName(created["direccion"]),
        persona=t.persona.unionByName(created["persona"]),
        paciente=t.paciente.unionByName(created["paciente"]))


def register_stream(spark: SparkSession, source, landing: str, out: str, checkpoint: str,
                    files_per_batch: int | None = 1) -> None:
    """Register requests as they arrive; created rows go to ``<out>/<table>``, outcomes to ``<out>/resultado``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.persist()
        done = read_batches(spark, os.path.join(out, "resultado"), OUTCOME_SCHEMA, before=batch_id)
        last_done = done.agg(F.max("request_id")).first()[0]
        first_new = requests.agg(F.min("request_id")).first()[0]
        if last_done is not None and first_new is not None and first_new <= last_done:
            raise ValueError(f"request {first_new} arrived after request {last_done} was registered; "
                             "requests must arrive in request order")
        tables = current_tables(spark, source, out, before=batch_id)
        result, rows = register_batch(spark, tables, requests=requests)
        bad = validate_new_rows(tables, rows).limit(20).collect()
        if bad:
            raise ValueError(f"new rows break keys or references: {bad}")
        for name in NEW_TABLES:
            write_batch(rows[name], os.path.join(out, name), batch_id)
        write_batch(result, os.path.join(out, "resultado"), batch_id)
        requests.unpersist()

    run(read_landing(spark, landing, "solicitud_paciente", files_per_batch), handle, checkpoint)


def stream_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, os.path.join(out, "resultado"), OUTCOME_SCHEMA).select(
        "request_id", "estatus", "error", "id_persona", "id_paciente")



