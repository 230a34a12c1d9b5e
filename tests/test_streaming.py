"""Streaming jobs: two runs over arriving files (the second resumes from the checkpoint)
give the batch result, and a replayed run adds nothing."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sanatorio.plans.registration import register_batch
from sanatorio.sources.tables import read_table
from sanatorio.streaming import consultations, registration
from tests.helpers import duck, rows_of


def land(spark, db_dir, table, order_col, landing, parts, which):
    """Write the ``which`` slices (of ``parts``, by ``order_col``) as one file each, in order."""
    # A global window is fine here: these are small sample tables staged for a test.
    df = read_table(spark, db_dir, table).withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in which:
        path = os.path.join(landing + "-tmp", str(i))
        df.filter(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.mode("overwrite").parquet(path)
        os.makedirs(landing, exist_ok=True)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(landing, f"{i:03d}-{name}"))


def two_runs(spark, tmp_path, db_dir, table, order_col, job):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    land(spark, db_dir, table, order_col, landing, 4, [0, 1])
    job(landing, out, ckpt)
    land(spark, db_dir, table, order_col, landing, 4, [2, 3])
    job(landing, out, ckpt)
    job(landing, out, ckpt)
    return out


def test_consultation_quarantine(spark, tmp_path, small_db):
    out = two_runs(spark, tmp_path, small_db, "consulta", "capturado",
                   lambda l, o, c: consultations.ingest_consultations(spark, l, o, c))
    quarantined = {r.id_consulta for r in consultations.quarantined_consultations(spark, out).collect()}
    clean = {r.id_consulta for r in consultations.clean_consultations(spark, out).collect()}
    every = {r[0] for r in duck(small_db).execute("SELECT DISTINCT id_consulta FROM consulta").fetchall()}
    assert quarantined.isdisjoint(clean) and quarantined | clean == every


def test_registration_stream_equals_batch(spark, tmp_path, small_db):
    out = two_runs(spark, tmp_path, small_db, "solicitud_paciente", "request_id",
                   lambda l, o, c: registration.register_stream(spark, small_db, l, o, c))
    batch, _ = register_batch(spark, small_db)
    assert rows_of(registration.stream_outcomes(spark, out)) == rows_of(batch)
