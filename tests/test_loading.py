"""Typed loading and validated appends."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from sanatorio.plans.ingest import append_validated_sales
from sanatorio.sources.loading import load_typed_tables
from sanatorio.sources.tables import SchemaMismatch, Tables, check_schema, read_table


def test_rerun_replaces_and_counts_repeats(spark, tmp_path, small_db):
    out = str(tmp_path / "typed")
    first = {r.tabla: tuple(r)[1:] for r in load_typed_tables(spark, small_db, out).collect()}
    second = {r.tabla: tuple(r)[1:] for r in load_typed_tables(spark, small_db, out).collect()}
    assert first == second
    venta = first["venta"]
    assert venta[0] - venta[1] == venta[2] and spark.read.parquet(os.path.join(out, "venta.parquet")).count() == venta[1]


def test_schema_mismatch_fails_before_writing(spark, tmp_path, small_db):
    src = tmp_path / "src"
    src.mkdir()
    for name in os.listdir(small_db):
        shutil.copy(os.path.join(small_db, name), src / name)
    bad = str(tmp_path / "bad.parquet")
    read_table(spark, small_db, "receta").withColumnRenamed("tratamiento", "notas").write.parquet(bad)
    os.remove(src / "receta.parquet")
    shutil.copytree(bad, src / "receta.parquet")
    out = str(tmp_path / "typed")
    with pytest.raises(SchemaMismatch):
        load_typed_tables(spark, str(src), out)
    assert not os.path.exists(out)


def test_faulty_batch_is_not_appended(spark, tmp_path, small_db):
    t = Tables(spark, small_db)
    last = t.venta.agg(F.max("capturado")).first()[0]
    # A made-up sale on the last capture day that repeats a stored sale id and has a malformed time.
    stored_id = t.venta.orderBy("id_venta").first()["id_venta"]
    extra = t.venta.limit(1).withColumn("id_venta", F.lit(stored_id)).withColumn(
        "capturado", F.lit(last)).withColumn("hora", F.lit("25:00:00"))
    faulty = t.with_tables(venta=t.venta.unionByName(extra))
    out = str(tmp_path / "ventas")
    rows = {r.regla: (r.violaciones, r.anexado) for r in append_validated_sales(spark, faulty, out).collect()}
    assert rows["pk"][0] >= 1 and rows["hora"][0] >= 1 and not rows["pk"][1]
    assert not os.path.exists(out)


def test_clean_batch_becomes_new_files(spark, tmp_path, small_db):
    t = Tables(spark, small_db)
    top, last = t.venta.agg(F.max("id_venta"), F.max("capturado")).first()
    # Made-up sales of a later day, with new ids.
    new = t.venta.filter("fecha IS NOT NULL AND id_persona IS NULL AND id_receta IS NULL").limit(3).withColumns({
        "id_venta": F.monotonically_increasing_id() + top + 1, "capturado": F.lit(last + dt.timedelta(2)), "hora": F.lit("10:00:00"),
        "id_personal": F.lit(None).cast("bigint")})
    new = spark.createDataFrame(new.collect(), t.venta.schema)
    out = str(tmp_path / "ventas")
    for _ in range(2):
        assert all(r.anexado for r in append_validated_sales(spark, t.with_tables(venta=t.venta.unionByName(new)), out).collect())
    assert sorted(r.id_venta for r in spark.read.parquet(os.path.join(out, "venta")).collect()) == sorted(r.id_venta for r in new.collect())


def test_column_missing_from_one_file_is_found(spark, tmp_path, small_db):
    rows = read_table(spark, small_db, "receta").limit(5)
    path = str(tmp_path / "receta.parquet")
    rows.write.parquet(path)
    check_schema(spark, str(tmp_path), "receta")
    rows.drop("tratamiento").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, str(tmp_path), "receta")
