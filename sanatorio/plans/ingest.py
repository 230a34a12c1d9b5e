"""Validated appends: check a batch of new rows against stored rows before adding it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.functions.columns import valid_time
from sanatorio.session import materialise, scratch_path
from sanatorio.sources.tables import as_tables

SALE_RULES = ["pk", "fk_persona", "fk_personal", "fk_receta", "not_null", "hora"]


def near_keys(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Stored keys between the smallest and the largest new one.

    The range reaches the scan, which skips files and row groups whose own
    minima and maxima lie outside.  Keys given in order leave little to read.
    """
    low, high = new.agg(F.min(key), F.max(key)).first()
    return stored.select(key).filter(F.col(key).between(low, high))


def known_keys(new: DataFrame, key: str, stored: DataFrame, flag: str) -> DataFrame:
    """The distinct keys of ``new`` that ``stored`` has, marked by ``flag``; only the few new keys need to travel."""
    return new.select(key).dropna().distinct().join(stored, key).distinct().withColumn(flag, F.lit(1))


def sale_batch_violations(t, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """(regla, violaciones) for each rule on the batch rows; 0 when a rule holds."""
    in_batch = batch.groupBy("id_venta").agg(F.count(F.lit(1)).alias("_k"))
    b = batch.join(in_batch, "id_venta", "left").join(
        known_keys(batch, "id_venta", near_keys(stored, batch, "id_venta"), "_s"), "id_venta", "left")
    parents = {"fk_persona": ("id_persona", t.persona), "fk_personal": ("id_personal", t.personal), "fk_receta": ("id_receta", t.receta)}
    for rule, (col, parent) in parents.items():
        b = b.join(known_keys(batch, col, near_keys(parent, batch, col), f"_{rule}"), col, "left")
    counts = b.agg(
        F.count_if(F.col("id_venta").isNull() | F.col("_s").isNotNull() | (F.col("_k") > 1)).alias("pk"),
        *[F.count_if(F.col(col).isNotNull() & F.col(f"_{rule}").isNull()).alias(rule)
          for rule, (col, _) in parents.items()],
        F.count_if(F.col("fecha").isNull() | F.col("hora").isNull() | F.col("costo").isNull()).alias("not_null"),
        F.count_if(F.col("hora").isNotNull() & ~valid_time(F.col("hora"))).alias("hora"))
    pairs = ", ".join(f"'{r}', `{r}`" for r in SALE_RULES)
    return counts.selectExpr(f"stack({len(SALE_RULES)}, {pairs}) AS (regla, violaciones)")


def append_validated_sales(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Validate the last captured day's sales and append them only when every rule passes.

    The batch is the sales whose ``capturado`` falls on the latest capture
    day; the stored sales are all others.  A batch without violation becomes
    new files under ``<output>/venta/dia=<day>``, which a rerun replaces.  Stored files are
    neither changed nor copied, and only those that may hold a new key are read for it.
    Without ``output`` a new folder under the shared checkpoint folder is used.
    """
    t = as_tables(spark, source)
    # One value, so that the filters below are constants that reach the scan.
    last_day = t.venta.agg(F.to_date(F.max("capturado"))).first()[0]
    start = F.lit(last_day).cast("timestamp_ntz")
    batch = materialise(t.venta.filter(F.col("capturado") >= start))
    stored = t.venta.filter((F.col("capturado") < start) | F.col("capturado").isNull())
    result = sale_batch_violations(t, batch, stored).transform(materialise)
    ok = result.agg(F.sum("violaciones").alias("v")).first()["v"] == 0
    if ok:
        batch.write.mode("overwrite").parquet(os.path.join(output or scratch_path(spark, "ventas"), "venta", f"dia={last_day}"))
    return result.select("regla", F.col("violaciones").cast("bigint"), F.lit(ok).alias("anexado"))


APPEND_VALIDATED_SALES_SQL = r"""
WITH d AS (SELECT max(CAST(capturado AS DATE)) AS day FROM venta),
b AS (SELECT v.* FROM venta v, d WHERE CAST(v.capturado AS DATE) = d.day),
s AS (SELECT v.* FROM venta v, d WHERE CAST(v.capturado AS DATE) <> d.day),
k AS (SELECT id_venta, count(*) AS n FROM b GROUP BY 1),
r AS (
  SELECT 'pk' AS regla, count(*) FILTER (WHERE b.id_venta IS NULL OR b.id_venta IN (SELECT id_venta FROM s)
         OR (SELECT n FROM k WHERE k.id_venta = b.id_venta) > 1) AS v FROM b
  UNION ALL SELECT 'fk_persona', count(*) FILTER (WHERE id_persona IS NOT NULL AND id_persona NOT IN (SELECT id_persona FROM persona)) FROM b
  UNION ALL SELECT 'fk_personal', count(*) FILTER (WHERE id_personal IS NOT NULL AND id_personal NOT IN (SELECT id_personal FROM personal)) FROM b
  UNION ALL SELECT 'fk_receta', count(*) FILTER (WHERE id_receta IS NOT NULL AND id_receta NOT IN (SELECT id_receta FROM receta)) FROM b
  UNION ALL SELECT 'not_null', count(*) FILTER (WHERE fecha IS NULL OR hora IS NULL OR costo IS NULL) FROM b
  UNION ALL SELECT 'hora', count(*) FILTER (WHERE hora IS NOT NULL AND NOT regexp_matches(hora,
            '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z')) FROM b)
SELECT regla, CAST(v AS BIGINT) AS violaciones, (SELECT sum(v) FROM r) = 0 AS anexado FROM r
"""


