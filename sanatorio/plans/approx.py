"""Approximate dashboards and reproducible samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``: both are merged
per task before the shuffle, so their cost does not depend on how many rows
one month or one motive holds.  The sample is decided by a hash of the sale
id and a seed, so it is the same on every rerun and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sanatorio.functions.columns import catalog_list, stay_days
from sanatorio.plans.common import sales
from sanatorio.sources.tables import as_tables

# Relative standard deviation of the distinct-count sketches: 1%, so the
# 5% tolerance of the dashboards is five standard deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers_monthly(spark: SparkSession, source) -> DataFrame:
    """Approximate distinct buyers and distinct medicines sold per calendar month."""
    t = as_tables(spark, source)
    s = sales(t, "fecha", "id_persona").withColumn("mes", F.trunc("fecha", "month"))
    buyers = s.groupBy("mes").agg(F.approx_count_distinct("id_persona", DISTINCT_RSD).alias("compradores"))
    meds = (t.venta_medicamento.select("id_venta", "id_medicamento").join(s.select("id_venta", "mes"), "id_venta")
            .groupBy("mes").agg(F.approx_count_distinct("id_medicamento", DISTINCT_RSD).alias("medicamentos")))
    return buyers.join(meds, "mes", "left").select(
        "mes", F.col("compradores").cast("bigint"),
        F.coalesce("medicamentos", F.lit(0)).cast("bigint").alias("medicamentos"))


# Exact counts: the approximate job must stay within tolerance of these.
APPROX_DISTINCT_BUYERS_MONTHLY_EXACT_SQL = """
WITH s AS (SELECT DISTINCT id_venta, date_trunc('month', fecha)::DATE AS mes, id_persona FROM venta)
SELECT s.mes, CAST(count(DISTINCT s.id_persona) AS BIGINT) AS compradores,
  CAST((SELECT count(DISTINCT m.id_medicamento) FROM venta_medicamento m
        WHERE m.id_venta IN (SELECT id_venta FROM s s2 WHERE s2.mes = s.mes)) AS BIGINT) AS medicamentos
FROM s GROUP BY s.mes
"""


def approx_stay_length_quantiles(spark: SparkSession, source) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finished stay length per motive."""
    t = as_tables(spark, source)
    motives = catalog_list(t.catalogo, "motivo", "clave", "etiqueta").select(
        F.col("clave").alias("id_motivo"), F.col("etiqueta").alias("motivo"))
    stays = (t.ingreso.filter(F.col("fechaegreso") >= F.col("fechaingreso"))
             .select("id_motivo", stay_days(F.col("fechaingreso"), F.col("fechaegreso")).alias("dias"))
             .join(motives, "id_motivo", "left"))
    q = F.percentile_approx("dias", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (stays.groupBy("motivo").agg(F.count(F.lit(1)).alias("estancias"), q.alias("_q"))
            .select("motivo", "estancias", *[F.col("_q")[i].cast("int").alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_top_medications(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Medicines on at least ``share`` of all sale lines, with their line counts.

    Medicine keys come from a fixed catalogue, so the per-key counts combine
    map-side into at most one row per medicine per task; the counts are then
    exact, which is within any error bound of a frequency sketch, at the
    cost of a sketch.
    """
    t = as_tables(spark, source)
    lines = t.venta_medicamento.select("id_medicamento")
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    counts = lines.groupBy("id_medicamento").agg(F.count(F.lit(1)).alias("lineas"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("lineas") >= F.col("_n") * F.lit(share))
            .select("id_medicamento", "lineas"))


APPROX_TOP_MEDICATIONS_SQL = """
SELECT id_medicamento, CAST(count(*) AS BIGINT) AS lineas FROM venta_medicamento GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM venta_medicamento)
"""


def approx_salary_percentiles(spark: SparkSession, source) -> DataFrame:
    """Approximate salary quartiles per staff-type label (NULL group for unknown types)."""
    t = as_tables(spark, source)
    tipos = catalog_list(t.catalogo, "tipopersonal", "clave", "etiqueta").select(
        F.col("clave").alias("id_tipopersonal"), F.col("etiqueta").alias("tpersonal"))
    staff = t.personal.select("id_tipopersonal", "sueldo").join(tipos, "id_tipopersonal", "left")
    q = F.percentile_approx("sueldo", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (staff.groupBy("tpersonal").agg(F.count(F.lit(1)).alias("personal"), q.alias("_q"))
            .select("tpersonal", "personal", *[F.col("_q")[i].cast(DecimalType(18, 2)).alias(n)
                                               for i, n in enumerate(["p25", "p50", "p75"])]))


def sample_sales_audit(spark: SparkSession, source, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of about ``fraction`` of the distinct sales, per year.

    A sale is chosen when the hash of (seed, id_venta) falls in the lowest
    ``fraction`` of the hash range, so the choice depends on nothing else.
    """
    t = as_tables(spark, source)
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id_venta")), F.lit(buckets))
    # Copies share their id, so all are in or out: sample first, then drop repeats.
    return (sales(t, "fecha", "costo", where=u < F.lit(int(round(fraction * buckets))))
            .select("id_venta", F.year("fecha").alias("anio"), "costo"))
