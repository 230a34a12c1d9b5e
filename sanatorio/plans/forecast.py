"""Forecasts for purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.plans.common import sale_lines, sales
from sanatorio.sources.tables import as_tables

SHARE_MONTHS = 60
LEVEL_MONTHS = 12


def medicine_demand_forecast(spark: SparkSession, source, past: int = 12) -> DataFrame:
    """Units of each medicine forecast for next month, and as they would have been for the last ``past`` months.

    A medicine's monthly sales are few and vary by chance, but its share of all
    sales hardly changes.  The forecast is its share over five years times the
    mean monthly units of all medicines over one year, both up to the month before.
    """
    t = as_tables(spark, source)
    units = (sale_lines(t, "id_venta", "id_medicamento", "cantidad").join(sales(t, "fecha"), "id_venta")
             .groupBy("id_medicamento", F.trunc("fecha", "month").alias("sold"))
             .agg(F.sum(F.coalesce("cantidad", F.lit(0))).cast("bigint").alias("unidades")))
    latest = units.agg(F.max("sold")).first()[0]
    last = F.lit(latest).cast("date")
    months = F.sequence(F.add_months(last, 1 - past), F.add_months(last, 1), F.expr("INTERVAL 1 MONTH"))
    # Each month's units count towards the forecasts of the following months.
    ahead = F.filter(months, lambda m: (m > F.col("sold")) & (F.add_months(m, -SHARE_MONTHS) <= F.col("sold")))
    recent = F.when(F.add_months("mes", -LEVEL_MONTHS) <= F.col("sold"), F.col("unidades"))
    history = (units.withColumn("mes", F.explode(ahead)).groupBy("id_medicamento", "mes")
               .agg(F.sum("unidades").alias("own"), F.coalesce(F.sum(recent), F.lit(0)).alias("recent")))
    # One row per forecast month.
    total = F.broadcast(history.groupBy("mes").agg(F.sum("own").alias("all"), (F.sum("recent") / LEVEL_MONTHS).alias("level")))
    rows = units.select("id_medicamento").distinct().withColumn("mes", F.explode(months))
    forecast = F.try_divide(F.col("own") * F.col("level"), F.col("all")).cast("double")
    return (rows.join(units.withColumnRenamed("sold", "mes"), ["id_medicamento", "mes"], "left")
            .join(history, ["id_medicamento", "mes"], "left").join(total, "mes", "left")
            .select("id_medicamento", "mes", F.when(F.col("mes") <= last, F.coalesce("unidades", F.lit(0))).alias("unidades"),
                    F.coalesce(forecast, F.lit(0.0)).alias("pronostico")))
