"""Merging the records of people who were registered more than once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.plans.quality import person_dedup_clusters
from sanatorio.session import materialise, scratch_path
from sanatorio.sources.schema import PRIMARY_KEYS, SCHEMAS
from sanatorio.sources.tables import Tables, as_tables, table_path

# Tables that refer to persons, with the name under which their distinct rows are counted.
REFERRING = {"paciente": "pacientes", "personal": "empleos", "venta": "ventas"}


def merge_duplicate_persons(spark: SparkSession, source: str | Tables, output: str | None = None) -> DataFrame:
    """Merge person records of the same individual into one and move references to it.

    The record with the smallest id survives.  It keeps its own names and birth
    date; every other value comes from the first record that has one.
    References of patients, staff and sales follow.  The merged persons, with
    ``registros`` records each, and the three other tables are written to
    ``<output>/<table>.parquet``, by default in a new folder under the shared
    checkpoint folder.  Returns the persons with the number of rows that refer to each.
    """
    t = as_tables(spark, source)
    out = output or scratch_path(spark, "personas")
    clusters = materialise(person_dedup_clusters(spark, t).select("id_persona", "cluster"))
    moved = clusters.filter("id_persona != cluster")

    fields = SCHEMAS["persona"].fieldNames()
    own, filled = ["nombre", "paterno", "nacimiento"], [c for c in fields if c not in ("id_persona", "nombre", "paterno", "nacimiento")]
    persons = (t.persona.join(clusters, "id_persona", "left").groupBy(F.coalesce("cluster", "id_persona").alias("_id"))
               .agg(*[F.min_by(c, "id_persona").alias(c) for c in own],
                    *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id_persona"))).alias(c) for c in filled],
                    F.count("*").alias("registros")).withColumnRenamed("_id", "id_persona"))
    persons.select(*fields, "registros").write.mode("overwrite").parquet(table_path(out, "persona"))

    merged = spark.read.parquet(os.path.join(out, "persona.parquet"))
    for table, counted in REFERRING.items():
        rows = t[table]
        # Only rows with a person can move, so those without aren't shuffled for it.
        known = rows.filter("id_persona IS NOT NULL").join(moved, "id_persona", "left").withColumn(
            "id_persona", F.coalesce("cluster", "id_persona")).select(rows.columns)
        known.unionByName(rows.filter("id_persona IS NULL")).write.mode("overwrite").parquet(table_path(out, table))
        counts = (spark.read.schema(SCHEMAS[table]).parquet(table_path(out, table)).filter("id_persona IS NOT NULL")
                  .groupBy("id_persona").agg(F.count_distinct(PRIMARY_KEYS[table][0]).alias(counted)))
        merged = merged.join(counts, "id_persona", "left").withColumn(counted, F.coalesce(counted, F.lit(0).cast("bigint")))
    return merged.select("id_persona", "nombre", "paterno", "materno", "correo", "nacimiento", "telefono", "id_genero", "id_direccion",
                         "registros", *REFERRING.values())
