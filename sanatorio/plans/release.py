"""Releasing hospital stays for research without identifying anyone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.functions.columns import catalog_list
from sanatorio.operators.keys import left_lookup
from sanatorio.session import materialise
from sanatorio.sources.tables import as_tables

VALUES = ["genero", "decada", "estado", "municipio"]
# Values given up in turn by those who share theirs with too few.
GIVEN_UP = [[], ["municipio"], ["municipio", "estado"], ["municipio", "estado", "decada"]]


def research_release(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Finished stays with gender, birth decade and residence, each combination shared by at least ``k`` people.

    People who share all four values with enough others keep them.  The rest
    give up the municipality and are compared among themselves, then the state,
    then the decade; whoever is still apart is left out with all stays.
    People without a known residence are compared from the decade on.
    """
    t = as_tables(spark, source)
    towns = catalog_list(t.catalogo, "municipio", "clave", "etiqueta", "padre").toDF("id_municipio", "municipio", "_state")
    states = catalog_list(t.catalogo, "estado", "clave", "etiqueta").toDF("_state", "estado")
    genders = catalog_list(t.catalogo, "genero", "clave", "etiqueta").toDF("id_genero", "genero")
    motives = catalog_list(t.catalogo, "motivo", "clave", "etiqueta").toDF("id_motivo", "motivo")
    homes = (t.direccion.select("id_direccion", "id_municipio").join(F.broadcast(towns), "id_municipio")
             .join(F.broadcast(states), "_state").select("id_direccion", "estado", "municipio"))
    stays = (t.ingreso.filter("fechaegreso >= fechaingreso").join(t.paciente.select("id_paciente", "id_persona"), "id_paciente")
             .join(F.broadcast(motives), "id_motivo", "left")
             .select("id_persona", "motivo", F.datediff("fechaegreso", "fechaingreso").alias("dias")))
    people = left_lookup(t.persona.select("id_persona", "nacimiento", "id_genero", "id_direccion")
                         .join(stays.select("id_persona").distinct(), "id_persona"), homes, "id_direccion", "id_persona")
    people = people.join(F.broadcast(genders), "id_genero", "left").select(
        "id_persona", "genero", (F.floor(F.year("nacimiento") / 10) * 10).cast("int").alias("decada"), "estado", "municipio",
        F.col("municipio").isNotNull().alias("at_home"), F.lit(False).alias("settled"))
    for dropped in GIVEN_UP:
        compared = ~F.col("settled") & (F.col("at_home") | F.lit("estado" in dropped))
        people = materialise(people.withColumns({c: F.when(F.col("settled"), F.col(c)) for c in dropped}) if dropped else people)
        # At most one row per combination of labels and decade.
        shared = (people.filter(compared).groupBy(VALUES).agg(F.count("*").alias("n")).filter(F.col("n") >= k)
                  .select(F.struct(VALUES).alias("_values"), F.lit(True).alias("_enough")))
        people = (people.join(F.broadcast(shared), F.struct(VALUES) == F.col("_values"), "left")
                  .withColumn("settled", F.col("settled") | (compared & F.coalesce("_enough", F.lit(False)))).drop("_values", "_enough"))
    return people.filter("settled").join(stays, "id_persona").select(*VALUES, "motivo", "dias")
