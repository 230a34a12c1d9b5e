"""Patient safety: spread of infections, allergies against prescriptions, and doctors' titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanatorio.functions.columns import catalog_list
from sanatorio.plans.common import consultations
from sanatorio.session import materialise
from sanatorio.sources.tables import Tables, as_tables

GRAVE_INFECTION = "Infeccion grave"


def _shared_stays(t: Tables, stays: DataFrame) -> DataFrame:
    """Stretches of a month in which a room or staff member always had someone, with who was there and when.

    Columns ``gathering``, ``id_ingreso``, ``start`` and ``end``.  Each stay in a
    stretch shares a day with another one, so an exposure reaches everyone
    who is there from then on.  Months bound how much is sorted in one task.
    """
    rooms = stays.select("id_ingreso", F.explode(F.array_distinct("habitaciones")).alias("id"), F.lit("habitacion").alias("kind"))
    staff = t.personal_ingreso.select("id_ingreso", F.col("id_personal").alias("id"), F.lit("personal").alias("kind"))
    months = F.sequence(F.trunc("fechaingreso", "month"), F.trunc("fechaegreso", "month"), F.expr("INTERVAL 1 MONTH"))
    there = (rooms.unionByName(staff).dropna().distinct()
             .join(stays.select("id_ingreso", "fechaingreso", "fechaegreso"), "id_ingreso")
             .withColumn("month", F.explode(months))
             .withColumn("start", F.greatest("fechaingreso", "month"))
             .withColumn("end", F.least("fechaegreso", F.last_day("month"))))
    place = Window.partitionBy("kind", "id", "month").orderBy("start", "end", "id_ingreso")
    before = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    alone = there.withColumn("begins", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    number = F.sum("begins").over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return alone.select(F.struct("kind", "id", "month", number.alias("number")).alias("gathering"), "id_ingreso", "start", "end")


def infection_exposure(spark: SparkSession, source, motive: str = GRAVE_INFECTION) -> DataFrame:
    """First day on which each admission was exposed to a gravely infected patient, directly or through others.

    Admissions meet on days when both are present and share a room or a staff
    member.  Exposures spread in rounds: from the admissions last exposed, or
    exposed earlier than known, to the gatherings they were in, and on to
    everyone there later.  Pairs of admissions are never formed, and the rounds
    end when nothing changes.
    """
    t = as_tables(spark, source)
    stays = t.ingreso.filter("fechaegreso >= fechaingreso")
    there = materialise(_shared_stays(t, stays))
    labels = catalog_list(t.catalogo, "motivo", "clave", "etiqueta").filter(F.col("etiqueta") == motive)
    exposed = materialise(stays.join(labels, F.col("id_motivo") == F.col("clave"), "left_semi").select(
        "id_ingreso", F.col("fechaingreso").alias("expuesto"), F.lit(True).alias("fuente"), F.lit(True).alias("new")))
    while exposed.filter("new").limit(1).count():
        begun = (exposed.filter("new").join(there, "id_ingreso").filter("end >= expuesto")
                 .groupBy("gathering").agg(F.min(F.greatest("expuesto", "start")).alias("since")))
        reached = (there.join(begun, "gathering").filter("end >= since")
                   .groupBy("id_ingreso").agg(F.min(F.greatest("since", "start")).alias("day")))
        earlier = F.coalesce(F.col("day") < F.col("expuesto"), F.col("day").isNotNull())
        exposed = materialise(exposed.join(reached, "id_ingreso", "full").select(
            "id_ingreso", F.least("expuesto", "day").alias("expuesto"), F.coalesce("fuente", F.lit(False)).alias("fuente"),
            earlier.alias("new")))
    return exposed.drop("new")


def _bare(text: Column) -> Column:
    """Text without outer white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def allergy_alerts(spark: SparkSession, source) -> DataFrame:
    """Prescribed medicines whose substance the patient is allergic to, and whether the pharmacy sold them.

    The substance is the first word of the medicine's label.  Allergies count
    over all patient records of a person.
    """
    t = as_tables(spark, source)
    substance = F.split(_bare(F.col("etiqueta")), r"(?U)\s+")[0]
    medicines = catalog_list(t.catalogo, "medicamento", "clave", "etiqueta").select(
        F.col("clave").alias("id_medicamento"), substance.alias("alergia")).filter("alergia != ''")
    patients = t.paciente.select("id_paciente", "id_persona").dropna()
    allergies = (t.alergia_paciente.join(patients, "id_paciente").select("id_persona", _bare(F.col("alergia")).alias("alergia"))
                 .dropna().distinct())
    seen = consultations(t, "id_paciente", "fecha").join(patients, "id_paciente")
    lines = (t.receta_medicamento.join(medicines, "id_medicamento").join(t.receta.select("id_receta", "id_consulta"), "id_receta")
             .join(seen, "id_consulta").join(allergies, ["id_persona", "alergia"]))
    sold = (t.venta.select("id_venta", "id_receta").dropna().join(t.venta_medicamento.select("id_venta", "id_medicamento"), "id_venta")
            .select("id_receta", "id_medicamento", F.lit(True).alias("sold")).distinct())
    return lines.join(sold, ["id_receta", "id_medicamento"], "left").select(
        "id_medicamento_receta", "id_paciente", "fecha", "id_medicamento", "alergia", F.coalesce("sold", F.lit(False)).alias("vendida"))


ALLERGY_ALERTS_SQL = r"""
WITH m AS (SELECT clave AS id_medicamento, regexp_extract(lower(etiqueta), '^\s*(\S+)', 1) AS alergia
           FROM catalogo WHERE catalogo = 'medicamento'),
a AS (SELECT DISTINCT p.id_persona, lower(regexp_replace(a.alergia, '^\s+|\s+$', '', 'g')) AS alergia
      FROM alergia_paciente a JOIN paciente p USING (id_paciente))
SELECT l.id_medicamento_receta, c.id_paciente, c.fecha, l.id_medicamento, a.alergia,
  EXISTS (SELECT 1 FROM venta v JOIN venta_medicamento vm USING (id_venta)
          WHERE v.id_receta = l.id_receta AND vm.id_medicamento = l.id_medicamento) AS vendida
FROM receta_medicamento l JOIN m USING (id_medicamento) JOIN receta r USING (id_receta)
JOIN (SELECT DISTINCT id_consulta, id_paciente, fecha FROM consulta) c USING (id_consulta)
JOIN paciente p ON p.id_paciente = c.id_paciente
JOIN a ON a.id_persona = p.id_persona AND a.alergia = m.alergia AND a.alergia != ''
"""


def specialty_credentials(spark: SparkSession, source) -> DataFrame:
    """The specialties that each doctor practises, and whether and where the doctor earned the title."""
    t = as_tables(spark, source)
    practised = (consultations(t, "id_personal", "id_especialidad", "fecha",
                               where=F.col("id_personal").isNotNull() & F.col("id_especialidad").isNotNull())
                 .groupBy("id_personal", "id_especialidad").agg(F.count("*").alias("consultas"), F.max("fecha").alias("ultima")))
    first = F.min(F.struct("id_especialista", "universidad"))
    titles = (t.especialista.select("id_especialista", "id_personal", "universidad", F.explode("especialidades").alias("id_especialidad"))
              .dropna(subset=["id_personal", "id_especialidad"]).groupBy("id_personal", "id_especialidad").agg(first.alias("title")))
    labels = catalog_list(t.catalogo, "especialidad", "clave", "etiqueta").toDF("id_especialidad", "especialidad")
    return (practised.join(titles, ["id_personal", "id_especialidad"], "left").join(F.broadcast(labels), "id_especialidad", "left")
            .select("id_personal", "id_especialidad", "especialidad", "consultas", "ultima",
                    F.col("title").isNotNull().alias("acreditado"), F.col("title.universidad").alias("universidad")))


SPECIALTY_CREDENTIALS_SQL = """
WITH c AS (SELECT id_personal, id_especialidad, count(DISTINCT id_consulta) AS consultas, max(fecha) AS ultima FROM consulta
           WHERE id_personal IS NOT NULL AND id_especialidad IS NOT NULL GROUP BY ALL)
SELECT c.id_personal, c.id_especialidad,
  (SELECT any_value(etiqueta) FROM catalogo k WHERE k.catalogo = 'especialidad' AND k.clave = c.id_especialidad) AS especialidad,
  consultas, ultima,
  EXISTS (SELECT 1 FROM especialista e WHERE e.id_personal = c.id_personal AND list_contains(e.especialidades, c.id_especialidad)) AS acreditado,
  (SELECT universidad FROM especialista e WHERE e.id_personal = c.id_personal AND list_contains(e.especialidades, c.id_especialidad)
   ORDER BY id_especialista LIMIT 1) AS universidad
FROM c
"""
