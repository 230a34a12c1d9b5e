"""Clinical analytics over consultations and admissions.

Consultations may hold exact repeated rows and are de-duplicated by
``id_consulta``; admission ids are unique.  Day-level jobs (census, bed
occupancy) never expand stays into days: they sum +1/-1 changes over the
calendar, so their cost follows the number of stays, not their length.  Per-patient sequence jobs never sort one
patient in one task: readmissions window over distinct patient-days (bounded
by the calendar), chains and timelines number rows in one global order
through range partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sanatorio.functions.columns import catalog_list, money_sum, normalise_text, stay_days
from sanatorio.operators.keys import dense_positions, number_within_groups, running_max
from sanatorio.plans.common import consultations, sales
from sanatorio.sources.tables import as_tables

MONEY38 = DecimalType(38, 2)


def _label(t, lst: str, key: str, name: str) -> DataFrame:
    return catalog_list(t.catalogo, lst, "clave", "etiqueta").select(
        F.col("clave").alias(key), F.col("etiqueta").alias(name))


# --------------------------------------------------------------------------
# Consultations


def consultation_revenue_by_specialty(spark: SparkSession, source) -> DataFrame:
    """Consultations, revenue and distinct patients per specialty label and year."""
    t = as_tables(spark, source)
    c = consultations(t, "fecha", "precio", "id_especialidad", "id_paciente").join(
        _label(t, "especialidad", "id_especialidad", "especialidad"), "id_especialidad", "left")
    return c.groupBy("especialidad", F.year("fecha").alias("anio")).agg(
        F.count(F.lit(1)).alias("consultas"), money_sum("precio").alias("ingresos"),
        F.count_distinct("id_paciente").alias("pacientes"))


CONSULTATION_REVENUE_BY_SPECIALTY_SQL = """
WITH c AS (SELECT DISTINCT id_consulta, fecha, precio, id_especialidad, id_paciente FROM consulta)
SELECT k.etiqueta AS especialidad, CAST(year(fecha) AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS consultas,
  CAST(sum(precio) AS DECIMAL(38,2)) AS ingresos, CAST(count(DISTINCT id_paciente) AS BIGINT) AS pacientes
FROM c LEFT JOIN catalogo k ON k.catalogo = 'especialidad' AND k.clave = c.id_especialidad
GROUP BY 1, 2
"""


def doctor_workload(spark: SparkSession, source) -> DataFrame:
    """Consultations, distinct patients and the busiest day's count per doctor and month."""
    t = as_tables(spark, source)
    c = (consultations(t, "fecha", "id_personal", "id_paciente", where=F.col("id_personal").isNotNull())
         .withColumn("mes", F.trunc("fecha", "month")))
    per_month = c.groupBy("id_personal", "mes").agg(
        F.count(F.lit(1)).alias("consultas"), F.count_distinct("id_paciente").alias("pacientes"))
    busiest = (c.groupBy("id_personal", "mes", "fecha").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("id_personal", "mes").agg(F.max("_n").alias("max_dia")))
    return per_month.join(busiest, ["id_personal", "mes"])


DOCTOR_WORKLOAD_SQL = """
WITH c AS (SELECT DISTINCT id_consulta, fecha, id_personal, id_paciente FROM consulta WHERE id_personal IS NOT NULL),
d AS (SELECT id_personal, date_trunc('month', fecha)::DATE AS mes, fecha, count(*) AS n FROM c GROUP BY ALL)
SELECT m.id_personal, m.mes, CAST(m.consultas AS BIGINT) AS consultas, CAST(m.pacientes AS BIGINT) AS pacientes,
  CAST(x.max_dia AS BIGINT) AS max_dia
FROM (SELECT id_personal, date_trunc('month', fecha)::DATE AS mes, count(*) AS consultas,
             count(DISTINCT id_paciente) AS pacientes FROM c GROUP BY ALL) m
JOIN (SELECT id_personal, mes, max(n) AS max_dia FROM d GROUP BY ALL) x USING (id_personal, mes)
"""


def consulting_room_use(spark: SparkSession, source) -> DataFrame:
    """Consultations and days in use per consulting room, floor and year."""
    t = as_tables(spark, source)
    rooms = catalog_list(t.catalogo, "consultorio").select(
        F.col("clave").alias("id_consultorio"), F.col("numero").alias("consultorio"), F.col("padre").alias("_piso"))
    floors = catalog_list(t.catalogo, "piso").select(F.col("clave").alias("_piso"), F.col("numero").alias("npiso"))
    located = rooms.join(floors, "_piso", "left").select("id_consultorio", "consultorio", "npiso")
    c = (consultations(t, "fecha", "id_consultorio", where=F.col("id_consultorio").isNotNull())
         .join(F.broadcast(located), "id_consultorio", "left"))
    return c.groupBy("consultorio", "npiso", F.year("fecha").alias("anio")).agg(
        F.count(F.lit(1)).alias("consultas"), F.count_distinct("fecha").alias("dias_con_uso"))


CONSULTING_ROOM_USE_SQL = """
WITH c AS (SELECT DISTINCT id_consulta, fecha, id_consultorio FROM consulta WHERE id_consultorio IS NOT NULL),
r AS (SELECT r.clave, r.numero AS consultorio, f.numero AS npiso FROM catalogo r
      LEFT JOIN catalogo f ON f.catalogo = 'piso' AND f.clave = r.padre WHERE r.catalogo = 'consultorio')
SELECT r.consultorio, r.npiso, CAST(year(c.fecha) AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS consultas,
  CAST(count(DISTINCT c.fecha) AS BIGINT) AS dias_con_uso
FROM c LEFT JOIN r ON r.clave = c.id_consultorio GROUP BY 1, 2, 3
"""


def diagnosis_term_frequency(spark: SparkSession, source) -> DataFrame:
    """Consultations per year mentioning each diagnosis term (split at commas and periods)."""
    t = as_tables(spark, source)
    c = consultations(t, "fecha", "diagnostico", where=F.col("diagnostico").isNotNull())
    terms = (c.select("id_consulta", F.year("fecha").alias("anio"),
                      F.explode(F.split("diagnostico", "[,.]")).alias("_t"))
             .select("id_consulta", "anio", normalise_text(F.col("_t")).alias("termino"))
             .filter(F.col("termino") != "").distinct())
    return terms.groupBy("anio", "termino").agg(F.count(F.lit(1)).alias("consultas"))


DIAGNOSIS_TERM_FREQUENCY_SQL = r"""
WITH c AS (SELECT DISTINCT id_consulta, fecha, diagnostico FROM consulta WHERE diagnostico IS NOT NULL),
p AS (SELECT id_consulta, year(fecha) AS anio, unnest(regexp_split_to_array(diagnostico, '[,.]')) AS t FROM c),
n AS (SELECT DISTINCT id_consulta, anio,
        lower(regexp_replace(regexp_replace(t, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+', ' ', 'g')) AS termino
      FROM p)
SELECT CAST(anio AS INTEGER) AS anio, termino, CAST(count(*) AS BIGINT) AS consultas FROM n
WHERE termino <> '' GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Admissions


def discharge_anomalies(spark: SparkSession, source) -> DataFrame:
    """Admissions discharged strictly before they started."""
    t = as_tables(spark, source)
    return (t.ingreso.filter(F.col("fechaegreso") < F.col("fechaingreso"))
            .select("id_ingreso", "id_paciente", "fechaingreso", "fechaegreso",
                    F.datediff("fechaingreso", "fechaegreso").alias("dias_negativos")))


DISCHARGE_ANOMALIES_SQL = """
SELECT id_ingreso, id_paciente, fechaingreso, fechaegreso, CAST(fechaingreso - fechaegreso AS INTEGER) AS dias_negativos
FROM ingreso WHERE fechaegreso < fechaingreso
"""


def _finished(t) -> DataFrame:
    return (t.ingreso.filter(F.col("fechaegreso") >= F.col("fechaingreso"))
            .withColumn("dias", stay_days(F.col("fechaingreso"), F.col("fechaegreso"))))


def length_of_stay_by_motive(spark: SparkSession, source) -> DataFrame:
    """Count, mean, maximum and total length of finished stays per admission motive."""
    t = as_tables(spark, source)
    s = _finished(t).join(_label(t, "motivo", "id_motivo", "motivo"), "id_motivo", "left")
    return s.groupBy("motivo").agg(
        F.count(F.lit(1)).alias("estancias"), F.avg("dias").cast("double").alias("dias_promedio"),
        F.max("dias").alias("dias_max"), F.sum("dias").cast("bigint").alias("dias_total"))


LENGTH_OF_STAY_BY_MOTIVE_SQL = """
SELECT k.etiqueta AS motivo, CAST(count(*) AS BIGINT) AS estancias,
  avg(fechaegreso - fechaingreso + 1)::DOUBLE AS dias_promedio,
  CAST(max(fechaegreso - fechaingreso + 1) AS INTEGER) AS dias_max,
  CAST(sum(fechaegreso - fechaingreso + 1) AS BIGINT) AS dias_total
FROM ingreso i LEFT JOIN catalogo k ON k.catalogo = 'motivo' AND k.clave = i.id_motivo
WHERE fechaegreso >= fechaingreso GROUP BY 1
"""


def open_admissions(spark: SparkSession, source, corte: str = "2024-12-31") -> DataFrame:
    """Open admissions with the patient's name and days elapsed up to ``corte``."""
    t = as_tables(spark, source)
    names = (t.paciente.select("id_paciente", "id_persona").dropDuplicates(["id_paciente"])
             .join(t.persona.select("id_persona", "nombre", "paterno").dropDuplicates(["id_persona"]),
                   "id_persona", "left"))
    return (t.ingreso.filter(F.col("fechaegreso").isNull())
            .select("id_ingreso", "id_paciente", "fechaingreso")
            .join(names, "id_paciente", "left")
            .select("id_ingreso", "id_paciente", "nombre", "paterno", "fechaingreso",
                    F.datediff(F.to_date(F.lit(corte)), F.col("fechaingreso")).alias("dias")))


OPEN_ADMISSIONS_SQL = """
SELECT i.id_ingreso, i.id_paciente, pe.nombre, pe.paterno, i.fechaingreso,
  CAST(DATE '2024-12-31' - i.fechaingreso AS INTEGER) AS dias
FROM ingreso i LEFT JOIN paciente p ON p.id_paciente = i.id_paciente
LEFT JOIN persona pe ON pe.id_persona = p.id_persona
WHERE i.fechaegreso IS NULL
"""


def _calendar(first: Column, last: Column, bounds: DataFrame) -> DataFrame:
    """One row per day from ``first`` to ``last`` (evaluated over the one-row ``bounds``)."""
    return bounds.select(F.explode(F.sequence(first, last)).alias("dia"))


def daily_census(spark: SparkSession, source) -> DataFrame:
    """Admissions and distinct patients in hospital on each day, with admissions and discharges that day.

    Stays are never expanded into days.  Each stay adds +1 on its first day
    and -1 after its last (open stays last until the latest date in the
    table); a running sum over the calendar gives the admissions in
    hospital.  For distinct patients, each patient's stays are taken in
    start order and each contributes only the days not covered by the
    patient's earlier stays, so the contributions are disjoint and the same
    running sum counts patients.  The running sums run over the calendar
    (one row per day of the table's date span), whose size does not depend
    on the number of stays.
    """
    t = as_tables(spark, source)
    adm = t.ingreso.select("id_ingreso", "id_paciente", "fechaingreso", "fechaegreso")
    bounds = adm.agg(F.min("fechaingreso").alias("_first"),
                     F.greatest(F.max("fechaingreso"), F.max("fechaegreso")).alias("_last"))
    stays = (adm.crossJoin(F.broadcast(bounds))
             .withColumn("_end", F.coalesce("fechaegreso", "_last"))
             .filter(F.col("_end") >= F.col("fechaingreso")))
    active = stays.select(F.col("fechaingreso").alias("dia"), F.lit(1).alias("_a")).unionByName(
        stays.select(F.date_add("_end", 1).alias("dia"), F.lit(-1).alias("_a")))
    # Days each stay adds to its patient's coverage, after the patient's earlier stays.
    order = [F.asc("id_paciente"), F.asc("fechaingreso"), F.asc("_end"), F.asc("id_ingreso")]
    numbered = dense_positions(stays.filter(F.col("id_paciente").isNotNull())
                               .select("id_ingreso", "id_paciente", "fechaingreso", "_end"), order, col="_pos")
    reach = running_max(numbered, "_pos", F.struct("id_paciente", "_end"), "_reach")
    prev = reach.select((F.col("_pos") + 1).alias("_pos"), F.col("_reach").alias("_prev"))
    covered = F.when(F.col("_prev.id_paciente") == F.col("id_paciente"), F.col("_prev._end"))
    news = (reach.join(prev, "_pos", "left")
            .withColumn("_from", F.greatest("fechaingreso", F.date_add(covered, 1)))
            .filter(F.col("_from").isNull() | (F.col("_from") <= F.col("_end")))
            .withColumn("_from", F.coalesce("_from", "fechaingreso")))
    patients = news.select(F.col("_from").alias("dia"), F.lit(1).alias("_p")).unionByName(
        news.select(F.date_add("_end", 1).alias("dia"), F.lit(-1).alias("_p")))
    deltas = (active.withColumn("_p", F.lit(0)).unionByName(patients.withColumn("_a", F.lit(0)))
              .groupBy("dia").agg(F.sum("_a").alias("_a"), F.sum("_p").alias("_p")))
    ins = adm.groupBy(F.col("fechaingreso").alias("dia")).agg(F.count(F.lit(1)).alias("admisiones"))
    outs = (adm.filter(F.col("fechaegreso").isNotNull())
            .groupBy(F.col("fechaegreso").alias("dia")).agg(F.count(F.lit(1)).alias("altas")))
    running = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (_calendar(F.col("_first"), F.col("_last"), bounds).join(deltas, "dia", "left")
            .select("dia",
                    F.sum(F.coalesce("_a", F.lit(0))).over(running).cast("bigint").alias("ingresos_activos"),
                    F.sum(F.coalesce("_p", F.lit(0))).over(running).cast("bigint").alias("pacientes"))
            .filter(F.col("ingresos_activos") > 0))
    return (days.join(ins, "dia", "left").join(outs, "dia", "left")
            .select("dia", "ingresos_activos", "pacientes",
                    F.coalesce("admisiones", F.lit(0)).cast("bigint").alias("admisiones"),
                    F.coalesce("altas", F.lit(0)).cast("bigint").alias("altas")))


DAILY_CENSUS_SQL = """
WITH last AS (SELECT greatest(max(fechaingreso), max(fechaegreso)) AS l FROM ingreso),
o AS (SELECT i.id_paciente, unnest(generate_series(i.fechaingreso, coalesce(i.fechaegreso, last.l), INTERVAL 1 DAY))::DATE AS dia
      FROM ingreso i, last WHERE coalesce(i.fechaegreso, last.l) >= i.fechaingreso),
d AS (SELECT dia, count(*) AS a, count(DISTINCT id_paciente) AS p FROM o GROUP BY dia)
SELECT d.dia, CAST(d.a AS BIGINT) AS ingresos_activos, CAST(d.p AS BIGINT) AS pacientes,
  CAST((SELECT count(*) FROM ingreso WHERE fechaingreso = d.dia) AS BIGINT) AS admisiones,
  CAST((SELECT count(*) FROM ingreso WHERE fechaegreso = d.dia) AS BIGINT) AS altas
FROM d
"""


def bed_occupancy(spark: SparkSession, source) -> DataFrame:
    """Bed-days used per bed type and year, and (bed, day) pairs booked by two or more admissions.

    Stays are never expanded into days: each (admission, distinct bed) adds
    +1 on the first day and -1 after the last, the deltas are summed per
    (bed, day), and a running sum per bed turns the change days into
    segments of constant occupancy.  A bed has at most one change row per
    calendar day, so each bed's window is bounded by the calendar.  Segments
    are then split at year ends and their lengths summed.
    """
    t = as_tables(spark, source)
    beds = _label(t, "cama", "_cama", "tipocama")
    stays = (t.ingreso.filter(F.col("fechaegreso") >= F.col("fechaingreso"))
             .select("id_ingreso", "fechaingreso", "fechaegreso",
                     F.explode(F.array_distinct("camas")).alias("_cama"))
             .filter(F.col("_cama").isNotNull())
             .join(beds, "_cama"))
    deltas = (stays.select("_cama", "tipocama", F.col("fechaingreso").alias("dia"), F.lit(1).alias("_d"))
              .unionByName(stays.select("_cama", "tipocama", F.date_add("fechaegreso", 1).alias("dia"),
                                        F.lit(-1).alias("_d")))
              .groupBy("_cama", "tipocama", "dia").agg(F.sum("_d").alias("_d")))
    w = Window.partitionBy("_cama").orderBy("dia")
    segments = (deltas.select("_cama", "tipocama", F.col("dia").alias("_from"),
                              F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
                              F.date_sub(F.lead("dia").over(w), 1).alias("_to"))
                .filter((F.col("_n") >= 1) & F.col("_to").isNotNull()))
    years = F.sequence(F.year("_from"), F.year("_to"))
    pieces = (segments.select("tipocama", "_from", "_to", "_n", F.explode(years).alias("anio"))
              .withColumn("_days", F.datediff(
                  F.least("_to", F.make_date(F.col("anio"), F.lit(12), F.lit(31))),
                  F.greatest("_from", F.make_date(F.col("anio"), F.lit(1), F.lit(1)))) + 1))
    return pieces.groupBy("tipocama", "anio").agg(
        F.sum("_days").cast("bigint").alias("dias_cama"),
        F.sum(F.when(F.col("_n") >= 2, F.col("_days")).otherwise(0)).cast("bigint").alias("dobles"))


BED_OCCUPANCY_SQL = """
WITH s AS (SELECT id_ingreso, fechaingreso, fechaegreso, unnest(list_distinct(camas)) AS cama FROM ingreso
           WHERE fechaegreso >= fechaingreso),
d AS (SELECT k.etiqueta AS tipocama, s.cama, unnest(generate_series(fechaingreso, fechaegreso, INTERVAL 1 DAY))::DATE AS dia
      FROM s JOIN catalogo k ON k.catalogo = 'cama' AND k.clave = s.cama),
b AS (SELECT tipocama, cama, dia, count(*) AS n FROM d GROUP BY ALL)
SELECT tipocama, CAST(year(dia) AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS dias_cama,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS dobles
FROM b GROUP BY 1, 2
"""


def readmission_30d(spark: SparkSession, source, ventana: int = 30) -> DataFrame:
    """Discharges followed within ``ventana`` days by another admission of the same patient, per year.

    Admission starts are first counted per (patient, day), so each patient
    contributes at most one row per calendar day however many admissions it
    has; a range window over those day rows counts the starts 0..ventana days
    after each day.  Each discharge looks up its day's count and discounts
    its own admission when that falls in the range (same-day or reversed
    stays).
    """
    t = as_tables(spark, source)
    adm = t.ingreso.filter(F.col("id_paciente").isNotNull()).select(
        "id_ingreso", "id_paciente", "fechaingreso", "fechaegreso")
    epoch = F.lit("1970-01-01").cast("date")
    starts = adm.select("id_paciente", F.datediff("fechaingreso", epoch).alias("_d"), F.lit(1).alias("_n"))
    discharges = adm.filter(F.col("fechaegreso").isNotNull())
    end_days = discharges.select("id_paciente", F.datediff("fechaegreso", epoch).alias("_d"), F.lit(0).alias("_n"))
    days = starts.unionByName(end_days).groupBy("id_paciente", "_d").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy("id_paciente").orderBy("_d").rangeBetween(0, ventana)
    ahead = days.select("id_paciente", "_d", F.sum("_n").over(w).alias("_ahead"))
    own = ((F.col("fechaingreso") >= F.col("fechaegreso"))
           & (F.datediff("fechaingreso", "fechaegreso") <= ventana)).cast("int")
    dis = (discharges.withColumn("_d", F.datediff("fechaegreso", epoch))
           .join(ahead, ["id_paciente", "_d"])
           .withColumn("_re", (F.col("_ahead") - own) > 0))
    return (dis.groupBy(F.year("fechaegreso").alias("anio"))
            .agg(F.count(F.lit(1)).alias("altas"), F.count_if("_re").alias("reingresos"))
            .withColumn("tasa", F.col("reingresos").cast("double") / F.col("altas")))


READMISSION_30D_SQL = """
WITH a AS (SELECT * FROM ingreso WHERE id_paciente IS NOT NULL),
d AS (SELECT x.id_ingreso, x.fechaegreso,
        EXISTS (SELECT 1 FROM a y WHERE y.id_paciente = x.id_paciente AND y.id_ingreso <> x.id_ingreso
                AND y.fechaingreso >= x.fechaegreso AND y.fechaingreso <= x.fechaegreso + 30) AS re
      FROM a x WHERE x.fechaegreso IS NOT NULL)
SELECT CAST(year(fechaegreso) AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS altas,
  CAST(count(*) FILTER (WHERE re) AS BIGINT) AS reingresos, count(*) FILTER (WHERE re)::DOUBLE / count(*) AS tasa
FROM d GROUP BY 1
"""


def readmission_chains(spark: SparkSession, source, ventana: int = 30) -> DataFrame:
    """Chain of each admission: its chain's first admission and its place in the chain.

    An admission continues the chain of the patient's previous admission
    (by date, then id) when that one was discharged and the gap to the new
    admission is 0..ventana days.

    All admissions are numbered in one global (patient, date, id) order
    through range partitions, so a patient with very many admissions spans
    several tasks.  The previous admission is an equi-join on position - 1,
    and each admission's chain head is the running maximum of head positions
    (computed over fixed-size position buckets), never a window per patient.
    """
    t = as_tables(spark, source)
    adm = t.ingreso.filter(F.col("id_paciente").isNotNull()).select(
        "id_ingreso", "id_paciente", "fechaingreso", "fechaegreso")
    order = [F.asc("id_paciente"), F.asc_nulls_first("fechaingreso"), F.asc("id_ingreso")]
    numbered = dense_positions(adm, order, col="_pos")
    prev = numbered.select((F.col("_pos") + 1).alias("_pos"), F.col("id_paciente").alias("_pp"),
                           F.col("fechaegreso").alias("_pfe"))
    gap = F.datediff(F.col("fechaingreso"), F.col("_pfe"))
    continues = (F.col("_pp") == F.col("id_paciente")) & F.col("_pfe").isNotNull() & (gap >= 0) & (gap <= ventana)
    flagged = numbered.join(prev, "_pos", "left").withColumn("_start", ~F.coalesce(continues, F.lit(False)))
    head = F.when(F.col("_start"), F.struct(F.col("_pos").alias("p"), F.col("id_ingreso").alias("i")))
    scanned = running_max(flagged, "_pos", head, "_head")
    return scanned.select(
        "id_ingreso", "id_paciente", F.col("_head.i").alias("cadena"),
        (F.col("_pos") - F.col("_head.p") + 1).cast("int").alias("posicion"))


READMISSION_CHAINS_SQL = """
WITH a AS (SELECT id_ingreso, id_paciente, fechaingreso, fechaegreso,
             lag(fechaegreso) OVER (PARTITION BY id_paciente ORDER BY fechaingreso, id_ingreso) AS po
           FROM ingreso WHERE id_paciente IS NOT NULL),
f AS (SELECT *, CASE WHEN po IS NOT NULL AND fechaingreso - po BETWEEN 0 AND 30 THEN 0 ELSE 1 END AS st FROM a),
c AS (SELECT *, sum(st) OVER (PARTITION BY id_paciente ORDER BY fechaingreso, id_ingreso
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ch FROM f)
SELECT id_ingreso, id_paciente,
  first_value(id_ingreso) OVER (PARTITION BY id_paciente, ch ORDER BY fechaingreso, id_ingreso) AS cadena,
  CAST(row_number() OVER (PARTITION BY id_paciente, ch ORDER BY fechaingreso, id_ingreso) AS INTEGER) AS posicion
FROM c
"""


# --------------------------------------------------------------------------
# Patients


def patient_visit_history(spark: SparkSession, source) -> DataFrame:
    """Per patient: first and last consultation, consultations, admissions and days in hospital."""
    t = as_tables(spark, source)
    c = (consultations(t, "id_paciente", "fecha", where=F.col("id_paciente").isNotNull())
         .groupBy("id_paciente").agg(F.min("fecha").alias("primera"), F.max("fecha").alias("ultima"),
                                     F.count(F.lit(1)).alias("consultas")))
    done = F.col("fechaegreso") >= F.col("fechaingreso")
    i = (t.ingreso.filter(F.col("id_paciente").isNotNull())
         .groupBy("id_paciente").agg(
             F.count(F.lit(1)).alias("ingresos"),
             F.sum(F.when(done, stay_days(F.col("fechaingreso"), F.col("fechaegreso"))).otherwise(0))
             .cast("bigint").alias("dias_hospital")))
    return c.join(i, "id_paciente", "full").select(
        "id_paciente", "primera", "ultima",
        F.coalesce("consultas", F.lit(0)).cast("bigint").alias("consultas"),
        F.coalesce("ingresos", F.lit(0)).cast("bigint").alias("ingresos"),
        F.coalesce("dias_hospital", F.lit(0)).cast("bigint").alias("dias_hospital"))


PATIENT_VISIT_HISTORY_SQL = """
WITH c AS (SELECT id_paciente, min(fecha) AS primera, max(fecha) AS ultima, count(*) AS consultas
           FROM (SELECT DISTINCT id_consulta, id_paciente, fecha FROM consulta WHERE id_paciente IS NOT NULL) GROUP BY 1),
i AS (SELECT id_paciente, count(*) AS ingresos,
        sum(CASE WHEN fechaegreso >= fechaingreso THEN fechaegreso - fechaingreso + 1 ELSE 0 END) AS dias
      FROM ingreso WHERE id_paciente IS NOT NULL GROUP BY 1)
SELECT coalesce(c.id_paciente, i.id_paciente) AS id_paciente, c.primera, c.ultima,
  CAST(coalesce(c.consultas, 0) AS BIGINT) AS consultas, CAST(coalesce(i.ingresos, 0) AS BIGINT) AS ingresos,
  CAST(coalesce(i.dias, 0) AS BIGINT) AS dias_hospital
FROM c FULL JOIN i ON c.id_paciente = i.id_paciente
"""

# Age bands at admission, in completed years.
AGE_BANDS = [(0, 14, "0-14"), (15, 29, "15-29"), (30, 44, "30-44"), (45, 59, "45-59"), (60, 74, "60-74")]


def completed_years(born, on):
    """Age in completed years on date ``on`` for birth date ``born``."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def patient_age_profile(spark: SparkSession, source) -> DataFrame:
    """Admissions per year, age band at admission and gender label."""
    t = as_tables(spark, source)
    people = (t.paciente.select("id_paciente", "id_persona").dropDuplicates(["id_paciente"])
              .join(t.persona.select("id_persona", "nacimiento", "id_genero").dropDuplicates(["id_persona"]),
                    "id_persona")
              .join(_label(t, "genero", "id_genero", "genero"), "id_genero", "left"))
    adm = t.ingreso.select("id_paciente", "fechaingreso").join(people, "id_paciente")
    edad = completed_years(F.col("nacimiento"), F.col("fechaingreso"))
    banda = F.when(edad < 0, "neg")
    for lo, hi, name in AGE_BANDS:
        banda = banda.when(edad <= hi, name)
    banda = banda.otherwise("75+")
    return adm.groupBy(F.year("fechaingreso").alias("anio"), banda.alias("banda"), "genero").agg(
        F.count(F.lit(1)).alias("ingresos"))


PATIENT_AGE_PROFILE_SQL = """
WITH a AS (SELECT i.fechaingreso, pe.nacimiento, g.etiqueta AS genero,
             year(i.fechaingreso) - year(pe.nacimiento)
             - CASE WHEN month(i.fechaingreso) < month(pe.nacimiento)
                      OR (month(i.fechaingreso) = month(pe.nacimiento) AND day(i.fechaingreso) < day(pe.nacimiento))
                    THEN 1 ELSE 0 END AS edad
           FROM ingreso i JOIN paciente p ON p.id_paciente = i.id_paciente
           JOIN persona pe ON pe.id_persona = p.id_persona
           LEFT JOIN catalogo g ON g.catalogo = 'genero' AND g.clave = pe.id_genero)
SELECT CAST(year(fechaingreso) AS INTEGER) AS anio,
  CASE WHEN edad < 0 THEN 'neg' WHEN edad <= 14 THEN '0-14' WHEN edad <= 29 THEN '15-29' WHEN edad <= 44 THEN '30-44'
       WHEN edad <= 59 THEN '45-59' WHEN edad <= 74 THEN '60-74' ELSE '75+' END AS banda,
  genero, CAST(count(*) AS BIGINT) AS ingresos
FROM a GROUP BY 1, 2, 3
"""


def patients_by_region(spark: SparkSession, source) -> DataFrame:
    """Patients, O+ patients and patients without blood type per state and municipality of residence."""
    t = as_tables(spark, source)
    mun = catalog_list(t.catalogo, "municipio").select(
        F.col("clave").alias("id_municipio"), F.col("etiqueta").alias("_mun"), F.col("padre").alias("_est"))
    est = catalog_list(t.catalogo, "estado").select(F.col("clave").alias("_est"), F.col("etiqueta").alias("_estado"))
    place = (t.direccion.select("id_direccion", "id_municipio").dropDuplicates(["id_direccion"])
             .join(mun, "id_municipio").join(est, "_est").select("id_direccion", "_mun", "_estado"))
    p = (t.paciente.select("id_persona", "id_tiposangre")
         .join(t.persona.select("id_persona", "id_direccion").dropDuplicates(["id_persona"]), "id_persona")
         .join(place, "id_direccion", "left"))
    return p.groupBy(F.col("_estado").alias("estado"), F.col("_mun").alias("municipio")).agg(
        F.count(F.lit(1)).alias("pacientes"), F.count_if(F.col("id_tiposangre") == 7).alias("o_positivo"),
        F.count_if(F.col("id_tiposangre").isNull()).alias("sin_tipo"))


PATIENTS_BY_REGION_SQL = """
WITH place AS (SELECT d.id_direccion, m.etiqueta AS mun, e.etiqueta AS est FROM direccion d
               JOIN catalogo m ON m.catalogo = 'municipio' AND m.clave = d.id_municipio
               JOIN catalogo e ON e.catalogo = 'estado' AND e.clave = m.padre)
SELECT pl.est AS estado, pl.mun AS municipio, CAST(count(*) AS BIGINT) AS pacientes,
  CAST(count(*) FILTER (WHERE p.id_tiposangre = 7) AS BIGINT) AS o_positivo,
  CAST(count(*) FILTER (WHERE p.id_tiposangre IS NULL) AS BIGINT) AS sin_tipo
FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona
LEFT JOIN place pl ON pl.id_direccion = pe.id_direccion GROUP BY 1, 2
"""


def patient_timeline(spark: SparkSession, source) -> DataFrame:
    """Every person's purchases, consultations and admissions in date order.

    ``orden`` is the event's position in its person's list, numbered in one
    global (person, date, kind, id) order through range partitions, so a
    person with a very long history is spread over several tasks instead of
    being sorted in one.
    """
    t = as_tables(spark, source)
    pac = t.paciente.select("id_paciente", "id_persona").dropDuplicates(["id_paciente"])
    compras = (sales(t, "id_persona", "fecha", "costo", where=F.col("id_persona").isNotNull())
               .select("id_persona", F.lit("compra").alias("tipo"), F.col("id_venta").alias("id_evento"),
                       "fecha", F.col("costo").alias("importe")))
    cons = (consultations(t, "id_paciente", "fecha", "precio").join(pac, "id_paciente")
            .select("id_persona", F.lit("consulta").alias("tipo"), F.col("id_consulta").alias("id_evento"),
                    "fecha", F.col("precio").alias("importe")))
    ing = (t.ingreso.select("id_ingreso", "id_paciente", "fechaingreso", "preciopd").join(pac, "id_paciente")
           .select("id_persona", F.lit("ingreso").alias("tipo"), F.col("id_ingreso").alias("id_evento"),
                   F.col("fechaingreso").alias("fecha"), F.col("preciopd").alias("importe")))
    events = compras.unionByName(cons).unionByName(ing)
    order = [F.asc_nulls_first("fecha"), F.asc("tipo"), F.asc("id_evento")]
    return number_within_groups(events, ["id_persona"], order, "orden").select(
        "id_persona", "tipo", "id_evento", "fecha", "importe", "orden")


PATIENT_TIMELINE_SQL = """
WITH e AS (
  SELECT id_persona, 'compra' AS tipo, id_venta AS id_evento, fecha, costo AS importe
  FROM (SELECT DISTINCT id_venta, id_persona, fecha, costo FROM venta) WHERE id_persona IS NOT NULL
  UNION ALL
  SELECT p.id_persona, 'consulta', c.id_consulta, c.fecha, c.precio
  FROM (SELECT DISTINCT id_consulta, id_paciente, fecha, precio FROM consulta) c JOIN paciente p ON p.id_paciente = c.id_paciente
  UNION ALL
  SELECT p.id_persona, 'ingreso', i.id_ingreso, i.fechaingreso, i.preciopd
  FROM ingreso i JOIN paciente p ON p.id_paciente = i.id_paciente)
SELECT id_persona, tipo, id_evento, fecha, importe,
  CAST(row_number() OVER (PARTITION BY id_persona ORDER BY fecha NULLS FIRST, tipo, id_evento) AS BIGINT) AS orden
FROM e
"""


def bed_turnover(spark: SparkSession, source) -> DataFrame:
    """Per bed and month of admission: stays started and idle days since the bed's previous stay.

    Finished stays (discharge on or after admission) on each catalogued bed
    are taken in (bed, admission date, id) order; a stay's idle days are the
    days between the previous stay's discharge on that bed and its own
    admission, minus one (0 when back to back, negative when they overlap).
    The sequence is numbered through range partitions and the previous stay
    is an equi-join on position - 1, since the bed catalogue is small and
    every bed holds a large share of the stays.  One row per (tipocama,
    numcama, mes): estancias, con_previa (stays with an earlier stay on the
    bed), dias_ociosos (sum of idle days) and ociosos_promedio (mean idle
    days over stays with an earlier one).
    """
    t = as_tables(spark, source)
    beds = catalog_list(t.catalogo, "cama", "clave", "etiqueta", "numero").select(
        F.col("clave").alias("_cama"), F.col("etiqueta").alias("tipocama"), F.col("numero").alias("numcama"))
    stays = (t.ingreso.filter(F.col("fechaegreso") >= F.col("fechaingreso"))
             .select("id_ingreso", "fechaingreso", "fechaegreso",
                     F.explode(F.array_distinct("camas")).alias("_cama"))
             .join(beds, "_cama"))
    numbered = dense_positions(stays, [F.asc("_cama"), F.asc("fechaingreso"), F.asc("id_ingreso")], col="_pos")
    prev = numbered.select((F.col("_pos") + 1).alias("_pos"), F.col("_cama").alias("_pcama"),
                           F.col("fechaegreso").alias("_pout"))
    idle = F.when(F.col("_pcama") == F.col("_cama"), F.datediff("fechaingreso", "_pout") - 1)
    seq = numbered.join(prev, "_pos", "left").withColumn("_idle", idle)
    return (seq.groupBy("tipocama", "numcama", F.trunc("fechaingreso", "month").alias("mes"))
            .agg(F.count(F.lit(1)).alias("estancias"), F.count("_idle").alias("con_previa"),
                 F.sum("_idle").cast("bigint").alias("dias_ociosos"),
                 F.avg("_idle").cast("double").alias("ociosos_promedio")))


BED_TURNOVER_SQL = """
WITH s AS (SELECT id_ingreso, fechaingreso, fechaegreso, unnest(list_distinct(camas)) AS cama FROM ingreso
           WHERE fechaegreso >= fechaingreso),
b AS (SELECT s.*, k.etiqueta AS tipocama, k.numero AS numcama FROM s
      JOIN catalogo k ON k.catalogo = 'cama' AND k.clave = s.cama),
q AS (SELECT *, CAST(fechaingreso - lag(fechaegreso) OVER (PARTITION BY cama ORDER BY fechaingreso, id_ingreso) - 1 AS BIGINT)
             AS idle FROM b)
SELECT tipocama, numcama, date_trunc('month', fechaingreso)::DATE AS mes, CAST(count(*) AS BIGINT) AS estancias,
  CAST(count(idle) AS BIGINT) AS con_previa, CAST(sum(idle) AS BIGINT) AS dias_ociosos, avg(idle)::DOUBLE AS ociosos_promedio
FROM q GROUP BY 1, 2, 3
"""
