"""Patient billing and latest-admission lookups, for every patient at once.

Each lookup is a batch job over all persons (or over a table of name
requests) rather than one person per call, so the work is a handful of
aggregations and key joins that partition across the cluster.

Spend is always aggregated per key *before* it is joined to persons:
joining sales, consultations and stays to the person first would multiply
them, and aggregating first also collapses a heavy buyer or patient into one
row before any shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sanatorio.functions.columns import catalog_list, money_sum, stay_days
from sanatorio.operators.keys import lookup_unique
from sanatorio.plans.common import consultations, sales
from sanatorio.sources.tables import Tables, as_tables

NAME_COLS = ["nombre", "paterno", "materno"]
MONEY38 = DecimalType(38, 2)


# --------------------------------------------------------------------------
# Stays


def stay_charges(spark: SparkSession, source) -> DataFrame:
    """Charge of each finished stay: daily rate times days, both end days billed."""
    t = as_tables(spark, source)
    dias = stay_days(F.col("fechaingreso"), F.col("fechaegreso"))
    return (t.ingreso.filter(F.col("fechaegreso").isNotNull())
            .select("id_ingreso", "id_paciente", dias.alias("dias"),
                    (F.col("preciopd") * dias.cast(DecimalType(10, 0))).cast(MONEY38).alias("cargo")))


STAY_CHARGES_SQL = """
SELECT id_ingreso, id_paciente, CAST(fechaegreso - fechaingreso + 1 AS INTEGER) AS dias,
       CAST(preciopd * (fechaegreso - fechaingreso + 1) AS DECIMAL(38,2)) AS cargo
FROM ingreso WHERE fechaegreso IS NOT NULL
"""


def latest_admission_per_patient(spark: SparkSession, source) -> DataFrame:
    """Every admission of a patient on that patient's latest admission date (ties kept).

    Written as a grouped maximum joined back on (patient, date) rather than a
    window, so a patient with very many admissions is pre-aggregated on the
    map side instead of being sorted in one task.
    """
    t = as_tables(spark, source)
    adm = t.ingreso.select("id_paciente", "id_ingreso", "fechaingreso", "fechaegreso").filter(
        F.col("id_paciente").isNotNull())
    return _latest(adm)


def _latest(adm: DataFrame) -> DataFrame:
    last = adm.groupBy("id_paciente").agg(F.max("fechaingreso").alias("fechaingreso"))
    return adm.join(last, ["id_paciente", "fechaingreso"]).select(*adm.columns)


LATEST_ADMISSION_PER_PATIENT_SQL = """
SELECT id_paciente, id_ingreso, fechaingreso, fechaegreso FROM ingreso i
WHERE id_paciente IS NOT NULL
  AND fechaingreso = (SELECT max(fechaingreso) FROM ingreso j WHERE j.id_paciente = i.id_paciente)
"""


# --------------------------------------------------------------------------
# Spend


def _spend_parts(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Purchases per buyer, consultations per patient and finished stays per patient."""
    compras = (sales(t, "id_persona", "costo", where=F.col("id_persona").isNotNull())
               .groupBy("id_persona").agg(money_sum("costo").alias("compras")))
    consultas = (consultations(t, "id_paciente", "precio", where=F.col("id_paciente").isNotNull())
                 .groupBy("id_paciente").agg(money_sum("precio").alias("consultas")))
    dias = stay_days(F.col("fechaingreso"), F.col("fechaegreso")).cast(DecimalType(10, 0))
    estancias = (t.ingreso.filter(F.col("fechaegreso").isNotNull() & F.col("id_paciente").isNotNull())
                 .groupBy("id_paciente").agg(money_sum(F.col("preciopd") * dias).alias("estancias")))
    return compras, consultas, estancias


def person_spend(t: Tables) -> DataFrame:
    """Per persona: its single patient row (or an ambiguity flag) and the three spend parts."""
    pac = (t.paciente.select("id_persona", "id_paciente")
           .groupBy("id_persona").agg(F.count(F.lit(1)).alias("_np"), F.min("id_paciente").alias("_pid")))
    compras, consultas, estancias = _spend_parts(t)
    ambiguous = F.coalesce(F.col("_np"), F.lit(0)) > 1
    # Patients meet their sums first: every one has a key, unlike persons who are no patient.
    pac = (pac.join(consultas.withColumnRenamed("id_paciente", "_pid"), "_pid", "left")
           .join(estancias.withColumnRenamed("id_paciente", "_pid"), "_pid", "left"))
    base = (t.persona.select("id_persona").join(pac, "id_persona", "left")
            .withColumn("id_paciente", F.when(F.col("_np") == 1, F.col("_pid")))
            .join(compras, "id_persona", "left"))
    parts = {c: F.when(~ambiguous, F.col(c)) for c in ("compras", "consultas", "estancias")}
    total = (parts["compras"] + parts["consultas"] + parts["estancias"]).cast(MONEY38)
    return base.select(
        "id_persona", "id_paciente",
        parts["compras"].cast(MONEY38).alias("compras"),
        parts["consultas"].cast(MONEY38).alias("consultas"),
        parts["estancias"].cast(MONEY38).alias("estancias"),
        total.alias("total"),
        F.when(ambiguous, F.lit("ambiguous_patient")).alias("error"))


def patient_total_spend_all(spark: SparkSession, source) -> DataFrame:
    """For every person: purchases, consultations, finished stays and their total.

    The total is NULL when any part has no rows (NULL arithmetic, kept on
    purpose); a person with several patient rows gets ``ambiguous_patient``.
    """
    return person_spend(as_tables(spark, source))


PATIENT_TOTAL_SPEND_ALL_SQL = """
WITH pac AS (SELECT id_persona, count(*) AS np, min(id_paciente) AS pid FROM paciente GROUP BY id_persona),
s AS (SELECT DISTINCT id_venta, id_persona, costo FROM venta),
c AS (SELECT DISTINCT id_consulta, id_paciente, precio FROM consulta),
compras AS (SELECT id_persona, sum(costo) AS v FROM s WHERE id_persona IS NOT NULL GROUP BY id_persona),
consultas AS (SELECT id_paciente, sum(precio) AS v FROM c WHERE id_paciente IS NOT NULL GROUP BY id_paciente),
estancias AS (SELECT id_paciente, sum(preciopd * (fechaegreso - fechaingreso + 1)) AS v FROM ingreso
              WHERE fechaegreso IS NOT NULL AND id_paciente IS NOT NULL GROUP BY id_paciente),
b AS (
  SELECT p.id_persona, CASE WHEN pac.np = 1 THEN pac.pid END AS id_paciente, coalesce(pac.np, 0) > 1 AS amb
  FROM persona p LEFT JOIN pac ON pac.id_persona = p.id_persona)
SELECT b.id_persona, b.id_paciente,
  CAST(CASE WHEN NOT amb THEN co.v END AS DECIMAL(38,2)) AS compras,
  CAST(CASE WHEN NOT amb THEN cs.v END AS DECIMAL(38,2)) AS consultas,
  CAST(CASE WHEN NOT amb THEN es.v END AS DECIMAL(38,2)) AS estancias,
  CAST(CASE WHEN NOT amb THEN co.v + cs.v + es.v END AS DECIMAL(38,2)) AS total,
  CASE WHEN amb THEN 'ambiguous_patient' END AS error
FROM b LEFT JOIN compras co ON co.id_persona = b.id_persona
LEFT JOIN consultas cs ON cs.id_paciente = b.id_paciente
LEFT JOIN estancias es ON es.id_paciente = b.id_paciente
"""


def name_requests(t: Tables) -> DataFrame:
    """One request per distinct (nombre, paterno, materno) triple of persona."""
    return t.persona.select(*NAME_COLS).distinct()


def spend_by_names(t: Tables, requests: DataFrame) -> DataFrame:
    """Total spend of the person named exactly by each request's three names."""
    found = lookup_unique(requests, t.persona, NAME_COLS, "id_persona")
    spend = person_spend(t).select("id_persona", "total", F.col("error").alias("_perr"))
    out = found.join(spend, F.col("_id") == F.col("id_persona"), "left")
    error = F.when(F.col("_n") > 1, F.lit("ambiguous_person")).otherwise(F.col("_perr"))
    return out.select(*requests.columns,
                      F.col("_id").alias("id_persona"),
                      F.when(F.col("_n") == 1, F.col("total")).alias("total"),
                      error.alias("error"))


def patient_total_spend(spark: SparkSession, source) -> DataFrame:
    """Total spend looked up by three exact names, for every distinct name triple."""
    t = as_tables(spark, source)
    return spend_by_names(t, name_requests(t))


PATIENT_TOTAL_SPEND_SQL = """
WITH r AS (SELECT DISTINCT nombre, paterno, materno FROM persona),
m AS (SELECT r.nombre, r.paterno, r.materno, count(p.id_persona) AS n, min(p.id_persona) AS pid
      FROM r LEFT JOIN persona p ON p.nombre = r.nombre AND p.paterno = r.paterno AND p.materno = r.materno
      GROUP BY ALL),
pac AS (SELECT id_persona, count(*) AS np, min(id_paciente) AS pid FROM paciente GROUP BY id_persona),
s AS (SELECT DISTINCT id_venta, id_persona, costo FROM venta),
c AS (SELECT DISTINCT id_consulta, id_paciente, precio FROM consulta),
compras AS (SELECT id_persona, sum(costo) AS v FROM s GROUP BY id_persona),
consultas AS (SELECT id_paciente, sum(precio) AS v FROM c GROUP BY id_paciente),
estancias AS (SELECT id_paciente, sum(preciopd * (fechaegreso - fechaingreso + 1)) AS v FROM ingreso
              WHERE fechaegreso IS NOT NULL GROUP BY id_paciente)
SELECT m.nombre, m.paterno, m.materno,
  CASE WHEN m.n = 1 THEN m.pid END AS id_persona,
  CAST(CASE WHEN m.n = 1 AND pac.np = 1 THEN co.v + cs.v + es.v END AS DECIMAL(38,2)) AS total,
  CASE WHEN m.n > 1 THEN 'ambiguous_person' WHEN m.n = 1 AND pac.np > 1 THEN 'ambiguous_patient' END AS error
FROM m LEFT JOIN pac ON m.n = 1 AND pac.id_persona = m.pid
LEFT JOIN compras co ON m.n = 1 AND co.id_persona = m.pid
LEFT JOIN consultas cs ON pac.np = 1 AND cs.id_paciente = pac.pid
LEFT JOIN estancias es ON pac.np = 1 AND es.id_paciente = pac.pid
"""


def billing_statements(spark: SparkSession, source) -> DataFrame:
    """Each person's monthly charges by source, with their total spend up to that month.

    Sales count in the month of the sale, consultations in theirs and stays in
    that of the discharge, over all of a person's patient records.  Charges
    without a known person are left out; a missing part counts as 0.
    """
    t = as_tables(spark, source)

    def monthly(rows: DataFrame, key: str, day: str, amount: Column, name: str) -> DataFrame:
        return (rows.filter(F.col(key).isNotNull()).groupBy(key, F.trunc(day, "month").alias("mes"))
                .agg(money_sum(amount).alias(name)))

    days = stay_days(F.col("fechaingreso"), F.col("fechaegreso")).cast(DecimalType(10, 0))
    visits = monthly(consultations(t, "id_paciente", "fecha", "precio"), "id_paciente", "fecha", F.col("precio"), "consultas").unionByName(
        monthly(t.ingreso.filter("fechaegreso IS NOT NULL"), "id_paciente", "fechaegreso", F.col("preciopd") * days, "estancias"),
        allowMissingColumns=True)
    patients = t.paciente.select("id_paciente", "id_persona").dropna()
    purchases = monthly(sales(t, "id_persona", "fecha", "costo"), "id_persona", "fecha", F.col("costo"), "compras")
    parts = [F.coalesce(money_sum(c), F.lit(0)).cast(MONEY38).alias(c) for c in ("compras", "consultas", "estancias")]
    months = (purchases.unionByName(visits.join(patients, "id_paciente").drop("id_paciente"), allowMissingColumns=True)
              .groupBy("id_persona", "mes").agg(*parts)
              .withColumn("total", (F.col("compras") + F.col("consultas") + F.col("estancias")).cast(MONEY38)))
    # A person has at most one row per month.
    so_far = Window.partitionBy("id_persona").orderBy("mes")
    return months.withColumn("acumulado", F.sum("total").over(so_far).cast(MONEY38))


BILLING_STATEMENTS_SQL = """
WITH cargos AS (
  SELECT id_persona, fecha AS dia, costo AS compras, 0 AS consultas, 0 AS estancias FROM (SELECT DISTINCT * FROM venta)
  UNION ALL SELECT p.id_persona, c.fecha, 0, c.precio, 0 FROM (SELECT DISTINCT * FROM consulta) c JOIN paciente p USING (id_paciente)
  UNION ALL SELECT p.id_persona, i.fechaegreso, 0, 0, i.preciopd * (i.fechaegreso - i.fechaingreso + 1)
    FROM ingreso i JOIN paciente p USING (id_paciente) WHERE i.fechaegreso IS NOT NULL),
meses AS (
  SELECT id_persona, CAST(date_trunc('month', dia) AS DATE) AS mes, sum(compras) AS compras, sum(consultas) AS consultas,
    sum(estancias) AS estancias, sum(compras) + sum(consultas) + sum(estancias) AS total
  FROM cargos WHERE id_persona IS NOT NULL GROUP BY ALL)
SELECT *, sum(total) OVER (PARTITION BY id_persona ORDER BY mes) AS acumulado FROM meses
"""


def patient_spend_breakdown(spark: SparkSession, source) -> DataFrame:
    """Per person and year: purchases, consultations and finished stays, missing parts as 0.

    Consultations and stays are summed per (patient, year) before they are
    mapped to persons through the patient table.
    """
    t = as_tables(spark, source)
    zero = F.lit(0).cast(MONEY38)
    compras = (sales(t, "id_persona", "fecha", "costo", where=F.col("id_persona").isNotNull())
               .groupBy("id_persona", F.year("fecha").alias("anio"))
               .agg(money_sum("costo").alias("compras")))
    cons = (consultations(t, "id_paciente", "fecha", "precio", where=F.col("id_paciente").isNotNull())
            .groupBy("id_paciente", F.year("fecha").alias("anio"))
            .agg(money_sum("precio").alias("consultas")))
    dias = stay_days(F.col("fechaingreso"), F.col("fechaegreso")).cast(DecimalType(10, 0))
    est = (t.ingreso.filter(F.col("fechaegreso").isNotNull() & F.col("id_paciente").isNotNull())
           .groupBy("id_paciente", F.year("fechaingreso").alias("anio"))
           .agg(money_sum(F.col("preciopd") * dias).alias("estancias")))
    pac = t.paciente.select("id_paciente", "id_persona").filter(F.col("id_persona").isNotNull())
    by_patient = (cons.select("id_paciente", "anio", "consultas", zero.alias("estancias"))
                  .unionByName(est.select("id_paciente", "anio", zero.alias("consultas"), "estancias"))
                  .join(pac, "id_paciente")
                  .select("id_persona", "anio", zero.alias("compras"), "consultas", "estancias"))
    allparts = compras.select("id_persona", "anio", "compras", zero.alias("consultas"),
                              zero.alias("estancias")).unionByName(by_patient)
    out = allparts.groupBy("id_persona", "anio").agg(
        *[money_sum(c).alias(c) for c in ("compras", "consultas", "estancias")])
    return out.withColumn("total", (F.col("compras") + F.col("consultas") + F.col("estancias")).cast(MONEY38))


PATIENT_SPEND_BREAKDOWN_SQL = """
WITH s AS (SELECT DISTINCT id_venta, id_persona, fecha, costo FROM venta WHERE id_persona IS NOT NULL),
c AS (SELECT DISTINCT id_consulta, id_paciente, fecha, precio FROM consulta WHERE id_paciente IS NOT NULL),
parts AS (
  SELECT id_persona, year(fecha) AS anio, costo AS compras, 0 AS consultas, 0 AS estancias FROM s
  UNION ALL
  SELECT p.id_persona, year(c.fecha), 0, c.precio, 0 FROM c JOIN paciente p ON p.id_paciente = c.id_paciente
  UNION ALL
  SELECT p.id_persona, year(i.fechaingreso), 0, 0, i.preciopd * (i.fechaegreso - i.fechaingreso + 1)
  FROM ingreso i JOIN paciente p ON p.id_paciente = i.id_paciente WHERE i.fechaegreso IS NOT NULL)
SELECT id_persona, CAST(anio AS INTEGER) AS anio, CAST(sum(compras) AS DECIMAL(38,2)) AS compras,
  CAST(sum(consultas) AS DECIMAL(38,2)) AS consultas, CAST(sum(estancias) AS DECIMAL(38,2)) AS estancias,
  CAST(sum(compras) + sum(consultas) + sum(estancias) AS DECIMAL(38,2)) AS total
FROM parts WHERE id_persona IS NOT NULL GROUP BY id_persona, anio
"""


# --------------------------------------------------------------------------
# Latest admission with its location


def located_latest_admissions(t: Tables) -> DataFrame:
    """Per patient with a person: every admission on its latest date, one row per bed x room.

    Bed and room keys resolve through the catalogue (fixed size, broadcast);
    an empty list or an unknown key drops the admission, with no fallback to
    an older stay.
    """
    adm = t.ingreso.select("id_paciente", "id_ingreso", "fechaingreso", "camas", "habitaciones").filter(
        F.col("id_paciente").isNotNull())
    latest = _latest(adm)
    camas = catalog_list(t.catalogo, "cama", "clave", "numero").select(
        F.col("clave").alias("_cama"), F.col("numero").alias("numcama"))
    habs = catalog_list(t.catalogo, "habitacion", "clave", "numero", "padre").select(
        F.col("clave").alias("_hab"), F.col("numero").alias("habitacion"), F.col("padre").alias("_piso"))
    pisos = catalog_list(t.catalogo, "piso", "clave", "numero").select(
        F.col("clave").alias("_piso"), F.col("numero").alias("npiso"))
    located = (latest.select("id_paciente", "id_ingreso", "fechaingreso", "habitaciones",
                             F.explode("camas").alias("_cama"))
               .select("id_paciente", "id_ingreso", "fechaingreso", "_cama",
                       F.explode("habitaciones").alias("_hab"))
               .join(camas, "_cama").join(habs, "_hab").join(pisos, "_piso"))
    persons = t.paciente.select("id_paciente", "id_persona").join(
        t.persona.select("id_persona", *NAME_COLS), "id_persona")
    return located.join(persons, "id_paciente").select(
        "id_paciente", "id_ingreso", *NAME_COLS, "habitacion", "numcama", "npiso", "fechaingreso")


def patient_latest_admission_all(spark: SparkSession, source) -> DataFrame:
    """Room, bed and floor of every admission on each patient's latest admission date."""
    return located_latest_admissions(as_tables(spark, source))


LATEST_LOCATED_SQL = """
WITH adm AS (SELECT * FROM ingreso WHERE id_paciente IS NOT NULL),
l AS (SELECT * FROM adm a WHERE fechaingreso = (SELECT max(fechaingreso) FROM adm b WHERE b.id_paciente = a.id_paciente)),
c AS (SELECT l.id_paciente, l.id_ingreso, l.fechaingreso, unnest(l.camas) AS cama, l.habitaciones FROM l),
ch AS (SELECT id_paciente, id_ingreso, fechaingreso, cama, unnest(habitaciones) AS hab FROM c)
SELECT ch.id_paciente, ch.id_ingreso, pe.nombre, pe.paterno, pe.materno,
  h.numero AS habitacion, k.numero AS numcama, f.numero AS npiso, ch.fechaingreso
FROM ch
JOIN catalogo k ON k.catalogo = 'cama' AND k.clave = ch.cama
JOIN catalogo h ON h.catalogo = 'habitacion' AND h.clave = ch.hab
JOIN catalogo f ON f.catalogo = 'piso' AND f.clave = h.padre
JOIN paciente p ON p.id_paciente = ch.id_paciente
JOIN persona pe ON pe.id_persona = p.id_persona
"""
PATIENT_LATEST_ADMISSION_ALL_SQL = LATEST_LOCATED_SQL


# --------------------------------------------------------------------------
# Pattern lookups

PATTERN_COLS = ["p_nombre", "p_paterno", "p_materno"]


GRAM = 3
# SQL of the text by which a LIKE pattern is looked up: the start of its longest piece without wildcards and escapes.
PIECE_SQL = ("substring(array_max(transform(split({0}, '[%_]|\\\\\\\\.'), x -> struct(char_length(x) AS n, x AS piece))).piece, 1, "
             f"{GRAM})")


def name_index(people: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a name column under every text of up to three characters that it holds, the empty one too."""
    def pieces(size: int) -> Column:
        return F.transform(starts, lambda i: F.substring(F.col(column), i, F.lit(size)))

    starts = F.sequence(F.lit(1), F.greatest(F.char_length(column), F.lit(1)))
    grams = [pieces(size) for size in range(GRAM + 1)]
    return people.select(column).dropna().distinct().select(F.explode(F.array_distinct(F.flatten(F.array(*grams)))).alias("gram"), column)


def match_patterns(requests: DataFrame, persona: DataFrame) -> DataFrame:
    """Number and smallest id of the persons that match each request's three case-sensitive LIKE patterns.

    Names without wildcards are compared by equality, and a lone ``%`` only
    asks for a name.  Where no other pattern is left, persons are counted
    per name before they meet the requests.  Requests with wildcards in all
    names find candidates in an index of one name's short pieces.
    Requests that match nobody give no row.
    """
    people = persona.select("id_persona", *NAME_COLS).dropna()
    kinds = F.concat(*[F.when(F.col(p).rlike("^%+$"), "a").when(F.col(p).rlike(r"[%_\\]"), "w").otherwise("l") for p in PATTERN_COLS])
    reqs = requests.select(*PATTERN_COLS).dropna().distinct().withColumn("_kinds", kinds)
    found = []
    for row in reqs.select("_kinds").distinct().collect():  # at most 27 values
        asked = reqs.filter(F.col("_kinds") == row["_kinds"]).drop("_kinds")
        same = [(n, p) for n, p, kind in zip(NAME_COLS, PATTERN_COLS, row["_kinds"]) if kind == "l"]
        like = [F.expr(f"{n} LIKE {p}") for n, p, kind in zip(NAME_COLS, PATTERN_COLS, row["_kinds"]) if kind == "w"]
        totals = [F.count("*").alias("_n"), F.min("id_persona").alias("_pid")]
        equal = reduce(lambda a, b: a & b, [F.col(n) == F.col(p) for n, p in same], F.lit(True))
        if not like and same:
            found.append(asked.join(people.groupBy([n for n, _ in same]).agg(*totals), equal).select(*PATTERN_COLS, "_n", "_pid"))
        elif not like:
            # All ask for everybody, so one row of totals answers them.
            found.append(asked.crossJoin(F.broadcast(people.agg(*totals))).filter("_n > 0"))
        else:
            if same:
                pairs = asked.join(people, equal)
            else:
                name, pattern = next((n, p) for n, p, kind in zip(NAME_COLS[::-1], PATTERN_COLS[::-1], row["_kinds"][::-1]) if kind == "w")
                pairs = (asked.withColumn("gram", F.expr(PIECE_SQL.format(pattern))).join(name_index(people, name), "gram")
                         .filter(f"{name} LIKE {pattern}").join(people, name))
            found.append(pairs.filter(reduce(lambda a, b: a & b, like)).groupBy(PATTERN_COLS).agg(*totals))
    empty = reqs.select(*PATTERN_COLS, F.lit(0).cast("bigint").alias("_n"), F.lit(0).cast("bigint").alias("_pid")).limit(0)
    return reduce(DataFrame.unionByName, found, empty)


def latest_admission_by_patterns(t: Tables, requests: DataFrame) -> DataFrame:
    """Rows of ``located_latest_admissions`` for each unambiguous pattern request.

    A request matching several persons, or a person with several patient
    rows, gives one row with ``error = 'ambiguous'``; no match gives no rows.
    """
    per_req = match_patterns(requests, t.persona)
    pac = t.paciente.groupBy("id_persona").agg(F.count(F.lit(1)).alias("_np"),
                                               F.min("id_paciente").alias("_pac"))
    resolved = per_req.join(pac, F.col("_pid") == F.col("id_persona"), "left")
    ambiguous = (F.col("_n") > 1) | (F.col("_np") > 1)
    amb = resolved.filter(ambiguous).select(
        *PATTERN_COLS, *[F.lit(None).cast(tp).alias(c) for c, tp in [
            ("id_ingreso", "bigint"), ("nombre", "string"), ("paterno", "string"), ("materno", "string"),
            ("habitacion", "int"), ("numcama", "int"), ("npiso", "int"), ("fechaingreso", "date")]],
        F.lit("ambiguous").alias("error"))
    ok = resolved.filter(~ambiguous & (F.col("_np") == 1)).select(*PATTERN_COLS, "_pac")
    rows = ok.join(located_latest_admissions(t), F.col("_pac") == F.col("id_paciente")).select(
        *PATTERN_COLS, "id_ingreso", *NAME_COLS, "habitacion", "numcama", "npiso", "fechaingreso",
        F.lit(None).cast("string").alias("error"))
    return rows.unionByName(amb)


def pattern_requests(t: Tables) -> DataFrame:
    """Every distinct exact name triple, plus ('%', paterno, '%') per distinct paterno."""
    exact = t.persona.select(*[F.col(n).alias(p) for n, p in zip(NAME_COLS, PATTERN_COLS)]).distinct()
    by_surname = t.persona.select(F.lit("%").alias("p_nombre"), F.col("paterno").alias("p_paterno"),
                                  F.lit("%").alias("p_materno")).distinct()
    return exact.unionByName(by_surname).filter(
        F.col("p_nombre").isNotNull() & F.col("p_paterno").isNotNull() & F.col("p_materno").isNotNull())


def patient_latest_admission(spark: SparkSession, source) -> DataFrame:
    """Latest-admission room, bed and floor looked up by three case-sensitive name patterns."""
    t = as_tables(spark, source)
    return latest_admission_by_patterns(t, pattern_requests(t))


PATIENT_LATEST_ADMISSION_SQL = """
WITH r AS (
  SELECT DISTINCT nombre AS p_nombre, paterno AS p_paterno, materno AS p_materno FROM persona
  UNION SELECT DISTINCT '%', paterno, '%' FROM persona),
m AS (SELECT r.p_nombre, r.p_paterno, r.p_materno, count(*) AS n, min(p.id_persona) AS pid
      FROM r JOIN persona p ON p.nombre LIKE r.p_nombre AND p.paterno LIKE r.p_paterno AND p.materno LIKE r.p_materno
      GROUP BY ALL),
pac AS (SELECT id_persona, count(*) AS np, min(id_paciente) AS pac FROM paciente GROUP BY id_persona),
x AS (SELECT m.*, pac.np, pac.pac FROM m LEFT JOIN pac ON pac.id_persona = m.pid),
loc AS (""" + LATEST_LOCATED_SQL + """)
SELECT x.p_nombre, x.p_paterno, x.p_materno, loc.id_ingreso, loc.nombre, loc.paterno, loc.materno,
  loc.habitacion, loc.numcama, loc.npiso, loc.fechaingreso, NULL AS error
FROM x JOIN loc ON loc.id_paciente = x.pac WHERE x.n = 1 AND x.np = 1
UNION ALL
SELECT p_nombre, p_paterno, p_materno, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'ambiguous'
FROM x WHERE n > 1 OR np > 1
"""


# --------------------------------------------------------------------------
# Name resolution


def person_lookup_unique(spark: SparkSession, source) -> DataFrame:
    """Resolve name triples (as stored and upper-cased) to a single person id."""
    t = as_tables(spark, source)
    stored = t.persona.select(*NAME_COLS)
    upper = stored.select(*[F.upper(F.col(c)).alias(c) for c in NAME_COLS])
    requests = stored.unionByName(upper).distinct()
    found = lookup_unique(requests, t.persona, NAME_COLS, "id_persona")
    return found.select(
        *NAME_COLS, F.col("_n").alias("n_matches"), F.col("_id").alias("id_persona"),
        F.when(F.col("_n") == 0, "none").when(F.col("_n") == 1, "unique").otherwise("ambiguous").alias("estado"))


PERSON_LOOKUP_UNIQUE_SQL = """
WITH r AS (SELECT nombre, paterno, materno FROM persona
           UNION SELECT upper(nombre), upper(paterno), upper(materno) FROM persona),
m AS (SELECT r.nombre, r.paterno, r.materno, count(p.id_persona) AS n, min(p.id_persona) AS pid
      FROM r LEFT JOIN persona p ON p.nombre = r.nombre AND p.paterno = r.paterno AND p.materno = r.materno
      GROUP BY ALL)
SELECT nombre, paterno, materno, CAST(n AS BIGINT) AS n_matches, CASE WHEN n = 1 THEN pid END AS id_persona,
  CASE WHEN n = 0 THEN 'none' WHEN n = 1 THEN 'unique' ELSE 'ambiguous' END AS estado
FROM m
"""
