"""SQL entry points: the spend and latest-admission lookups as session SQL functions.

``register_spend_function`` defines a scalar function of three names and
``register_latest_admission_function`` a table function of three LIKE
patterns with named arguments.  Both read session views built from the batch
jobs, so a call from SQL over a table of requests is planned by Catalyst as
joins, not as one lookup per row:

* the scalar function's correlated subquery is rewritten into an equi-join
  on the three names;
* the table function's body is split by the shape of its patterns.  Literal
  patterns (no ``%``, ``_`` or backslash) compare by equality, so a lateral
  call over many requests becomes a hash join on the literal names; only
  requests whose surname pattern holds wildcards are matched by a
  nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.plans.patients import NAME_COLS, PIECE_SQL, located_latest_admissions, name_index, person_spend
from sanatorio.sources.tables import Tables, as_tables

SPEND_FUNCTION = "gasto_paciente"
LATEST_FUNCTION = "ultimo_ingreso"


def register_spend_function(spark: SparkSession, t: Tables, name: str = SPEND_FUNCTION) -> str:
    """Define ``name(pnombre, ppaterno, pmaterno) -> decimal(38,2)`` in the session.

    NULL when no person or several persons carry the names, when the person
    has no or several patient rows, or when any spend part has no rows.
    """
    view = f"{name}_personas"
    spend = person_spend(t).select("id_persona", "total")
    t.persona.select("id_persona", *NAME_COLS).join(spend, "id_persona", "left") \
        .createOrReplaceTempView(view)
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(pnombre STRING, ppaterno STRING, pmaterno STRING)
RETURNS DECIMAL(38,2)
RETURN (SELECT CASE WHEN count(*) = 1 THEN max(v.total) END FROM {view} v
        WHERE v.nombre = pnombre AND v.paterno = ppaterno AND v.materno = pmaterno)
""")
    return name


def spend_sql_function(spark: SparkSession, source) -> DataFrame:
    """Register the spend function and call it by position for every distinct name triple."""
    t = as_tables(spark, source)
    fn = register_spend_function(spark, t)
    t.persona.select(*NAME_COLS).distinct().createOrReplaceTempView(f"{fn}_solicitudes")
    return spark.sql(f"""
SELECT nombre, paterno, materno, {fn}(nombre, paterno, materno) AS total FROM {fn}_solicitudes
""")


SPEND_SQL_FUNCTION_SQL = """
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
  CAST(CASE WHEN m.n = 1 AND pac.np = 1 THEN co.v + cs.v + es.v END AS DECIMAL(38,2)) AS total
FROM m LEFT JOIN pac ON m.n = 1 AND pac.id_persona = m.pid
LEFT JOIN compras co ON m.n = 1 AND co.id_persona = m.pid
LEFT JOIN consultas cs ON pac.np = 1 AND cs.id_paciente = pac.pid
LEFT JOIN estancias es ON pac.np = 1 AND es.id_paciente = pac.pid
"""

_WILD = r"'[%_\\\\]'"


def register_latest_admission_function(spark: SparkSession, t: Tables, name: str = LATEST_FUNCTION) -> str:
    """Define the table function ``name(pnombre, ppaterno, pmaterno)`` in the session.

    It returns the room, bed and floor rows of the latest admission date of
    the single patient matched by the three case-sensitive LIKE patterns, and
    no rows when the patterns match nobody, several persons, or a person with
    several patient rows.
    """
    people = f"{name}_personas"
    located = f"{name}_ubicaciones"
    surnames = f"{name}_apellidos"
    name_index(t.persona, "paterno").createOrReplaceTempView(surnames)
    pac = t.paciente.groupBy("id_persona").agg(F.count(F.lit(1)).alias("n_pac"),
                                               F.min("id_paciente").alias("id_paciente"))
    (t.persona.select("id_persona", *NAME_COLS).join(pac, "id_persona", "left")
     .select("id_persona", *NAME_COLS, F.coalesce("n_pac", F.lit(0)).alias("n_pac"), "id_paciente")
     .createOrReplaceTempView(people))
    located_latest_admissions(t).createOrReplaceTempView(located)
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(pnombre STRING, ppaterno STRING, pmaterno STRING)
RETURNS TABLE (id_ingreso BIGINT, nombre STRING, paterno STRING, materno STRING,
               habitacion INT, numcama INT, npiso INT, fechaingreso DATE)
RETURN
WITH m AS (
  SELECT id_persona, n_pac, id_paciente FROM {people}
  WHERE NOT (pnombre RLIKE {_WILD}) AND NOT (ppaterno RLIKE {_WILD}) AND NOT (pmaterno RLIKE {_WILD})
    AND nombre = pnombre AND paterno = ppaterno AND materno = pmaterno
  UNION ALL
  SELECT id_persona, n_pac, id_paciente FROM {people}
  WHERE NOT (ppaterno RLIKE {_WILD}) AND (pnombre RLIKE {_WILD} OR pmaterno RLIKE {_WILD})
    AND paterno = ppaterno AND nombre LIKE pnombre AND materno LIKE pmaterno
  UNION ALL
  SELECT id_persona, n_pac, id_paciente FROM {people} JOIN {surnames} USING (paterno)
  WHERE ppaterno RLIKE {_WILD} AND gram = {PIECE_SQL.format("ppaterno")}
    AND nombre LIKE pnombre AND paterno LIKE ppaterno AND materno LIKE pmaterno),
one AS (SELECT count(*) AS n, max(n_pac) AS n_pac, min(id_paciente) AS id_paciente FROM m)
SELECT l.id_ingreso, l.nombre, l.paterno, l.materno, l.habitacion, l.numcama, l.npiso, l.fechaingreso
FROM one JOIN {located} l ON l.id_paciente = one.id_paciente
WHERE one.n = 1 AND one.n_pac = 1
""")
    return name


def latest_admission_sql_function(spark: SparkSession, source) -> DataFrame:
    """Register the table function and call it in FROM, by name, for every exact name triple."""
    t = as_tables(spark, source)
    fn = register_latest_admission_function(spark, t)
    t.persona.select(*NAME_COLS).distinct().createOrReplaceTempView(f"{fn}_solicitudes")
    return spark.sql(f"""
SELECT r.nombre AS p_nombre, r.paterno AS p_paterno, r.materno AS p_materno, f.*
FROM {fn}_solicitudes r,
     LATERAL {fn}(pnombre => r.nombre, ppaterno => r.paterno, pmaterno => r.materno) f
""")


LATEST_ADMISSION_SQL_FUNCTION_SQL = """
WITH r AS (SELECT DISTINCT nombre AS p_nombre, paterno AS p_paterno, materno AS p_materno FROM persona),
m AS (SELECT r.p_nombre, r.p_paterno, r.p_materno, count(*) AS n, min(p.id_persona) AS pid
      FROM r JOIN persona p ON p.nombre LIKE r.p_nombre AND p.paterno LIKE r.p_paterno AND p.materno LIKE r.p_materno
      GROUP BY ALL),
pac AS (SELECT id_persona, count(*) AS np, min(id_paciente) AS pac FROM paciente GROUP BY id_persona),
x AS (SELECT m.*, pac.np, pac.pac FROM m LEFT JOIN pac ON pac.id_persona = m.pid),
adm AS (SELECT * FROM ingreso WHERE id_paciente IS NOT NULL),
l AS (SELECT * FROM adm a WHERE fechaingreso = (SELECT max(fechaingreso) FROM adm b WHERE b.id_paciente = a.id_paciente)),
c AS (SELECT l.id_paciente, l.id_ingreso, l.fechaingreso, unnest(l.camas) AS cama, l.habitaciones FROM l),
ch AS (SELECT id_paciente, id_ingreso, fechaingreso, cama, unnest(habitaciones) AS hab FROM c),
loc AS (
  SELECT ch.id_paciente, ch.id_ingreso, pe.nombre, pe.paterno, pe.materno,
    h.numero AS habitacion, k.numero AS numcama, f.numero AS npiso, ch.fechaingreso
  FROM ch
  JOIN catalogo k ON k.catalogo = 'cama' AND k.clave = ch.cama
  JOIN catalogo h ON h.catalogo = 'habitacion' AND h.clave = ch.hab
  JOIN catalogo f ON f.catalogo = 'piso' AND f.clave = h.padre
  JOIN paciente p ON p.id_paciente = ch.id_paciente
  JOIN persona pe ON pe.id_persona = p.id_persona)
SELECT x.p_nombre, x.p_paterno, x.p_materno, loc.id_ingreso, loc.nombre, loc.paterno, loc.materno,
  loc.habitacion, loc.numcama, loc.npiso, loc.fechaingreso
FROM x JOIN loc ON loc.id_paciente = x.pac WHERE x.n = 1 AND x.np = 1
"""
