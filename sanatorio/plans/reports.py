"""The seven standard hospital reports and the job that runs them all.

Each report keeps its established meaning, including its surprising
corners (a strict mean comparison over all staff, a
top-k cut that returns nothing with fewer than k groups, a positional
crosstab that shifts counts when a gender is missing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sanatorio.functions.columns import catalog_list, ends_in_digit, money_sum, percent_of
from sanatorio.operators.ranking import top_k_with_ties
from sanatorio.operators.reshape import crosstab_keyed, crosstab_positional
from sanatorio.plans.common import sales
from sanatorio.sources.tables import as_tables

# Blood-type labels by key, fixed in the crosstab reports (not read from the
# catalogue): 1 A+, 2 A-, 3 B+, 4 B-, 5 AB+, 6 AB-, 7 O+, 8 O-.
BLOOD_LABELS = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
GENDER_COLUMNS = ["masculino", "femenino", "no_binario"]


def staff_below_average(spark: SparkSession, source) -> DataFrame:
    """Staff paid strictly below the mean salary of all staff whose tax id ends in a digit.

    The mean is over every staff row; the comparison ``sueldo * n < total`` is
    exact on decimals.
    """
    t = as_tables(spark, source)
    personal = t.personal
    stats = personal.agg(F.sum("sueldo").alias("_total"), F.count("sueldo").alias("_n"))
    return (personal.crossJoin(F.broadcast(stats))
            .filter((F.col("sueldo") * F.col("_n") < F.col("_total")) & ends_in_digit(F.col("rfc")))
            .select("id_personal", "rfc", "sueldo"))


STAFF_BELOW_AVERAGE_SQL = r"""
SELECT id_personal, rfc, sueldo FROM personal
WHERE sueldo * (SELECT count(sueldo) FROM personal) < (SELECT sum(sueldo) FROM personal)
  AND regexp_matches(rfc, '[0-9]\z')
"""


def top_paid_seller(spark: SparkSession, source, min_cost: float = 2000,
                    min_sales: int = 30) -> DataFrame:
    """Staff on the top salary among sellers with more than ``min_sales`` sales above ``min_cost``.

    The salary match is on value alone, so staff who sold nothing but earn
    the same are returned too; rows without a person or gender label drop.
    """
    t = as_tables(spark, source)
    high = sales(t, "id_personal", "costo",
                 where=(F.col("costo") > F.lit(min_cost).cast("decimal(18,2)")) & F.col("id_personal").isNotNull())
    sellers = (high.groupBy("id_personal").count()
               .filter(F.col("count") > F.lit(min_sales)).select("id_personal"))
    top = (t.personal.join(sellers, "id_personal", "left_semi")
           .agg(F.max("sueldo").alias("_top")))
    genero = catalog_list(t.catalogo, "genero", "clave", "etiqueta")
    persona = t.persona.select("id_persona", "nombre", "paterno", "id_genero")
    return (t.personal.join(F.broadcast(top), F.col("sueldo") == F.col("_top"))
            .join(persona, "id_persona")
            .join(genero, F.col("id_genero") == F.col("clave"))
            .select("nombre", "paterno", "id_personal", "etiqueta", "sueldo"))


TOP_PAID_SELLER_SQL = """
WITH s AS (SELECT DISTINCT id_venta, id_personal, costo FROM venta),
q AS (SELECT id_personal FROM s WHERE costo > 2000 AND id_personal IS NOT NULL
      GROUP BY id_personal HAVING count(*) > 30),
m AS (SELECT max(sueldo) AS top FROM personal WHERE id_personal IN (SELECT id_personal FROM q))
SELECT pe.nombre, pe.paterno, p.id_personal, c.etiqueta, p.sueldo
FROM personal p JOIN m ON p.sueldo = m.top
JOIN persona pe ON pe.id_persona = p.id_persona
JOIN catalogo c ON c.catalogo = 'genero' AND c.clave = pe.id_genero
"""


def consultation_medications(spark: SparkSession, source, first_year: int = 2000,
                             last_year: int = 2005) -> DataFrame:
    """Consultations dated ``first_year``..``last_year`` with each prescribed medicine.

    One row per consultation x prescription x prescription line; a
    consultation without prescription, a prescription without lines or an
    unknown medicine gives ``'No aplica'``.  The year filter is written as a
    date range so it reaches the Parquet scan.
    """
    t = as_tables(spark, source)
    lo = F.make_date(F.lit(first_year), F.lit(1), F.lit(1))
    hi = F.make_date(F.lit(last_year), F.lit(12), F.lit(31))
    cons = (t.consulta.select("id_consulta", "fecha")
            .filter((F.col("fecha") >= lo) & (F.col("fecha") <= hi))
            .dropDuplicates(["id_consulta"]))
    receta = t.receta.select("id_receta", "id_consulta").filter(F.col("id_consulta").isNotNull())
    lines = t.receta_medicamento.select("id_receta", "id_medicamento")
    meds = catalog_list(t.catalogo, "medicamento", "clave", "etiqueta")
    # Prescriptions meet their lines first, as every one has a key; many consultations have no prescription.
    return (cons.join(receta.join(lines, "id_receta", "left"), "id_consulta", "left")
            .join(meds, F.col("id_medicamento") == F.col("clave"), "left")
            .select("id_consulta", "fecha",
                    F.coalesce(F.col("etiqueta"), F.lit("No aplica")).alias("medicamento")))


CONSULTATION_MEDICATIONS_SQL = """
WITH c AS (SELECT DISTINCT id_consulta, fecha FROM consulta
           WHERE year(fecha) BETWEEN 2000 AND 2005)
SELECT c.id_consulta, c.fecha, coalesce(m.etiqueta, 'No aplica') AS medicamento
FROM c LEFT JOIN receta r ON r.id_consulta = c.id_consulta
LEFT JOIN receta_medicamento rm ON rm.id_receta = r.id_receta
LEFT JOIN (SELECT clave, etiqueta FROM catalogo WHERE catalogo = 'medicamento') m
  ON m.clave = rm.id_medicamento
"""


def top_blood_types(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The k most common blood-type labels among patient rows, ties with the k-th kept."""
    t = as_tables(spark, source)
    blood = catalog_list(t.catalogo, "tiposangre", "clave", "etiqueta")
    counts = (t.paciente.select("id_persona", "id_tiposangre")
              .join(t.persona.select("id_persona"), "id_persona", "left_semi")
              .join(blood, F.col("id_tiposangre") == F.col("clave"))
              .groupBy(F.col("etiqueta").alias("tiposangre"))
              .agg(F.count(F.lit(1)).alias("personas")))
    return top_k_with_ties(counts, "personas", k)


TOP_BLOOD_TYPES_SQL = """
WITH g AS (
  SELECT c.etiqueta AS tiposangre, count(*) AS personas
  FROM paciente p JOIN catalogo c ON c.catalogo = 'tiposangre' AND c.clave = p.id_tiposangre
  WHERE p.id_persona IN (SELECT id_persona FROM persona)
  GROUP BY c.etiqueta)
SELECT tiposangre, CAST(personas AS BIGINT) AS personas FROM g
WHERE personas >= (SELECT personas FROM g ORDER BY personas DESC LIMIT 1 OFFSET 2)
"""


def _blood_gender_counts(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    labels = F.array(*[F.lit(x) for x in BLOOD_LABELS])
    return (t.paciente.select("id_persona", "id_tiposangre")
            .filter(F.col("id_tiposangre").between(1, len(BLOOD_LABELS)))
            .join(t.persona.select("id_persona", "id_genero"), "id_persona")
            .groupBy("id_tiposangre", "id_genero").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("tipo_sangre", F.element_at(labels, F.col("id_tiposangre").cast("int")))
            .drop("id_tiposangre"))


def blood_gender_crosstab(spark: SparkSession, source) -> DataFrame:
    """Patient counts per blood type spread over gender columns by position.

    Gender groups are ordered by key with NULL last and fill masculino,
    femenino, no_binario left to right whatever their key, so a missing
    gender shifts later counts left.
    """
    counts = _blood_gender_counts(spark, source)
    return crosstab_positional(counts, "tipo_sangre", "id_genero", "n", GENDER_COLUMNS)


BLOOD_GENDER_CROSSTAB_SQL = """
WITH g AS (
  SELECT CASE p.id_tiposangre WHEN 1 THEN 'A+' WHEN 2 THEN 'A-' WHEN 3 THEN 'B+' WHEN 4 THEN 'B-'
           WHEN 5 THEN 'AB+' WHEN 6 THEN 'AB-' WHEN 7 THEN 'O+' WHEN 8 THEN 'O-' END AS tipo_sangre,
         pe.id_genero, count(*) AS n
  FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona
  WHERE p.id_tiposangre BETWEEN 1 AND 8
  GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER (PARTITION BY tipo_sangre ORDER BY id_genero ASC NULLS LAST) AS slot FROM g)
SELECT tipo_sangre,
  CAST(max(CASE WHEN slot = 1 THEN n END) AS BIGINT) AS masculino,
  CAST(max(CASE WHEN slot = 2 THEN n END) AS BIGINT) AS femenino,
  CAST(max(CASE WHEN slot = 3 THEN n END) AS BIGINT) AS no_binario
FROM s GROUP BY tipo_sangre
"""


def blood_gender_crosstab_keyed(spark: SparkSession, source) -> DataFrame:
    """Patient counts per blood type with one column per gender key 1, 2 and 3."""
    counts = _blood_gender_counts(spark, source)
    return crosstab_keyed(counts, "tipo_sangre", "id_genero", "n", [1, 2, 3], GENDER_COLUMNS)


BLOOD_GENDER_CROSSTAB_KEYED_SQL = """
WITH g AS (
  SELECT CASE p.id_tiposangre WHEN 1 THEN 'A+' WHEN 2 THEN 'A-' WHEN 3 THEN 'B+' WHEN 4 THEN 'B-'
           WHEN 5 THEN 'AB+' WHEN 6 THEN 'AB-' WHEN 7 THEN 'O+' WHEN 8 THEN 'O-' END AS tipo_sangre,
         pe.id_genero
  FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona
  WHERE p.id_tiposangre BETWEEN 1 AND 8)
SELECT tipo_sangre,
  CAST(nullif(count(*) FILTER (WHERE id_genero = 1), 0) AS BIGINT) AS masculino,
  CAST(nullif(count(*) FILTER (WHERE id_genero = 2), 0) AS BIGINT) AS femenino,
  CAST(nullif(count(*) FILTER (WHERE id_genero = 3), 0) AS BIGINT) AS no_binario
FROM g GROUP BY tipo_sangre
"""


def _payroll_by_type(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    t = as_tables(spark, source)
    tipos = catalog_list(t.catalogo, "tipopersonal", "clave", "etiqueta")
    typed = t.personal.select("sueldo", "id_tipopersonal").join(
        tipos, F.col("id_tipopersonal") == F.col("clave"))
    by_type = typed.groupBy(F.col("etiqueta").alias("tpersonal")).agg(
        money_sum("sueldo").alias("sueldo_por_tpersonal"))
    return t.personal, by_type


def payroll_share_window(spark: SparkSession, source) -> DataFrame:
    """Payroll per staff-type label against the payroll of all typed staff.

    The grand total is a window over the per-label rows (at most one row per
    catalogue label), never over staff rows, so no unbounded window runs in
    one partition.
    """
    _, by_type = _payroll_by_type(spark, source)
    from pyspark.sql import Window
    total = F.sum("sueldo_por_tpersonal").over(Window.partitionBy()).cast(DecimalType(38, 2))
    return (by_type.withColumn("sueldo_total", total)
            .withColumn("porcentaje", percent_of(F.col("sueldo_por_tpersonal"), F.col("sueldo_total")))
            .orderBy("tpersonal"))


def payroll_share_grouped(spark: SparkSession, source) -> DataFrame:
    """Payroll per staff-type label against the payroll of every staff row."""
    personal, by_type = _payroll_by_type(spark, source)
    total = personal.agg(money_sum("sueldo").alias("sueldo_total"))
    return (by_type.crossJoin(F.broadcast(total))
            .withColumn("porcentaje", percent_of(F.col("sueldo_por_tpersonal"), F.col("sueldo_total")))
            .orderBy("tpersonal"))


def _payroll_sql(total_from: str) -> str:
    # Shares are computed in integer cents and rounded half away from zero to
    # six decimals, the rounding Spark applies to decimal division.
    return f"""
WITH g AS (
  SELECT c.etiqueta AS tpersonal, sum(p.sueldo) AS s
  FROM personal p JOIN catalogo c ON c.catalogo = 'tipopersonal' AND c.clave = p.id_tipopersonal
  GROUP BY c.etiqueta),
t AS (SELECT sum(sueldo) AS total FROM {total_from}),
x AS (SELECT tpersonal, s, total, CAST(round(s * 100) AS HUGEINT) AS a,
             CAST(round(total * 100) AS HUGEINT) AS b FROM g, t)
SELECT tpersonal, CAST(s AS DECIMAL(38,2)) AS sueldo_por_tpersonal,
       CAST(total AS DECIMAL(38,2)) AS sueldo_total,
       CAST(sign(a) * sign(b) * ((2 * abs(a) * 100000000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0))
         * CAST(0.000001 AS DECIMAL(38,6)) AS porcentaje
FROM x ORDER BY tpersonal
"""


PAYROLL_SHARE_WINDOW_SQL = _payroll_sql(
    "personal p JOIN catalogo c ON c.catalogo = 'tipopersonal' AND c.clave = p.id_tipopersonal")
PAYROLL_SHARE_GROUPED_SQL = _payroll_sql("personal")


REPORTS = {
    "staff_below_average": staff_below_average,
    "top_paid_seller": top_paid_seller,
    "consultation_medications": consultation_medications,
    "top_blood_types": top_blood_types,
    "blood_gender_crosstab": blood_gender_crosstab,
    "payroll_share_window": payroll_share_window,
    "payroll_share_grouped": payroll_share_grouped,
}


def all_reports(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Run the seven reports and write each to ``<output>/<report>``.

    A rerun replaces earlier outputs; a failing report fails the run.  The
    result is a summary with the number of rows written per report.  Without
    ``output`` the reports go to the folder ``reports`` under the shared
    checkpoint folder.
    """
    import os

    from sanatorio.session import ensure_checkpoint_dir

    out = output or os.path.join(ensure_checkpoint_dir(spark), "reports")
    summary = []
    for name, job in REPORTS.items():
        path = os.path.join(out, name)
        job(spark, source).write.mode("overwrite").parquet(path)
        summary.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(summary, "report string, n_rows bigint")
