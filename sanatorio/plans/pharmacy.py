"""Pharmacy analytics: revenue, rankings, sellers, prescriptions and baskets.

Sales (``venta``) and sale lines (``venta_medicamento``) may hold exact
repeated rows, so every job works on distinct sales and distinct lines.
Aggregations run map-side first (a heavy seller, buyer or medicine is
combined per task before the shuffle), and medicine labels come from the
fixed-size catalogue through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sanatorio.functions.columns import catalog_list, money_sum, percent_of, stay_days, valid_time
from sanatorio.operators.ranking import page, rank_within
from sanatorio.plans.common import consultations, sale_lines, sales
from sanatorio.sources.tables import as_tables

MONEY38 = DecimalType(38, 2)


def _medicine_labels(t):
    return catalog_list(t.catalogo, "medicamento", "clave", "etiqueta").select(
        F.col("clave").alias("id_medicamento"), F.col("etiqueta").alias("medicamento"))


def monthly_pharmacy_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue, sale count, distinct buyers and anonymous sales per calendar month."""
    t = as_tables(spark, source)
    return (sales(t, "fecha", "costo", "id_persona")
            .groupBy(F.trunc("fecha", "month").alias("mes"))
            .agg(F.count(F.lit(1)).alias("ventas"), money_sum("costo").alias("ingresos"),
                 F.count_distinct("id_persona").alias("compradores"),
                 F.count_if(F.col("id_persona").isNull()).alias("anonimas")))


MONTHLY_PHARMACY_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT id_venta, fecha, costo, id_persona FROM venta)
SELECT date_trunc('month', fecha)::DATE AS mes, CAST(count(*) AS BIGINT) AS ventas,
  CAST(sum(costo) AS DECIMAL(38,2)) AS ingresos, CAST(count(DISTINCT id_persona) AS BIGINT) AS compradores,
  CAST(count(*) FILTER (WHERE id_persona IS NULL) AS BIGINT) AS anonimas
FROM s GROUP BY 1
"""


def _lines_with_year(t) -> DataFrame:
    lines = sale_lines(t, "id_venta", "id_medicamento", "cantidad")
    return lines.join(sales(t, "fecha"), "id_venta").withColumn("anio", F.year("fecha"))


def medication_sales_ranking(spark: SparkSession, source, top: int = 10) -> DataFrame:
    """Medicines ranked by units sold each year, the top ``top`` per year with ties."""
    t = as_tables(spark, source)
    units = (_lines_with_year(t).groupBy("anio", "id_medicamento")
             .agg(F.sum("cantidad").cast("bigint").alias("unidades"),
                  F.count(F.lit(1)).alias("lineas")))
    ranked = rank_within(units, ["anio"], [F.desc_nulls_last("unidades")], top)
    return ranked.join(_medicine_labels(t), "id_medicamento", "left").select(
        "anio", "id_medicamento", "medicamento", "unidades", "lineas", F.col("rango").cast("int"))


MEDICATION_SALES_RANKING_SQL = """
WITH l AS (SELECT DISTINCT id_medicamento_venta, id_venta, id_medicamento, cantidad FROM venta_medicamento),
s AS (SELECT DISTINCT id_venta, fecha FROM venta),
u AS (SELECT year(s.fecha) AS anio, l.id_medicamento, sum(l.cantidad) AS unidades, count(*) AS lineas
      FROM l JOIN s ON s.id_venta = l.id_venta GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY anio ORDER BY unidades DESC NULLS LAST) AS rango FROM u)
SELECT CAST(anio AS INTEGER) AS anio, r.id_medicamento, c.etiqueta AS medicamento,
  CAST(unidades AS BIGINT) AS unidades, CAST(lineas AS BIGINT) AS lineas, CAST(rango AS INTEGER) AS rango
FROM r LEFT JOIN catalogo c ON c.catalogo = 'medicamento' AND c.clave = r.id_medicamento
WHERE rango <= 10
"""


def seller_performance(spark: SparkSession, source, high_value: float = 2000) -> DataFrame:
    """Per seller: sales, revenue, high-value sales and share of all revenue with a seller."""
    t = as_tables(spark, source)
    s = sales(t, "id_personal", "costo", where=F.col("id_personal").isNotNull())
    per = s.groupBy("id_personal").agg(
        F.count(F.lit(1)).alias("ventas"), money_sum("costo").alias("ingresos"),
        F.count_if(F.col("costo") > F.lit(high_value).cast("decimal(18,2)")).alias("ventas_altas"))
    total = s.agg(money_sum("costo").alias("_total"))
    tipos = catalog_list(t.catalogo, "tipopersonal", "clave", "etiqueta").select(
        F.col("clave").alias("id_tipopersonal"), F.col("etiqueta").alias("tpersonal"))
    staff = t.personal.select("id_personal", "id_tipopersonal").dropDuplicates(["id_personal"]).join(
        tipos, "id_tipopersonal", "left")
    return (per.crossJoin(F.broadcast(total)).join(staff, "id_personal", "left")
            .select("id_personal", "tpersonal", "ventas", "ingresos", "ventas_altas",
                    percent_of(F.col("ingresos"), F.col("_total")).alias("participacion")))


SELLER_PERFORMANCE_SQL = """
WITH s AS (SELECT DISTINCT id_venta, id_personal, costo FROM venta WHERE id_personal IS NOT NULL),
per AS (SELECT id_personal, count(*) AS ventas, sum(costo) AS ingresos,
               count(*) FILTER (WHERE costo > 2000) AS ventas_altas FROM s GROUP BY 1),
t AS (SELECT sum(costo) AS total FROM s),
x AS (SELECT per.*, CAST(round(ingresos * 100) AS HUGEINT) AS a, CAST(round(total * 100) AS HUGEINT) AS b FROM per, t)
SELECT x.id_personal, c.etiqueta AS tpersonal, CAST(ventas AS BIGINT) AS ventas,
  CAST(ingresos AS DECIMAL(38,2)) AS ingresos, CAST(ventas_altas AS BIGINT) AS ventas_altas,
  CAST(sign(a) * sign(b) * ((2 * abs(a) * 100000000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0))
    * CAST(0.000001 AS DECIMAL(38,6)) AS participacion
FROM x LEFT JOIN personal p ON p.id_personal = x.id_personal
LEFT JOIN catalogo c ON c.catalogo = 'tipopersonal' AND c.clave = p.id_tipopersonal
"""


def sales_by_hour(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue per hour of the day; one row with hour NULL for malformed times."""
    t = as_tables(spark, source)
    hour = F.when(valid_time(F.col("hora")), F.substring("hora", 1, 2).cast("int"))
    return (sales(t, "hora", "costo").groupBy(hour.alias("hora"))
            .agg(F.count(F.lit(1)).alias("ventas"), money_sum("costo").alias("ingresos")))


SALES_BY_HOUR_SQL = r"""
WITH s AS (SELECT DISTINCT id_venta, hora, costo FROM venta)
SELECT CASE WHEN regexp_matches(hora, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z')
            THEN CAST(substr(hora, 1, 2) AS INTEGER) END AS hora,
  CAST(count(*) AS BIGINT) AS ventas, CAST(sum(costo) AS DECIMAL(38,2)) AS ingresos
FROM s GROUP BY 1
"""


def prescription_fill_rate(spark: SparkSession, source) -> DataFrame:
    """Share of prescriptions filled by at least one sale, per year of the issuing consultation."""
    t = as_tables(spark, source)
    cons = consultations(t, "fecha")
    filled = (t.venta.select("id_receta").filter(F.col("id_receta").isNotNull()).distinct()
              .withColumn("_filled", F.lit(1)))
    rx = (t.receta.select("id_receta", "id_consulta").join(cons, "id_consulta")
          .join(filled, "id_receta", "left"))
    return (rx.groupBy(F.year("fecha").alias("anio"))
            .agg(F.count(F.lit(1)).alias("recetas"), F.count("_filled").alias("surtidas"))
            .withColumn("tasa", F.col("surtidas").cast("double") / F.col("recetas")))


PRESCRIPTION_FILL_RATE_SQL = """
WITH c AS (SELECT DISTINCT id_consulta, fecha FROM consulta),
r AS (SELECT r.id_receta, year(c.fecha) AS anio,
             r.id_receta IN (SELECT id_receta FROM venta WHERE id_receta IS NOT NULL) AS f
      FROM receta r JOIN c ON c.id_consulta = r.id_consulta)
SELECT CAST(anio AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS recetas,
  CAST(count(*) FILTER (WHERE f) AS BIGINT) AS surtidas,
  CAST(count(*) FILTER (WHERE f) AS DOUBLE) / count(*) AS tasa
FROM r GROUP BY 1
"""


def prescribed_vs_sold(spark: SparkSession, source) -> DataFrame:
    """Units prescribed per medicine against units sold on sales that filled a prescription."""
    t = as_tables(spark, source)
    pres = t.receta_medicamento.groupBy("id_medicamento").agg(
        F.sum("cantidad").cast("bigint").alias("recetadas"))
    filling = sales(t, "id_receta", where=F.col("id_receta").isNotNull()).select("id_venta")
    sold = (sale_lines(t, "id_venta", "id_medicamento", "cantidad").join(filling, "id_venta", "left_semi")
            .groupBy("id_medicamento").agg(F.sum("cantidad").cast("bigint").alias("vendidas")))
    return (pres.join(sold, "id_medicamento", "full")
            .join(_medicine_labels(t), "id_medicamento", "left")
            .select("id_medicamento", "medicamento",
                    F.coalesce("recetadas", F.lit(0)).cast("bigint").alias("recetadas"),
                    F.coalesce("vendidas", F.lit(0)).cast("bigint").alias("vendidas")))


PRESCRIBED_VS_SOLD_SQL = """
WITH p AS (SELECT id_medicamento, sum(cantidad) AS u FROM receta_medicamento GROUP BY 1),
s AS (SELECT DISTINCT id_venta FROM venta WHERE id_receta IS NOT NULL),
l AS (SELECT DISTINCT id_medicamento_venta, id_venta, id_medicamento, cantidad FROM venta_medicamento),
v AS (SELECT id_medicamento, sum(cantidad) AS u FROM l WHERE id_venta IN (SELECT id_venta FROM s) GROUP BY 1),
k AS (SELECT id_medicamento FROM p UNION SELECT id_medicamento FROM v)
SELECT k.id_medicamento, c.etiqueta AS medicamento, CAST(coalesce(p.u, 0) AS BIGINT) AS recetadas,
  CAST(coalesce(v.u, 0) AS BIGINT) AS vendidas
FROM k LEFT JOIN p USING (id_medicamento) LEFT JOIN v USING (id_medicamento)
LEFT JOIN catalogo c ON c.catalogo = 'medicamento' AND c.clave = k.id_medicamento
"""


def medication_basket_pairs(spark: SparkSession, source, min_support: int = 20) -> DataFrame:
    """Pairs of medicines sold together on at least ``min_support`` sales.

    Each sale is first reduced to its distinct medicines, and only medicines
    sold on at least ``min_support`` sales can be part of a frequent pair, so
    the rest are dropped before pairing.  The pairs of one sale are bounded by
    its distinct medicines, which the fixed medicine catalogue bounds, however
    many lines the sale has.
    """
    t = as_tables(spark, source)
    basket = t.venta_medicamento.select("id_venta", "id_medicamento").filter(
        F.col("id_venta").isNotNull() & F.col("id_medicamento").isNotNull()).distinct()
    support = basket.groupBy("id_medicamento").agg(F.count(F.lit(1)).alias("ventas_m"))
    frequent = support.filter(F.col("ventas_m") >= min_support)
    items = basket.join(frequent.select("id_medicamento"), "id_medicamento", "left_semi")
    a = items.select("id_venta", F.col("id_medicamento").alias("med_a"))
    b = items.select("id_venta", F.col("id_medicamento").alias("med_b"))
    pairs = (a.join(b, "id_venta").filter(F.col("med_a") < F.col("med_b"))
             .groupBy("med_a", "med_b").agg(F.count(F.lit(1)).alias("ventas"))
             .filter(F.col("ventas") >= min_support))
    sa = frequent.select(F.col("id_medicamento").alias("med_a"), F.col("ventas_m").alias("ventas_a"))
    sb = frequent.select(F.col("id_medicamento").alias("med_b"), F.col("ventas_m").alias("ventas_b"))
    return pairs.join(sa, "med_a").join(sb, "med_b").select("med_a", "med_b", "ventas", "ventas_a", "ventas_b")


MEDICATION_BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT id_venta, id_medicamento FROM venta_medicamento
           WHERE id_venta IS NOT NULL AND id_medicamento IS NOT NULL),
s AS (SELECT id_medicamento, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.id_medicamento AS med_a, y.id_medicamento AS med_b, count(*) AS ventas
      FROM b x JOIN b y ON x.id_venta = y.id_venta AND x.id_medicamento < y.id_medicamento
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT med_a, med_b, CAST(ventas AS BIGINT) AS ventas, CAST(sa.n AS BIGINT) AS ventas_a, CAST(sb.n AS BIGINT) AS ventas_b
FROM p JOIN s sa ON sa.id_medicamento = med_a JOIN s sb ON sb.id_medicamento = med_b
"""


def sales_page(spark: SparkSession, source, skip: int = 1000, n: int = 50) -> DataFrame:
    """One listing page of distinct sales ordered by date and time (newest first), then id."""
    t = as_tables(spark, source)
    order = [F.desc_nulls_last("fecha"), F.desc_nulls_last("hora"), F.asc("id_venta")]
    return page(sales(t, "fecha", "hora", "costo"), order, skip, n).select(
        "posicion", "id_venta", "fecha", "hora", "costo")


SALES_PAGE_SQL = """
WITH s AS (SELECT DISTINCT id_venta, fecha, hora, costo FROM venta),
o AS (SELECT row_number() OVER (ORDER BY fecha DESC NULLS LAST, hora DESC NULLS LAST, id_venta) AS posicion, * FROM s)
SELECT CAST(posicion AS BIGINT) AS posicion, id_venta, fecha, hora, costo FROM o
WHERE posicion > 1000 AND posicion <= 1050
"""


def top_buyers(spark: SparkSession, source, top: int = 20) -> DataFrame:
    """The ``top`` people spending most at the pharmacy each year, ties kept."""
    t = as_tables(spark, source)
    spend = (sales(t, "id_persona", "fecha", "costo", where=F.col("id_persona").isNotNull())
             .groupBy(F.year("fecha").alias("anio"), "id_persona")
             .agg(money_sum("costo").alias("gasto")))
    ranked = rank_within(spend, ["anio"], [F.desc("gasto")], top)
    names = t.persona.select("id_persona", "nombre", "paterno").dropDuplicates(["id_persona"])
    return ranked.join(names, "id_persona", "left").select(
        "anio", "id_persona", "nombre", "paterno", "gasto", F.col("rango").cast("int"))


TOP_BUYERS_SQL = """
WITH s AS (SELECT DISTINCT id_venta, id_persona, fecha, costo FROM venta WHERE id_persona IS NOT NULL),
g AS (SELECT year(fecha) AS anio, id_persona, sum(costo) AS gasto FROM s GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY anio ORDER BY gasto DESC) AS rango FROM g)
SELECT CAST(anio AS INTEGER) AS anio, r.id_persona, p.nombre, p.paterno, CAST(gasto AS DECIMAL(38,2)) AS gasto,
  CAST(rango AS INTEGER) AS rango
FROM r LEFT JOIN persona p ON p.id_persona = r.id_persona WHERE rango <= 20
"""


def revenue_by_source(spark: SparkSession, source) -> DataFrame:
    """Revenue per year from pharmacy, consultations and finished stays, with the pharmacy share."""
    t = as_tables(spark, source)
    zero = F.lit(0).cast(MONEY38)
    far = sales(t, "fecha", "costo").select(F.year("fecha").alias("anio"), F.col("costo").alias("farmacia"),
                                            zero.alias("consultas"), zero.alias("estancias"))
    con = consultations(t, "fecha", "precio").select(F.year("fecha").alias("anio"), zero.alias("farmacia"),
                                                     F.col("precio").alias("consultas"), zero.alias("estancias"))
    dias = stay_days(F.col("fechaingreso"), F.col("fechaegreso")).cast(DecimalType(10, 0))
    est = t.ingreso.filter(F.col("fechaegreso").isNotNull()).select(
        F.year("fechaingreso").alias("anio"), zero.alias("farmacia"), zero.alias("consultas"),
        (F.col("preciopd") * dias).alias("estancias"))
    out = far.unionByName(con).unionByName(est).groupBy("anio").agg(
        *[money_sum(c).alias(c) for c in ("farmacia", "consultas", "estancias")])
    total = (F.col("farmacia") + F.col("consultas") + F.col("estancias")).cast(MONEY38)
    return (out.withColumn("total", total)
            .withColumn("pct_farmacia", F.when(F.col("total") != 0,
                                               percent_of(F.col("farmacia"), F.col("total")))))


REVENUE_BY_SOURCE_SQL = """
WITH s AS (SELECT DISTINCT id_venta, fecha, costo FROM venta),
c AS (SELECT DISTINCT id_consulta, fecha, precio FROM consulta),
u AS (SELECT year(fecha) AS anio, costo AS f, 0 AS c, 0 AS e FROM s
      UNION ALL SELECT year(fecha), 0, precio, 0 FROM c
      UNION ALL SELECT year(fechaingreso), 0, 0, preciopd * (fechaegreso - fechaingreso + 1) FROM ingreso
                WHERE fechaegreso IS NOT NULL),
g AS (SELECT anio, sum(f) AS f, sum(c) AS c, sum(e) AS e FROM u GROUP BY 1),
x AS (SELECT *, f + c + e AS t, CAST(round(f * 100) AS HUGEINT) AS a, CAST(round((f + c + e) * 100) AS HUGEINT) AS b FROM g)
SELECT CAST(anio AS INTEGER) AS anio, CAST(f AS DECIMAL(38,2)) AS farmacia, CAST(c AS DECIMAL(38,2)) AS consultas,
  CAST(e AS DECIMAL(38,2)) AS estancias, CAST(t AS DECIMAL(38,2)) AS total,
  CASE WHEN b <> 0 THEN CAST(sign(a) * sign(b) * ((2 * abs(a) * 100000000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0))
    * CAST(0.000001 AS DECIMAL(38,6)) END AS pct_farmacia
FROM x
"""


def medicine_name_search(spark: SparkSession, source, patron: str = "%mg tab%") -> DataFrame:
    """Medicines whose label matches a case-insensitive LIKE pattern, with their sale-line counts."""
    t = as_tables(spark, source)
    meds = _medicine_labels(t).filter(F.lower(F.col("medicamento")).like(patron.lower()))
    counts = (t.venta_medicamento.select("id_medicamento").join(meds.select("id_medicamento"),
                                                                "id_medicamento", "left_semi")
              .groupBy("id_medicamento").agg(F.count(F.lit(1)).alias("lineas")))
    return meds.join(counts, "id_medicamento", "left").select(
        "id_medicamento", "medicamento", F.coalesce("lineas", F.lit(0)).cast("bigint").alias("lineas"))


MEDICINE_NAME_SEARCH_SQL = """
SELECT c.clave AS id_medicamento, c.etiqueta AS medicamento,
  CAST((SELECT count(*) FROM venta_medicamento v WHERE v.id_medicamento = c.clave) AS BIGINT) AS lineas
FROM catalogo c WHERE c.catalogo = 'medicamento' AND lower(c.etiqueta) LIKE '%mg tab%'
"""


def sale_cost_reconciliation(spark: SparkSession, source, tolerance: float = 0.10) -> DataFrame:
    """Compare each sale's recorded cost with the value of its medicine lines.

    The catalogue carries no unit price, so each medicine's unit price is
    estimated from the sales that hold only that medicine (cost divided by
    units, the approximate median over those sales).  A sale's expected
    value is the sum of units times estimated price over its lines.  Each
    distinct sale gets one row with its line count, units, expected value,
    difference and a status, the first that applies of: ``sin_lineas`` (no
    lines), ``costo_no_positivo``, ``cantidad_invalida`` (a null, zero or
    negative quantity), ``medicamento_desconocido`` (a medicine missing from
    the catalogue), ``sin_precio`` (a medicine without an estimate),
    ``descuadre`` (relative difference above ``tolerance``) or ``ok``.
    """
    t = as_tables(spark, source)
    s = sales(t, "costo")
    lines = sale_lines(t, "id_venta", "id_medicamento", "cantidad")
    known = _medicine_labels(t).select("id_medicamento", F.lit(True).alias("_known"))
    per_sale = lines.groupBy("id_venta").agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").cast("bigint").alias("unidades"),
        F.count_distinct("id_medicamento").alias("_meds"), F.min("id_medicamento").alias("_med"),
        F.count_if(F.col("cantidad").isNull() | (F.col("cantidad") <= 0)).alias("_bad_qty"))
    single = (per_sale.filter((F.col("_meds") == 1) & (F.col("_bad_qty") == 0) & (F.col("unidades") > 0))
              .join(s, "id_venta").filter(F.col("costo") > 0)
              .select(F.col("_med").alias("id_medicamento"),
                      (F.col("costo").cast("double") / F.col("unidades")).alias("_unit")))
    prices = single.groupBy("id_medicamento").agg(F.percentile_approx("_unit", 0.5, 1000).alias("precio_unitario"))
    valued = (lines.join(F.broadcast(known), "id_medicamento", "left")
              .join(prices, "id_medicamento", "left")
              .groupBy("id_venta").agg(
                  F.sum(F.col("cantidad") * F.col("precio_unitario")).alias("_valor"),
                  F.count_if(F.col("_known").isNull()).alias("_unknown"),
                  F.count_if(F.col("precio_unitario").isNull()).alias("_noprice")))
    out = s.join(per_sale, "id_venta", "left").join(valued, "id_venta", "left")
    valor = F.round(F.col("_valor"), 2).cast(MONEY38)
    diff = (F.col("costo") - valor).cast(MONEY38)
    rel = F.abs(F.col("costo").cast("double") - F.col("_valor")) / F.greatest(F.abs(F.col("_valor")), F.lit(0.01))
    estado = (F.when(F.col("lineas").isNull(), "sin_lineas")
              .when(F.col("costo") <= 0, "costo_no_positivo")
              .when(F.col("_bad_qty") > 0, "cantidad_invalida")
              .when(F.col("_unknown") > 0, "medicamento_desconocido")
              .when(F.col("_noprice") > 0, "sin_precio")
              .when(rel > tolerance, "descuadre")
              .otherwise("ok"))
    return out.select("id_venta", "costo", F.coalesce("lineas", F.lit(0)).alias("lineas"), "unidades",
                      valor.alias("valor_estimado"), diff.alias("diferencia"), estado.alias("estado"))


def prescriptions_by_specialty(spark: SparkSession, source) -> DataFrame:
    """Prescriptions, lines, units and distinct medicines per consultation specialty and year.

    A prescription counts under the specialty and year of the consultation
    that issued it (prescriptions without a known consultation are left
    out); lines are summed per prescription before the join, and
    ``lineas_por_receta`` is lines over prescriptions (those without lines
    count with zero).
    """
    t = as_tables(spark, source)
    lines = t.receta_medicamento.groupBy("id_receta").agg(
        F.count(F.lit(1)).alias("_lineas"), F.sum("cantidad").cast("bigint").alias("_unidades"))
    meds = t.receta_medicamento.select("id_receta", "id_medicamento")
    specialties = catalog_list(t.catalogo, "especialidad", "clave", "etiqueta").select(
        F.col("clave").alias("id_especialidad"), F.col("etiqueta").alias("especialidad"))
    issued = (t.receta.select("id_receta", "id_consulta")
              .join(consultations(t, "fecha", "id_especialidad"), "id_consulta")
              .join(specialties, "id_especialidad", "left")
              .select("id_receta", "especialidad", F.year("fecha").alias("anio")))
    per = (issued.join(lines, "id_receta", "left")
           .groupBy("especialidad", "anio")
           .agg(F.count(F.lit(1)).alias("recetas"),
                F.coalesce(F.sum("_lineas"), F.lit(0)).cast("bigint").alias("lineas"),
                F.coalesce(F.sum("_unidades"), F.lit(0)).cast("bigint").alias("unidades")))
    distinct_meds = (issued.join(meds, "id_receta").groupBy("especialidad", "anio")
                     .agg(F.count_distinct("id_medicamento").alias("medicamentos"))
                     .withColumnRenamed("especialidad", "_esp").withColumnRenamed("anio", "_anio"))
    # The unknown-specialty group has a NULL label, so the groups meet null-safely.
    same = F.col("especialidad").eqNullSafe(F.col("_esp")) & (F.col("anio") == F.col("_anio"))
    return (per.join(distinct_meds, same, "left")
            .select("especialidad", "anio", "recetas", "lineas", "unidades",
                    F.coalesce("medicamentos", F.lit(0)).cast("bigint").alias("medicamentos"),
                    (F.col("lineas") / F.col("recetas")).cast("double").alias("lineas_por_receta")))


PRESCRIPTIONS_BY_SPECIALTY_SQL = """
WITH c AS (SELECT DISTINCT id_consulta, fecha, id_especialidad FROM consulta),
i AS (SELECT r.id_receta, k.etiqueta AS especialidad, year(c.fecha) AS anio
      FROM receta r JOIN c ON c.id_consulta = r.id_consulta
      LEFT JOIN catalogo k ON k.catalogo = 'especialidad' AND k.clave = c.id_especialidad),
l AS (SELECT id_receta, count(*) AS n, sum(cantidad) AS u FROM receta_medicamento GROUP BY 1),
p AS (SELECT especialidad, anio, count(*) AS recetas, coalesce(sum(l.n), 0) AS lineas, coalesce(sum(l.u), 0) AS unidades
      FROM i LEFT JOIN l USING (id_receta) GROUP BY 1, 2),
m AS (SELECT especialidad, anio, count(DISTINCT rm.id_medicamento) AS medicamentos
      FROM i JOIN receta_medicamento rm USING (id_receta) GROUP BY 1, 2)
SELECT p.especialidad, CAST(p.anio AS INTEGER) AS anio, CAST(recetas AS BIGINT) AS recetas,
  CAST(lineas AS BIGINT) AS lineas, CAST(unidades AS BIGINT) AS unidades,
  CAST(coalesce(medicamentos, 0) AS BIGINT) AS medicamentos, lineas::DOUBLE / recetas AS lineas_por_receta
FROM p LEFT JOIN m ON m.especialidad IS NOT DISTINCT FROM p.especialidad AND m.anio = p.anio
"""


# --------------------------------------------------------------------------
# Sale lines at the price in force


def prices_by_month(prices: DataFrame, last_day: Column) -> DataFrame:
    """The price list with one row per price and month in which it held: ``mes``, ``desde`` and ``hasta`` (exclusive).

    Of several prices that start on one day, the one with the largest id holds.
    """
    starts = (prices.dropna(subset=["id_medicamento", "desde"]).groupBy("id_medicamento", "desde")
              .agg(F.max(F.struct("id_precio", "precio")).alias("price")))
    following = F.lead("desde").over(Window.partitionBy("id_medicamento").orderBy("desde"))
    held = starts.withColumn("hasta", following)
    until = F.least(F.coalesce(F.date_sub("hasta", 1), last_day), last_day)
    months = F.sequence(F.trunc("desde", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    return held.filter(F.col("desde") <= last_day).select("id_medicamento", "desde", "hasta", "price.*", F.explode(months).alias("mes"))


def sale_lines_at_price(spark: SparkSession, source) -> DataFrame:
    """Every sale line with the medicine's list price on the day of the sale, and its value at that price.

    Lines meet prices by medicine and month, so the sales of a medicine that is
    on many lines spread over as many keys as there are months.
    """
    t = as_tables(spark, source)
    # Copies of a line name the same sale, so both tables are dealt by sale once.
    lines = t.venta_medicamento.repartition("id_venta").dropDuplicates(["id_venta", "id_medicamento_venta"])
    sold = lines.join(sales(t, "fecha"), "id_venta").withColumn("mes", F.trunc("fecha", "month"))
    last_day = t.venta.agg(F.max("fecha")).first()[0]
    prices = prices_by_month(t.precio_medicamento, F.lit(last_day).cast("date"))
    holds = ((sold["id_medicamento"] == prices["id_medicamento"]) & (sold["mes"] == prices["mes"])
             & (sold["fecha"] >= prices["desde"]) & (prices["hasta"].isNull() | (sold["fecha"] < prices["hasta"])))
    return sold.join(prices, holds, "left").select(
        "id_medicamento_venta", "id_venta", sold["id_medicamento"], "fecha", "cantidad", "id_precio", "precio",
        (F.col("precio") * F.col("cantidad")).cast(MONEY38).alias("importe"))


SALE_LINES_AT_PRICE_SQL = """
WITH l AS (SELECT DISTINCT * FROM venta_medicamento), v AS (SELECT DISTINCT id_venta, fecha FROM venta),
p AS (SELECT id_medicamento, desde, max(id_precio) AS id_precio FROM precio_medicamento GROUP BY ALL)
SELECT l.id_medicamento_venta, l.id_venta, l.id_medicamento, v.fecha, l.cantidad, q.id_precio, q.precio, q.precio * l.cantidad AS importe
FROM l JOIN v USING (id_venta)
ASOF LEFT JOIN p ON p.id_medicamento = l.id_medicamento AND p.desde <= v.fecha
LEFT JOIN precio_medicamento q ON q.id_precio = p.id_precio
"""
