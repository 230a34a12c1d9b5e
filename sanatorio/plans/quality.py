"""Data-quality jobs: duplicate persons, shared national ids and raw form checks.

Person clustering links records through shared normalised names and birth
dates, or through shared national ids.  No pairs are generated: each record
is linked to the first one with its key, so a name or id held by a very
large group costs a linear pass, not a quadratic one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.functions.columns import CURP_PATTERN, normalise_text
from sanatorio.operators.components import connected_components
from sanatorio.sources.tables import Tables, as_tables


def _name_key(t: Tables) -> DataFrame:
    return t.persona.select(
        "id_persona",
        normalise_text(F.col("nombre")).alias("nombre"),
        normalise_text(F.col("paterno")).alias("paterno"),
        F.coalesce(normalise_text(F.col("materno")), F.lit("")).alias("materno"),
        "nacimiento")


def duplicate_person_candidates(spark: SparkSession, source) -> DataFrame:
    """Groups of person rows with equal normalised names and birth date."""
    t = as_tables(spark, source)
    keys = ["nombre", "paterno", "materno", "nacimiento"]
    return (_name_key(t).dropna(subset=keys).groupBy(*keys)
            .agg(F.count_distinct("id_persona").alias("n"),
                 F.sort_array(F.collect_set("id_persona")).alias("ids"))
            .filter(F.col("n") >= 2))


_NORM_SQL = "lower(regexp_replace(regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'))"

DUPLICATE_PERSON_CANDIDATES_SQL = f"""
WITH k AS (SELECT id_persona, {_NORM_SQL.format(c='nombre')} AS nombre, {_NORM_SQL.format(c='paterno')} AS paterno,
             coalesce({_NORM_SQL.format(c='materno')}, '') AS materno, nacimiento FROM persona)
SELECT nombre, paterno, materno, nacimiento, CAST(count(DISTINCT id_persona) AS BIGINT) AS n,
  list_sort(list(DISTINCT id_persona)) AS ids
FROM k WHERE nombre IS NOT NULL AND paterno IS NOT NULL AND nacimiento IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id_persona) >= 2
"""


def curp_duplicates_nocase(spark: SparkSession, source) -> DataFrame:
    """National ids held by two or more patient rows, ignoring case and surrounding spaces."""
    t = as_tables(spark, source)
    return (t.paciente.select("id_paciente", "id_persona", F.upper(F.trim(F.col("curp"))).alias("curp"))
            .filter(F.col("curp").isNotNull())
            .groupBy("curp").agg(F.count(F.lit(1)).alias("n"),
                                 F.count_distinct("id_persona").alias("personas"),
                                 F.sort_array(F.collect_list("id_paciente")).alias("ids"))
            .filter(F.col("n") >= 2))


CURP_DUPLICATES_NOCASE_SQL = """
SELECT upper(trim(curp)) AS curp, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT id_persona) AS BIGINT) AS personas,
  list_sort(list(id_paciente)) AS ids
FROM paciente WHERE curp IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def patients_with_multiple_records(spark: SparkSession, source) -> DataFrame:
    """Persons holding two or more patient rows, and whether the person exists."""
    t = as_tables(spark, source)
    known = t.persona.select("id_persona").distinct().withColumn("en_persona", F.lit(True))
    multi = (t.paciente.filter(F.col("id_persona").isNotNull())
             .groupBy("id_persona").agg(F.count(F.lit(1)).alias("n"),
                                        F.sort_array(F.collect_list("id_paciente")).alias("ids"))
             .filter(F.col("n") >= 2))
    return multi.join(known, "id_persona", "left").select(
        "id_persona", "n", "ids", F.coalesce("en_persona", F.lit(False)).alias("en_persona"))


PATIENTS_WITH_MULTIPLE_RECORDS_SQL = """
SELECT id_persona, CAST(count(*) AS BIGINT) AS n, list_sort(list(id_paciente)) AS ids,
  id_persona IN (SELECT id_persona FROM persona) AS en_persona
FROM paciente WHERE id_persona IS NOT NULL GROUP BY id_persona HAVING count(*) >= 2
"""


def clusters_by_shared_keys(keys: DataFrame, node: str, key: str) -> DataFrame:
    """Components of the graph linking nodes that share a key, as (node, component).

    Every node is linked to the smallest node with its key, so a key held by
    many nodes gives one link each.  Nodes that share nothing are left out.
    """
    held = keys.select(F.col(node).alias("n"), F.col(key).alias("k")).dropna().distinct()
    first = held.groupBy("k").agg(F.min("n").alias("first"))
    links = held.join(first, "k").filter(F.col("n") != F.col("first"))
    return connected_components(links, "n", "first").withColumnRenamed("node", node)


def person_dedup_clusters(spark: SparkSession, source) -> DataFrame:
    """Clusters of person records linked by equal normalised names and birth date or by a shared CURP."""
    t = as_tables(spark, source)
    by_name = _name_key(t).select(
        "id_persona",
        F.concat_ws("\u0001", F.lit("n"), "nombre", "paterno", "materno",
                    F.col("nacimiento").cast("string")).alias("key"))
    by_name = by_name.filter(F.col("key").isNotNull())
    persons = t.persona.select("id_persona").distinct()
    by_curp = (t.paciente.select("id_persona", F.upper(F.trim(F.col("curp"))).alias("c"))
               .filter(F.col("c").isNotNull())
               .join(persons, "id_persona", "left_semi")
               .select("id_persona", F.concat(F.lit("c\u0001"), F.col("c")).alias("key")))
    comp = clusters_by_shared_keys(by_name.unionByName(by_curp), "id_persona", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamano"))
    return (comp.join(sizes, "component").filter(F.col("tamano") >= 2)
            .select("id_persona", F.col("component").alias("cluster"), "tamano"))


# --------------------------------------------------------------------------
# Raw registration forms

# Declared widths of the registration fields, after trailing spaces are cut.
REQUEST_WIDTHS = [("nombre", 30), ("paterno", 30), ("materno", 30), ("correo", 40), ("telefono", 10),
                  ("calle", 30), ("cpostal", 5), ("municipio", 50), ("curp", 18)]


def registration_request_checks(spark: SparkSession, source) -> DataFrame:
    """Field-level failures of raw registration forms: unknown labels, over-wide values, bad CURP shape."""
    t = as_tables(spark, source)

    def labels(lst: str, flag: str) -> DataFrame:
        return F.broadcast(t.catalogo.filter(F.col("catalogo") == lst)
                           .select(F.col("etiqueta").alias(f"_{flag}")).distinct()
                           .withColumn(f"_{flag}_ok", F.lit(True)))

    r = t.solicitud_paciente
    for field in ("genero", "tiposangre", "municipio", "estado"):
        lab = labels(field, field)
        r = r.join(lab, r[field] == lab[f"_{field}"], "left").drop(f"_{field}")
    def unknown(f: str) -> Column:
        return F.col(f).isNotNull() & F.col(f"_{f}_ok").isNull()

    checks: list[tuple[str, str, Column]] = [
        ("genero", "etiqueta", unknown("genero")),
        ("tiposangre", "etiqueta", unknown("tiposangre")),
        ("estado", "etiqueta", unknown("estado") & unknown("municipio")),
    ]
    checks += [(f, "ancho", F.char_length(F.rtrim(F.col(f))) > w) for f, w in REQUEST_WIDTHS]
    checks.append(("curp", "formato", F.col("curp").isNotNull() & ~F.upper(F.col("curp")).rlike(CURP_PATTERN)))
    hits = F.array(*[F.when(cond, F.struct(F.lit(f).alias("campo"), F.lit(m).alias("motivo")))
                     for f, m, cond in checks])
    return (r.select("request_id", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("h"))
            .select("request_id", "h.campo", "h.motivo"))


REGISTRATION_REQUEST_CHECKS_SQL = r"""
WITH r AS (SELECT * FROM solicitud_paciente),
l AS (SELECT catalogo, etiqueta FROM catalogo)
SELECT request_id, 'genero' AS campo, 'etiqueta' AS motivo FROM r
  WHERE genero IS NOT NULL AND genero NOT IN (SELECT etiqueta FROM l WHERE catalogo = 'genero')
UNION ALL SELECT request_id, 'tiposangre', 'etiqueta' FROM r
  WHERE tiposangre IS NOT NULL AND tiposangre NOT IN (SELECT etiqueta FROM l WHERE catalogo = 'tiposangre')
UNION ALL SELECT request_id, 'estado', 'etiqueta' FROM r
  WHERE estado IS NOT NULL AND estado NOT IN (SELECT etiqueta FROM l WHERE catalogo = 'estado')
    AND municipio IS NOT NULL AND municipio NOT IN (SELECT etiqueta FROM l WHERE catalogo = 'municipio')
UNION ALL SELECT request_id, 'nombre', 'ancho' FROM r WHERE length(rtrim(nombre, ' ')) > 30
UNION ALL SELECT request_id, 'paterno', 'ancho' FROM r WHERE length(rtrim(paterno, ' ')) > 30
UNION ALL SELECT request_id, 'materno', 'ancho' FROM r WHERE length(rtrim(materno, ' ')) > 30
UNION ALL SELECT request_id, 'correo', 'ancho' FROM r WHERE length(rtrim(correo, ' ')) > 40
UNION ALL SELECT request_id, 'telefono', 'ancho' FROM r WHERE length(rtrim(telefono, ' ')) > 10
UNION ALL SELECT request_id, 'calle', 'ancho' FROM r WHERE length(rtrim(calle, ' ')) > 30
UNION ALL SELECT request_id, 'cpostal', 'ancho' FROM r WHERE length(rtrim(cpostal, ' ')) > 5
UNION ALL SELECT request_id, 'municipio', 'ancho' FROM r WHERE length(rtrim(municipio, ' ')) > 50
UNION ALL SELECT request_id, 'curp', 'ancho' FROM r WHERE length(rtrim(curp, ' ')) > 18
UNION ALL SELECT request_id, 'curp', 'formato' FROM r
  WHERE curp IS NOT NULL AND NOT regexp_matches(upper(curp), '^[A-Z]{4}[0-9]{6}[HM][A-Z]{5}[A-Z0-9]{2}\z')
"""
