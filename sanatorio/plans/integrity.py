"""Whole-schema integrity audits.

The hospital schema declares keys, references, required columns, one
uniqueness rule, value checks and column widths.  Here the rules are data,
and each check is a set-based job that returns the offending rows, so a
whole table can be audited at once.

Cost model: row-level rules (value checks, widths, time formats) of one
table are folded into a single pass over that table.  Reference checks first
reduce the child column to its distinct values, so a value held by a large
share of the rows is collapsed before any join, then anti-join against the
parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sanatorio.functions.columns import TIME_PATTERN
from sanatorio.sources.schema import PRIMARY_KEYS, STORED_TABLES
from sanatorio.sources.tables import Tables, as_tables
from sanatorio.session import materialise

# Reference rules: (child table, child column, parent table or "X:<list>",
# parent key).  Array columns check every element.  Catalogue parents are the
# catalogue rows of that list, matched on clave.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("direccion", "id_municipio", "X:municipio"),
    ("persona", "id_genero", "X:genero"),
    ("persona", "id_direccion", "direccion"),
    ("paciente", "id_persona", "persona"),
    ("paciente", "id_tiposangre", "X:tiposangre"),
    ("personal", "id_persona", "persona"),
    ("personal", "id_tipopersonal", "X:tipopersonal"),
    ("venta", "id_persona", "persona"),
    ("venta", "id_personal", "personal"),
    ("venta", "id_receta", "receta"),
    ("venta_medicamento", "id_venta", "venta"),
    ("venta_medicamento", "id_medicamento", "X:medicamento"),
    ("consulta", "id_especialidad", "X:especialidad"),
    ("consulta", "id_paciente", "paciente"),
    ("consulta", "id_personal", "personal"),
    ("consulta", "id_consultorio", "X:consultorio"),
    ("receta", "id_consulta", "consulta"),
    ("receta_medicamento", "id_receta", "receta"),
    ("receta_medicamento", "id_medicamento", "X:medicamento"),
    ("ingreso", "id_paciente", "paciente"),
    ("ingreso", "id_motivo", "X:motivo"),
    ("ingreso", "camas", "X:cama"),
    ("ingreso", "habitaciones", "X:habitacion"),
    # Catalogue parents: (list whose padre is checked, "padre", parent list).
    ("X:municipio", "padre", "X:estado"),
    ("X:habitacion", "padre", "X:piso"),
    ("X:consultorio", "padre", "X:piso"),
]

NOT_NULL: dict[str, list[str]] = {
    "catalogo": ["etiqueta"],
    "direccion": ["calle", "cpostal", "id_municipio"],
    "persona": ["nombre", "paterno", "nacimiento"],
    "paciente": ["id_persona"],
    "personal": ["rfc", "cedula", "sueldo", "id_persona", "id_tipopersonal"],
    "venta": ["fecha", "hora", "costo"],
    "venta_medicamento": ["id_venta", "id_medicamento"],
    "consulta": ["fecha", "hora", "precio", "id_especialidad"],
    "receta_medicamento": ["id_receta", "id_medicamento", "cantidad"],
    "ingreso": ["fechaingreso", "preciopd"],
}

UNIQUE = ("personal", ("rfc", "cedula"))

# Value checks: (rule name, table, column, predicate that must hold).
PREDICATES: list[tuple[str, str, str, str]] = [
    ("personal.sueldo>=0", "personal", "sueldo", "sueldo >= 0"),
    ("receta_medicamento.cantidad>0", "receta_medicamento", "cantidad", "cantidad > 0"),
    ("ingreso.preciopd>0", "ingreso", "preciopd", "preciopd > 0"),
    ("consulta.precio>0", "consulta", "precio", "precio > 0"),
]

# Declared text widths, counted in characters after trailing spaces are cut.
WIDTHS: dict[str, list[tuple[str, int]]] = {
    "persona": [("nombre", 30), ("paterno", 30), ("materno", 30), ("correo", 40), ("telefono", 10)],
    "direccion": [("calle", 30), ("cpostal", 5)],
    "personal": [("rfc", 13), ("cedula", 20)],
    "paciente": [("curp", 18)],
}
# Width of the label of each catalogue list.
CATALOG_WIDTHS: dict[str, int] = {
    "estado": 20, "municipio": 50, "genero": 20, "tiposangre": 3, "tipopersonal": 15,
    "especialidad": 30, "motivo": 50, "medicamento": 50, "cama": 10,
}
# Columns holding a time of day as text.
TIME_COLUMNS: dict[str, list[str]] = {"venta": ["hora"], "consulta": ["hora"]}


def _first_col(t: Tables, table: str) -> str:
    return PRIMARY_KEYS[table][0]


# --------------------------------------------------------------------------
# Primary keys


def check_primary_key(spark: SparkSession, source) -> DataFrame:
    """Key values held by more than one row, and one row per table with null keys.

    The keys of all tables are grouped in one pass over their union, keyed
    by (table, list name, id): only the catalogue has a list name.
    """
    t = as_tables(spark, source)
    parts = []
    for table in STORED_TABLES:
        keys = PRIMARY_KEYS[table]
        list_col = F.col("catalogo") if table == "catalogo" else F.lit(None).cast("string")
        parts.append(t[table].select(F.lit(table).alias("tabla"), list_col.alias("_list"),
                                     F.col(keys[-1]).cast("bigint").alias("_id")))
    grouped = reduce(DataFrame.unionByName, parts).groupBy("tabla", "_list", "_id").agg(
        F.count(F.lit(1)).alias("n"))
    null_key = F.col("_id").isNull() | ((F.col("tabla") == "catalogo") & F.col("_list").isNull())
    valor = F.when(F.col("tabla") == "catalogo",
                   F.concat_ws(":", F.col("_list"), F.col("_id").cast("string"))).otherwise(F.col("_id").cast("string"))
    # All null-key rows of a table form one group, whichever key column is null.
    return (grouped.filter(null_key | (F.col("n") > 1))
            .select("tabla", F.when(~null_key, valor).alias("valor"), "n")
            .groupBy("tabla", "valor").agg(F.sum("n").cast("bigint").alias("n")))


# --------------------------------------------------------------------------
# Foreign keys


def _fk_refs(t: Tables) -> DataFrame:
    """(regla, parent, id, valor) for every non-null reference of every rule.

    Each child table is scanned once for all of its reference columns;
    array columns contribute one row per element.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in FOREIGN_KEYS:
        by_child.setdefault(child, []).append((column, parent))
    parts = []
    for child, rules in by_child.items():
        if child.startswith("X:"):
            src = t.catalogo.filter(F.col("catalogo") == child[2:])
            id_col = F.col("clave")
        else:
            src = t[child]
            id_col = F.col(_first_col(t, child))
        entries = []
        for column, parent in rules:
            values = F.col(column) if column not in ("camas", "habitaciones") else F.col(column)
            is_array = column in ("camas", "habitaciones")
            entries.append(F.struct(F.lit(_rule_name(child, column)).alias("regla"), F.lit(parent).alias("parent"),
                                    (values if is_array else F.array(values)).alias("valores")))
        rows = (src.select(id_col.alias("id"), F.explode(F.array(*entries)).alias("r"))
                .select("id", "r.regla", "r.parent", F.explode("r.valores").alias("valor"))
                .filter(F.col("valor").isNotNull()))
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def _parent_keys(t: Tables) -> DataFrame:
    """(parent, valor) for every key a reference may point at."""
    parents = sorted({p for _, _, p in FOREIGN_KEYS})
    lists = [p[2:] for p in parents if p.startswith("X:")]
    cat = (t.catalogo.filter(F.col("catalogo").isin(*lists))
           .select(F.concat(F.lit("X:"), F.col("catalogo")).alias("parent"), F.col("clave").alias("valor")))
    tables = [t[p].select(F.lit(p).alias("parent"), F.col(_first_col(t, p)).alias("valor"))
              for p in parents if not p.startswith("X:")]
    return reduce(DataFrame.unionByName, [cat, *tables])


def _rule_name(child: str, column: str) -> str:
    return f"{child[2:] if child.startswith('X:') else child}.{column}"


def check_foreign_key(spark: SparkSession, source) -> DataFrame:
    """References pointing at no parent row, one row per (rule, child id, missing value).

    All rules share two passes: the references are reduced to distinct
    (parent, value) pairs (a value held by a large share of the rows becomes
    one row before any join) and anti-joined once against all parent keys;
    the missing pairs are then joined back to the referencing rows.
    """
    t = as_tables(spark, source)
    refs = _fk_refs(t)
    # The missing pairs are few; materialising them keeps the optimiser from
    # copying their whole sub-plan into every branch of the reference union.
    missing = (refs.select("parent", "valor").distinct()
               .join(_parent_keys(t).distinct(), ["parent", "valor"], "left_anti")
               .transform(materialise))
    return (refs.join(missing, ["parent", "valor"], "left_semi")
            .select("regla", "id", "valor").distinct())


# --------------------------------------------------------------------------
# Required columns


def _null_counts(t: Tables, table: str, columns: list[str]) -> DataFrame:
    counts = t[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (columna, nulos)").select(
        F.lit(table).alias("tabla"), "columna", F.col("nulos").cast("bigint"))


def check_not_null(spark: SparkSession, source) -> DataFrame:
    """Null count of every required column, one aggregate pass per table."""
    t = as_tables(spark, source)
    return reduce(DataFrame.unionByName, [_null_counts(t, tb, cols) for tb, cols in NOT_NULL.items()])


# --------------------------------------------------------------------------
# Uniqueness


def check_unique(spark: SparkSession, source) -> DataFrame:
    """(rfc, cedula) pairs, both non-null, held by two or more staff rows."""
    t = as_tables(spark, source)
    table, cols = UNIQUE
    return (t[table].select(*cols, "id_personal").dropna(subset=list(cols))
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("n"),
                                F.sort_array(F.collect_list("id_personal")).alias("ids"))
            .filter(F.col("n") > 1))


# --------------------------------------------------------------------------
# Row-level rules: value checks and domains, one pass per table


def _row_violations(df: DataFrame, id_col: Column, rules: list[tuple[str, Column, Column]],
                    value_type: str) -> DataFrame:
    """Explode the rules a row breaks into (regla, id, valor) rows.

    ``rules`` holds (name, offending condition, value); a NULL condition
    passes.  All rules of a table are evaluated in one scan.
    """
    hits = F.array(*[F.when(cond, F.struct(F.lit(name).alias("regla"),
                                             value.cast(value_type).alias("valor")))
                     for name, cond, value in rules])
    return (df.select(id_col.alias("id"), F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("v"))
            .select("v.regla", "id", "v.valor").distinct())


def check_predicate(spark: SparkSession, source) -> DataFrame:
    """Rows breaking the value checks on salaries, quantities, daily rates and prices."""
    t = as_tables(spark, source)
    parts = []
    for name, table, column, pred in PREDICATES:
        parts.append(_row_violations(t[table], F.col(_first_col(t, table)),
                                     [(name, ~F.expr(pred), F.col(column))], "decimal(18,2)"))
    return reduce(DataFrame.unionByName, parts).withColumn("valor", F.col("valor").cast(DecimalType(18, 2)))


def _domain_rule_names(table: str) -> list[str]:
    return ([f"{table}.{c}" for c, _ in WIDTHS.get(table, [])]
            + [f"{table}.{c}" for c in TIME_COLUMNS.get(table, [])])


def _domain_rules(table: str) -> list[tuple[str, Column, Column]]:
    rules = []
    for column, width in WIDTHS.get(table, []):
        rules.append((f"{table}.{column}", F.char_length(F.rtrim(F.col(column))) > width, F.col(column)))
    for column in TIME_COLUMNS.get(table, []):
        rules.append((f"{table}.{column}", ~F.col(column).rlike(TIME_PATTERN), F.col(column)))
    return rules


def row_domain_faults(table: str) -> list[Column]:
    """Conditions under which a row of the table holds text too wide or no time of day."""
    if table == "catalogo":
        return [(F.col("catalogo") == name) & (F.char_length(F.rtrim(F.col("etiqueta"))) > width)
                for name, width in CATALOG_WIDTHS.items()]
    return [fault for _, fault, _ in _domain_rules(table)]


def check_domain(spark: SparkSession, source) -> DataFrame:
    """Text values wider than their declared width, and malformed times of day."""
    t = as_tables(spark, source)
    parts = []
    for table in ["persona", "direccion", "personal", "paciente", "venta", "consulta"]:
        parts.append(_row_violations(t[table], F.col(_first_col(t, table)), _domain_rules(table), "string"))
    cat_rules = [(f"{lst}.etiqueta",
                  (F.col("catalogo") == lst) & (F.char_length(F.rtrim(F.col("etiqueta"))) > width),
                  F.col("etiqueta"))
                 for lst, width in CATALOG_WIDTHS.items()]
    parts.append(_row_violations(t.catalogo, F.col("clave"), cat_rules, "string"))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Whole-schema audit


def audit_rules() -> list[tuple[str, str]]:
    """Every audited rule as (tipo, regla)."""
    rules = []
    for table in STORED_TABLES:
        rules.append(("pk", f"{table}.{','.join(PRIMARY_KEYS[table])}"))
    for child, column, _ in FOREIGN_KEYS:
        rules.append(("fk", _rule_name(child, column)))
    for table, cols in NOT_NULL.items():
        rules.extend(("not_null", f"{table}.{c}") for c in cols)
    rules.append(("unique", f"{UNIQUE[0]}.{','.join(UNIQUE[1])}"))
    rules.extend(("check", name) for name, *_ in PREDICATES)
    for table in ["persona", "direccion", "personal", "paciente", "venta", "consulta"]:
        rules.extend(("domain", name) for name in _domain_rule_names(table))
    rules.extend(("domain", f"{lst}.etiqueta") for lst in CATALOG_WIDTHS)
    return rules


# Tables whose repeated rows are exact copies sharing the first column:
# offending rows are counted once per id there, plain row counts elsewhere.
COPIES_BY_ID = ("venta", "venta_medicamento", "consulta")


def _row_rule_counts(t: Tables) -> DataFrame:
    """(tipo, regla, violaciones) of required columns, value checks and widths, one aggregate per table."""
    per_table: dict[str, list[tuple[str, str, Column, bool]]] = {}
    for table, cols in NOT_NULL.items():
        for c in cols:
            per_table.setdefault(table, []).append(("not_null", f"{table}.{c}", F.col(c).isNull(), False))
    for name, table, _, pred in PREDICATES:
        per_table.setdefault(table, []).append(("check", name, ~F.expr(pred), True))
    for table in ["persona", "direccion", "personal", "paciente", "venta", "consulta"]:
        for name, cond, _ in _domain_rules(table):
            per_table.setdefault(table, []).append(("domain", name, cond, True))
    for lst, width in CATALOG_WIDTHS.items():
        cond = (F.col("catalogo") == lst) & (F.char_length(F.rtrim(F.col("etiqueta"))) > width)
        per_table.setdefault("catalogo", []).append(("domain", f"{lst}.etiqueta", cond, True))
    parts = []
    for table, rules in per_table.items():
        key = F.struct(*[F.col(c) for c in PRIMARY_KEYS[table]])
        aggs = []
        for i, (_, _, cond, by_id) in enumerate(rules):
            if by_id and table in COPIES_BY_ID:
                aggs.append(F.count_distinct(F.when(cond, key)).alias(f"r{i}"))
            else:
                aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}"))
        pairs = ", ".join(f"'{tipo}', '{regla}', `r{i}`" for i, (tipo, regla, _, _) in enumerate(rules))
        parts.append(t[table].agg(*aggs).selectExpr(
            f"stack({len(rules)}, {pairs}) AS (tipo, regla, violaciones)"))
    return reduce(DataFrame.unionByName, parts)


def audit_schema(spark: SparkSession, source) -> DataFrame:
    """One violation count per rule; rules without violations give 0."""
    t = as_tables(spark, source)
    pk = (check_primary_key(spark, t)
          .groupBy("tabla").agg(F.sum("n").alias("violaciones"))
          .select(F.lit("pk").alias("tipo"), "tabla", "violaciones"))
    pk_names = F.create_map(*[x for tb in STORED_TABLES
                              for x in (F.lit(tb), F.lit(f"{tb}.{','.join(PRIMARY_KEYS[tb])}"))])
    pk = pk.select("tipo", F.element_at(pk_names, F.col("tabla")).alias("regla"), "violaciones")
    fk = check_foreign_key(spark, t).groupBy("regla").count().select(
        F.lit("fk").alias("tipo"), "regla", F.col("count").alias("violaciones"))
    uq = check_unique(spark, t).agg(F.sum("n").alias("violaciones")).select(
        F.lit("unique").alias("tipo"), F.lit(f"{UNIQUE[0]}.{','.join(UNIQUE[1])}").alias("regla"),
        "violaciones")
    rows = _row_rule_counts(t)
    found = reduce(DataFrame.unionByName, [pk, fk, uq, rows.select("tipo", "regla", F.col("violaciones").cast("bigint"))])
    rules = spark.createDataFrame(audit_rules(), "tipo string, regla string")
    return (rules.join(found, ["tipo", "regla"], "left")
            .select("tipo", "regla",
                    F.coalesce(F.col("violaciones").cast("bigint"), F.lit(0).cast("bigint")).alias("violaciones")))


# --------------------------------------------------------------------------
# The same rules as DuckDB SQL, generated from the rule lists above.


def _fk_sql() -> str:
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        if child.startswith("X:"):
            src = f"(SELECT clave AS id, {column} AS valor FROM catalogo WHERE catalogo = '{child[2:]}')"
        elif column in ("camas", "habitaciones"):
            src = f"(SELECT {PRIMARY_KEYS[child][0]} AS id, unnest({column}) AS valor FROM {child})"
        else:
            src = f"(SELECT {PRIMARY_KEYS[child][0]} AS id, {column} AS valor FROM {child})"
        if parent.startswith("X:"):
            par = f"(SELECT clave AS k FROM catalogo WHERE catalogo = '{parent[2:]}')"
        else:
            par = f"(SELECT {PRIMARY_KEYS[parent][0]} AS k FROM {parent})"
        parts.append(f"SELECT DISTINCT '{_rule_name(child, column)}' AS regla, id, valor FROM {src} s "
                     f"WHERE valor IS NOT NULL AND valor NOT IN (SELECT k FROM {par} WHERE k IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


def _pk_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        if table == "catalogo":
            key = "CASE WHEN catalogo IS NOT NULL AND clave IS NOT NULL THEN catalogo || ':' || CAST(clave AS VARCHAR) END"
        else:
            key = f"CAST({PRIMARY_KEYS[table][0]} AS VARCHAR)"
        parts.append(f"SELECT '{table}' AS tabla, valor, CAST(count(*) AS BIGINT) AS n FROM "
                     f"(SELECT {key} AS valor FROM {table}) GROUP BY valor HAVING valor IS NULL OR count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{tb}' AS tabla, '{c}' AS columna, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulos FROM {tb}"
        for tb, cols in NOT_NULL.items() for c in cols)


def _predicate_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{name}' AS regla, {PRIMARY_KEYS[tb][0]} AS id, CAST({col} AS DECIMAL(18,2)) AS valor "
        f"FROM {tb} WHERE NOT ({pred})"
        for name, tb, col, pred in PREDICATES)


def _domain_sql() -> str:
    parts = []
    for table, cols in WIDTHS.items():
        for col, width in cols:
            parts.append(f"SELECT DISTINCT '{table}.{col}' AS regla, {PRIMARY_KEYS[table][0]} AS id, {col} AS valor "
                         f"FROM {table} WHERE length(rtrim({col}, ' ')) > {width}")
    for table, cols in TIME_COLUMNS.items():
        for col in cols:
            parts.append(f"SELECT DISTINCT '{table}.{col}' AS regla, {PRIMARY_KEYS[table][0]} AS id, {col} AS valor "
                         f"FROM {table} WHERE NOT regexp_matches({col}, '{TIME_PATTERN}')")
    for lst, width in CATALOG_WIDTHS.items():
        parts.append(f"SELECT DISTINCT '{lst}.etiqueta' AS regla, clave AS id, etiqueta AS valor FROM catalogo "
                     f"WHERE catalogo = '{lst}' AND length(rtrim(etiqueta, ' ')) > {width}")
    return "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEY_SQL = _fk_sql()
CHECK_PRIMARY_KEY_SQL = _pk_sql()
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PREDICATE_SQL = _predicate_sql()
CHECK_DOMAIN_SQL = _domain_sql()
CHECK_UNIQUE_SQL = """
SELECT rfc, cedula, CAST(count(*) AS BIGINT) AS n, list_sort(list(id_personal)) AS ids
FROM personal WHERE rfc IS NOT NULL AND cedula IS NOT NULL
GROUP BY rfc, cedula HAVING count(*) > 1
"""


def _audit_sql() -> str:
    rules = ", ".join(f"('{tipo}', '{regla}')" for tipo, regla in audit_rules())
    pk_name = " ".join(f"WHEN '{tb}' THEN '{tb}.{','.join(PRIMARY_KEYS[tb])}'" for tb in STORED_TABLES)
    return f"""
WITH rules(tipo, regla) AS (VALUES {rules}),
found AS (
  SELECT 'pk' AS tipo, CASE tabla {pk_name} END AS regla, sum(n) AS v FROM ({_pk_sql()}) GROUP BY tabla
  UNION ALL SELECT 'fk', regla, count(*) FROM ({_fk_sql()}) GROUP BY regla
  UNION ALL SELECT 'not_null', tabla || '.' || columna, nulos FROM ({_not_null_sql()})
  UNION ALL SELECT 'unique', 'personal.rfc,cedula', sum(n) FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT 'check', regla, count(*) FROM ({_predicate_sql()}) GROUP BY regla
  UNION ALL SELECT 'domain', regla, count(*) FROM ({_domain_sql()}) GROUP BY regla)
SELECT r.tipo, r.regla, CAST(coalesce(f.v, 0) AS BIGINT) AS violaciones
FROM rules r LEFT JOIN found f ON f.tipo = r.tipo AND f.regla = r.regla
"""


AUDIT_SCHEMA_SQL = _audit_sql()


# --------------------------------------------------------------------------
# Validated appends for any stored table


def new_row_violations(spark: SparkSession, source, table: str, new_rows: DataFrame) -> DataFrame:
    """(tipo, regla, violaciones) for new rows of ``table`` against every rule of the schema.

    Keys are checked against the stored rows and the other new rows;
    references against stored parents (and the new rows themselves when the
    table refers to itself); required columns, value checks, widths and time
    formats on the new rows alone.  Rules without violations give 0.
    """
    t = as_tables(spark, source)
    key_cols = list(PRIMARY_KEYS[table])
    # Inner joins with the new keys, so that stored keys are filtered where they lie.
    stored_keys = (new_rows.select(*key_cols).dropna().distinct().join(t[table].select(*key_cols), key_cols)
                   .distinct().withColumn("_stored", F.lit(True)))
    repeats = new_rows.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_k"))
    keyed = new_rows.join(repeats, key_cols, "left").join(stored_keys, key_cols, "left")
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    counts = [keyed.agg(F.count_if(null_key | F.col("_stored").isNotNull() | (F.col("_k") > 1)).alias("v"))
              .select(F.lit("pk").alias("tipo"), F.lit(f"{table}.{','.join(key_cols)}").alias("regla"), "v")]
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        refs = new_rows.select(F.col(column).alias("valor"))
        if column in ("camas", "habitaciones"):
            refs = refs.select(F.explode("valor").alias("valor"))
        parents = _parent_keys(t).filter(F.col("parent") == parent).select("valor")
        if parent == table:
            parents = parents.unionByName(new_rows.select(F.col(key_cols[0]).alias("valor")))
        orphans = refs.filter(F.col("valor").isNotNull()).join(parents.distinct(), "valor", "left_anti")
        counts.append(orphans.agg(F.count(F.lit(1)).alias("v")).select(
            F.lit("fk").alias("tipo"), F.lit(_rule_name(child, column)).alias("regla"), "v"))
    if table in NOT_NULL:
        counts.append(_null_counts(t.with_tables(**{table: new_rows}), table, NOT_NULL[table]).select(
            F.lit("not_null").alias("tipo"), F.concat_ws(".", "tabla", "columna").alias("regla"),
            F.col("nulos").alias("v")))
    row_rules = [(name, ~F.expr(pred), F.col(col)) for name, tb, col, pred in PREDICATES if tb == table]
    if row_rules:
        hits = _row_violations(new_rows, F.col(key_cols[-1]), row_rules, "string")
        counts.append(hits.groupBy("regla").agg(F.count(F.lit(1)).alias("v"))
                      .select(F.lit("check").alias("tipo"), "regla", "v"))
    dom = _domain_rules(table)
    if dom:
        hits = _row_violations(new_rows, F.col(key_cols[-1]), dom, "string")
        counts.append(hits.groupBy("regla").agg(F.count(F.lit(1)).alias("v"))
                      .select(F.lit("domain").alias("tipo"), "regla", "v"))
    found = reduce(DataFrame.unionByName, counts)
    names = [("pk", f"{table}.{','.join(key_cols)}")]
    names += [("fk", _rule_name(c, col)) for c, col, _ in FOREIGN_KEYS if c == table]
    names += [("not_null", f"{table}.{c}") for c in NOT_NULL.get(table, [])]
    names += [("check", name) for name, tb, _, _ in PREDICATES if tb == table]
    names += [("domain", name) for name in _domain_rule_names(table)]
    rules = spark.createDataFrame(names, "tipo string, regla string")
    return (rules.join(found, ["tipo", "regla"], "left")
            .select("tipo", "regla", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violaciones")))


def append_validated(spark: SparkSession, source, table: str, new_rows: DataFrame, output: str) -> DataFrame:
    """Append ``new_rows`` to ``table`` only when they break no rule; write the result to ``output``.

    ``output`` receives the new rows alone, as files to read beside the stored
    ones, which are neither changed nor copied; a rerun replaces them.
    Returns the per-rule counts with ``anexado``.
    """
    t = as_tables(spark, source)
    result = new_row_violations(spark, t, table, new_rows).transform(materialise)
    ok = result.agg(F.sum("violaciones").alias("v")).first()["v"] == 0
    if ok:
        new_rows.select(*t[table].columns).write.mode("overwrite").parquet(output)
    return result.withColumn("anexado", F.lit(ok))
