"""Loading raw tables under the schema's constraints.

Tables load parents first, each against the keys that its parents' loaded
rows have, so a rejected row takes everything that depends on it along.  Of
each table only the distinct referenced values meet the parents' keys; the
few without a parent are then joined back to the rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.functions.columns import fitted
from sanatorio.plans.integrity import CATALOG_WIDTHS, FOREIGN_KEYS, NOT_NULL, PREDICATES, UNIQUE, WIDTHS, row_domain_faults
from sanatorio.session import ensure_checkpoint_dir, scratch_path
from sanatorio.sources.schema import PRIMARY_KEYS, SCHEMAS
from sanatorio.sources.tables import Tables, as_tables, table_path

# Parents before children.
LOAD_ORDER = ("catalogo", "direccion", "persona", "paciente", "personal", "consulta", "receta", "venta",
              "venta_medicamento", "receta_medicamento", "ingreso")
ARRAYS = ("camas", "habitaciones")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def _row_fault(table: str) -> Column:
    """The first rule that a row breaks by its own values."""
    checks = [~F.expr(holds) for _, name, _, holds in PREDICATES if name == table]
    return (F.when(_any([F.col(c).isNull() for c in NOT_NULL.get(table, [])]), "not_null")
            .when(_any(row_domain_faults(table)), "domain").when(_any(checks), "check"))


def _as_stored(table: str) -> list[Column]:
    """The table's columns with trailing spaces cut to the declared widths."""
    widths = dict(WIDTHS.get(table, []))
    if table == "catalogo":
        by_list = [F.when(F.col("catalogo") == name, fitted(F.col("etiqueta"), width)) for name, width in CATALOG_WIDTHS.items()]
        return [F.coalesce(*by_list, "etiqueta").alias(c) if c == "etiqueta" else F.col(c) for c in SCHEMAS[table].fieldNames()]
    return [fitted(F.col(c), widths[c]).alias(c) if c in widths else F.col(c) for c in SCHEMAS[table].fieldNames()]


def _references(table: str) -> list[tuple[str, str, Column]]:
    """(column, parent, value) of the references a table's rows hold."""
    own = [(column, parent, F.col(column)) for child, column, parent in FOREIGN_KEYS if child == table]
    if table == "catalogo":
        lists = [(child[2:], parent) for child, _, parent in FOREIGN_KEYS if child.startswith("X:")]
        for parent in sorted({p for _, p in lists}):
            names = [name for name, p in lists if p == parent]
            own.append(("padre", parent, F.when(F.col("catalogo").isin(names), F.col("padre"))))
    return own


def _keys(parent: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """The keys that loaded rows offer to references."""
    if parent.startswith("X:"):
        return loaded["catalogo"].filter(F.col("catalogo") == parent[2:]).select(F.lit(parent).alias("parent"), F.col("clave").alias("value"))
    return loaded[parent].select(F.lit(parent).alias("parent"), F.col(PRIMARY_KEYS[parent][0]).alias("value"))


def _without_orphans(spark: SparkSession, rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with 'fk' as ``motivo`` where no earlier rule is broken and a reference names no loaded row."""
    references = _references(table)
    if not references:
        return rows
    # One row per distinct value of a column; a list counts as one value with several references.
    held = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.lit(parent).alias("parent"),
                                        (value if column in ARRAYS else F.array(value)).alias("values"))
                               for i, (column, parent, value) in enumerate(references)]))
    distinct = rows.filter("motivo IS NULL").select(held.alias("r")).select("r.*").distinct()
    keys = reduce(DataFrame.unionByName, [_keys(p, loaded) for p in sorted({p for _, p, _ in references})])
    orphans = (distinct.withColumn("value", F.explode("values")).filter("value IS NOT NULL")
               .join(keys, ["parent", "value"], "left_anti").select("at", "values").distinct())
    path = scratch_path(spark, f"orphans-{table}")
    orphans.write.parquet(path)
    # Read back, so that its size is known and a small one is broadcast.
    orphans = spark.read.schema(orphans.schema).parquet(path)
    for i, (column, _, value) in enumerate(references):
        own = orphans.filter(F.col("at") == i).select(
            (F.col("values") if column in ARRAYS else F.col("values")[0]).alias(f"_v{i}"), F.lit(True).alias(f"_orphan{i}"))
        rows = rows.join(own, value == F.col(f"_v{i}"), "left").drop(f"_v{i}")
    flags = [f"_orphan{i}" for i in range(len(references))]
    return rows.withColumn("motivo", F.coalesce("motivo", F.when(_any([F.col(f) for f in flags]), "fk"))).drop(*flags)


def _without_repeated_pairs(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with 'unique' as ``motivo`` on all but the first of those that share the unique columns."""
    if table != UNIQUE[0]:
        return rows
    columns, key = list(UNIQUE[1]), PRIMARY_KEYS[table][0]
    shared = (rows.filter("motivo IS NULL").groupBy(columns).agg(F.min(key).alias("_first"), F.count("*").alias("_n"))
              .filter("_n > 1").drop("_n"))
    later = F.col(key) > F.col("_first")
    return rows.join(shared, columns, "left").withColumn("motivo", F.coalesce("motivo", F.when(later, "unique"))).drop("_first")


def load_constrained_tables(spark: SparkSession, source: str | Tables, output: str | None = None) -> DataFrame:
    """Load the tables as the schema's constraints allow; return the rejected rows with their reason.

    A row is rejected for the first rule it breaks: ``not_null``, ``domain``
    (width or time format), ``check`` (value), ``fk`` (a reference to a row that
    doesn't exist or was itself rejected) or ``unique``.  Exact repeats load
    once, and spaces beyond a column's width are cut.  Loaded rows go to
    ``<output>/<table>.parquet`` and rejected ones, whole, to
    ``<output>/rechazadas/<table>``; a rerun replaces both.  Without ``output``
    the folder ``cargadas`` under the shared checkpoint folder is used.
    """
    t = as_tables(spark, source)
    out = output or os.path.join(ensure_checkpoint_dir(spark), "cargadas")
    loaded: dict[str, DataFrame] = {}
    rejected = []
    for table in LOAD_ORDER:
        # Faults show in the raw text, but pairs are compared as stored.
        rows = t[table].distinct().withColumn("motivo", _row_fault(table)).select(*_as_stored(table), "motivo")
        staged = scratch_path(spark, f"staged-{table}")
        rows.write.parquet(staged)
        rows = spark.read.schema(rows.schema).parquet(staged)
        if table == "catalogo":
            # Lists with parents refer to lists without.
            loaded[table] = rows.filter("motivo IS NULL")
        judged = _without_repeated_pairs(_without_orphans(spark, rows, table, loaded), table)
        faults = os.path.join(out, "rechazadas", table)
        judged.filter("motivo IS NULL").drop("motivo").select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(table_path(out, table))
        judged.filter("motivo IS NOT NULL").write.mode("overwrite").parquet(faults)
        loaded[table] = spark.read.schema(SCHEMAS[table]).parquet(table_path(out, table))
        clave = F.concat_ws(":", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])
        rejected.append(spark.read.schema(judged.schema).parquet(faults).select(F.lit(table).alias("tabla"), clave.alias("clave"), "motivo"))
    return reduce(DataFrame.unionByName, rejected)
