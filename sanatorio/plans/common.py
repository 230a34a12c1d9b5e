"""Building blocks shared by the jobs: de-duplicated fact tables.

Repeated rows of sales, consultations and sale lines are exact copies, so a
row filter gives the same answer before or after de-duplication; filters are
applied first, so only the rows that pass are shuffled to drop repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from sanatorio.sources.tables import Tables


def _distinct(df: DataFrame, key: str, cols: tuple[str, ...], where: Column | None) -> DataFrame:
    if where is not None:
        df = df.filter(where)
    columns = (key,) + tuple(c for c in cols if c != key)
    return df.select(*columns).dropDuplicates([key])


def sales(t: Tables, *cols: str, where: Column | None = None) -> DataFrame:
    """Distinct sales (one row per id_venta), optionally only those passing ``where``."""
    return _distinct(t.venta, "id_venta", cols, where)


def consultations(t: Tables, *cols: str, where: Column | None = None) -> DataFrame:
    """Distinct consultations (one row per id_consulta), optionally filtered first."""
    return _distinct(t.consulta, "id_consulta", cols, where)


def sale_lines(t: Tables, *cols: str, where: Column | None = None) -> DataFrame:
    """Distinct sale lines (one row per id_medicamento_venta), optionally filtered first."""
    return _distinct(t.venta_medicamento, "id_medicamento_venta", cols, where)
