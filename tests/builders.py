"""Build small typed tables for edge-case tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sanatorio.sources.schema import SCHEMAS
from sanatorio.sources.tables import Tables

# A minimal catalogue: genders, blood types, staff types and a few places,
# medicines, beds and rooms, made up for the tests.
BASE_CATALOG = (
    [("genero", 1, "Masculino", None, None), ("genero", 2, "Femenino", None, None),
     ("genero", 3, "No binario", None, None)]
    + [("tiposangre", i + 1, b, None, None) for i, b in enumerate(["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"])]
    + [("tipopersonal", 1, "Medico", None, None), ("tipopersonal", 2, "Farmacia", None, None)]
    + [("estado", 1, "Estado Uno", None, None), ("municipio", 1, "Villa Uno", None, 1)]
    + [("medicamento", 1, "Medicina 10 mg tabletas", None, None), ("medicamento", 2, "Jarabe 5 mg", None, None)]
    + [("piso", 1, "Piso 1", 1, None), ("habitacion", 1, "H101", 101, 1), ("habitacion", 2, "H102", 102, 1),
       ("cama", 1, "Normal", 11, None), ("cama", 2, "Normal", 12, None)]
    + [("especialidad", 1, "General", None, None), ("motivo", 1, "Cirugia", None, None)]
)


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def M(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def db(spark, **tables: list[dict]) -> Tables:
    """A database of the given rows; every other table is empty (catalogue: BASE_CATALOG)."""
    frames = {}
    for name in SCHEMAS:
        if name in tables:
            frames[name] = table(spark, name, tables[name])
        elif name == "catalogo":
            frames[name] = spark.createDataFrame(BASE_CATALOG, SCHEMAS["catalogo"])
        else:
            frames[name] = spark.createDataFrame([], SCHEMAS[name])
    return Tables(spark, frames)
