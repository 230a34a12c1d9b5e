"""Declared schemas of the hospital tables.

Ids are ``bigint``, money ``decimal(18,2)``, dates ``date`` and capture times
``timestamp_ntz``.  Times of day stay text (``HH:MM:SS`` with an optional
fraction) and are validated by ``functions.columns.valid_time``.  Small lookup
lists (states, municipalities, genders, blood types, staff types, specialties,
admission motives, medicines, floors, rooms, beds and consulting rooms) share
one table, ``catalogo``, keyed by (``catalogo``, ``clave``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "catalogo": _schema(
        ("catalogo", StringType()), ("clave", LongType()), ("etiqueta", StringType()),
        ("numero", IntegerType()), ("padre", LongType())),
    "direccion": _schema(
        ("id_direccion", LongType()), ("calle", StringType()), ("cpostal", StringType()),
        ("numerocalle", IntegerType()), ("id_municipio", LongType())),
    "persona": _schema(
        ("id_persona", LongType()), ("nombre", StringType()), ("paterno", StringType()),
        ("materno", StringType()), ("correo", StringType()), ("nacimiento", DateType()),
        ("telefono", StringType()), ("id_genero", LongType()), ("id_direccion", LongType())),
    "paciente": _schema(
        ("id_paciente", LongType()), ("curp", StringType()), ("id_persona", LongType()),
        ("id_tiposangre", LongType())),
    "personal": _schema(
        ("id_personal", LongType()), ("rfc", StringType()), ("cedula", StringType()),
        ("sueldo", MONEY), ("id_persona", LongType()), ("id_tipopersonal", LongType())),
    "venta": _schema(
        ("id_venta", LongType()), ("fecha", DateType()), ("hora", StringType()),
        ("costo", MONEY), ("id_persona", LongType()), ("id_personal", LongType()),
        ("id_receta", LongType()), ("capturado", TimestampNTZType())),
    "venta_medicamento": _schema(
        ("id_medicamento_venta", LongType()), ("id_venta", LongType()),
        ("id_medicamento", LongType()), ("cantidad", IntegerType())),
    "consulta": _schema(
        ("id_consulta", LongType()), ("fecha", DateType()), ("hora", StringType()),
        ("precio", MONEY), ("diagnostico", StringType()), ("id_especialidad", LongType()),
        ("id_paciente", LongType()), ("id_personal", LongType()),
        ("id_consultorio", LongType()), ("capturado", TimestampNTZType())),
    "receta": _schema(
        ("id_receta", LongType()), ("id_consulta", LongType()), ("tratamiento", StringType())),
    "receta_medicamento": _schema(
        ("id_medicamento_receta", LongType()), ("id_receta", LongType()),
        ("id_medicamento", LongType()), ("cantidad", IntegerType())),
    "ingreso": _schema(
        ("id_ingreso", LongType()), ("id_paciente", LongType()), ("fechaingreso", DateType()),
        ("fechaegreso", DateType()), ("preciopd", MONEY), ("diagnostico", StringType()),
        ("id_motivo", LongType()), ("camas", ArrayType(LongType(), True)),
        ("habitaciones", ArrayType(LongType(), True))),
    "solicitud_paciente": _schema(
        ("request_id", LongType()), ("recibido", TimestampNTZType()), ("nombre", StringType()),
        ("paterno", StringType()), ("materno", StringType()), ("correo", StringType()),
        ("nacimiento", DateType()), ("telefono", StringType()), ("genero", StringType()),
        ("calle", StringType()), ("cpostal", StringType()), ("numerocalle", IntegerType()),
        ("municipio", StringType()), ("estado", StringType()), ("curp", StringType()),
        ("tiposangre", StringType())),
    "precio_medicamento": _schema(
        ("id_precio", LongType()), ("id_medicamento", LongType()), ("desde", DateType()), ("precio", MONEY)),
    "alergia_paciente": _schema(
        ("id_alergia_paciente", LongType()), ("alergia", StringType()), ("id_paciente", LongType())),
    "personal_ingreso": _schema(
        ("id_personal_ingreso", LongType()), ("id_personal", LongType()), ("id_ingreso", LongType())),
    "especialista": _schema(
        ("id_especialista", LongType()), ("id_personal", LongType()), ("universidad", StringType()),
        ("especialidades", ArrayType(LongType(), True))),
}

# Tables that no declared constraint covers; they are read, but neither loaded as typed tables nor audited.
UNAUDITED: tuple[str, ...] = ("precio_medicamento", "alergia_paciente", "personal_ingreso", "especialista")

TABLE_NAMES: tuple[str, ...] = tuple(n for n in SCHEMAS if n not in UNAUDITED)

# The stored tables audited by the integrity checks (registration requests are
# raw input, not stored rows).
STORED_TABLES: tuple[str, ...] = tuple(n for n in TABLE_NAMES if n != "solicitud_paciente")

# Primary key of each table: its first column, except the catalogue, which is
# keyed by the pair (list name, key within the list).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    name: (("catalogo", "clave") if name == "catalogo" else (schema.fieldNames()[0],))
    for name, schema in SCHEMAS.items()
}
