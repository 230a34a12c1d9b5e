"""Constrained loading against judging one row at a time."""

from __future__ import annotations

import os
import re

import duckdb

from sanatorio.plans.constrained_load import LOAD_ORDER, load_constrained_tables
from tests.builders import D, M, db

REQUIRED = {
    "catalogo": ["etiqueta"], "direccion": ["calle", "cpostal", "id_municipio"], "persona": ["nombre", "paterno", "nacimiento"],
    "paciente": ["id_persona"], "personal": ["rfc", "cedula", "sueldo", "id_persona", "id_tipopersonal"],
    "venta": ["fecha", "hora", "costo"], "venta_medicamento": ["id_venta", "id_medicamento"],
    "consulta": ["fecha", "hora", "precio", "id_especialidad"], "receta": [],
    "receta_medicamento": ["id_receta", "id_medicamento", "cantidad"], "ingreso": ["fechaingreso", "preciopd"]}
WIDTHS = {"persona": {"nombre": 30, "paterno": 30, "materno": 30, "correo": 40, "telefono": 10}, "direccion": {"calle": 30, "cpostal": 5},
          "personal": {"rfc": 13, "cedula": 20}, "paciente": {"curp": 18}}
LABELS = {"estado": 20, "municipio": 50, "genero": 20, "tiposangre": 3, "tipopersonal": 15, "especialidad": 30, "motivo": 50,
          "medicamento": 50, "cama": 10}
AT_LEAST = {"personal": ("sueldo", lambda v: v >= 0), "receta_medicamento": ("cantidad", lambda v: v > 0),
            "ingreso": ("preciopd", lambda v: v > 0), "consulta": ("precio", lambda v: v > 0)}
PARENTS = {
    "direccion": {"id_municipio": "municipio"}, "persona": {"id_genero": "genero", "id_direccion": "direccion"},
    "paciente": {"id_persona": "persona", "id_tiposangre": "tiposangre"},
    "personal": {"id_persona": "persona", "id_tipopersonal": "tipopersonal"},
    "venta": {"id_persona": "persona", "id_personal": "personal", "id_receta": "receta"},
    "venta_medicamento": {"id_venta": "venta", "id_medicamento": "medicamento"},
    "consulta": {"id_especialidad": "especialidad", "id_paciente": "paciente", "id_personal": "personal", "id_consultorio": "consultorio"},
    "receta": {"id_consulta": "consulta"}, "receta_medicamento": {"id_receta": "receta", "id_medicamento": "medicamento"},
    "ingreso": {"id_paciente": "paciente", "id_motivo": "motivo", "camas": "cama", "habitaciones": "habitacion"}}
OF_LIST = {"municipio": "estado", "habitacion": "piso", "consultorio": "piso"}
TIME = re.compile(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?")


def _judge(table, r, keys):
    if any(r[c] is None for c in REQUIRED[table]):
        return "not_null"
    widths = {"etiqueta": LABELS.get(r["catalogo"], 10**9)} if table == "catalogo" else WIDTHS.get(table, {})
    if any(r[c] is not None and len(r[c].rstrip(" ")) > w for c, w in widths.items()):
        return "domain"
    if table in ("venta", "consulta") and not TIME.fullmatch(r["hora"]):
        return "domain"
    column, holds = AT_LEAST.get(table, (None, None))
    if column and r[column] is not None and not holds(r[column]):
        return "check"
    parents = {"padre": OF_LIST[r["catalogo"]]} if table == "catalogo" and r["catalogo"] in OF_LIST else PARENTS.get(table, {})
    for c, parent in parents.items():
        for v in r[c] if isinstance(r[c], (list, tuple)) else [r[c]]:
            if v is not None and v not in keys.get(parent, ()):
                return "fk"
    return None


def _model(tables):
    keys, faults, loaded = {}, [], {}
    for table in LOAD_ORDER:
        rows = list({repr(r): r for r in tables[table]}.values())
        if table == "catalogo":
            rows.sort(key=lambda r: r["catalogo"] in OF_LIST)
        first = next(iter(rows), {})
        key = next(iter(first), None)
        if table == "personal":
            rows.sort(key=lambda r: r[key])
        pairs, loaded[table] = set(), 0
        for r in rows:
            fault = _judge(table, r, keys)
            if table == "personal" and not fault:
                pair = (r["rfc"][:13], r["cedula"][:20])
                fault = "unique" if pair in pairs else None
                pairs.add(pair)
            if fault:
                faults.append((table, f"{r['catalogo']}:{r['clave']}" if table == "catalogo" else str(r[key]), fault))
            else:
                loaded[table] += 1
                keys.setdefault(r["catalogo"] if table == "catalogo" else table, set()).add(r["clave"] if table == "catalogo" else r[key])
    return sorted(faults), loaded


def _compare(spark, source, tables, out):
    want, counts = _model(tables)
    for _ in range(2):
        got = sorted(tuple(r) for r in load_constrained_tables(spark, source, out).collect())
        assert got == want
        assert {t: spark.read.parquet(os.path.join(out, f"{t}.parquet")).count() for t in LOAD_ORDER} == counts
    return want


def test_equals_row_by_row_on_samples(spark, data_root, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        tables = {t: [dict(zip(names, r)) for r in cur.fetchall()] for t in LOAD_ORDER
                  for cur in [duckdb.connect().execute(f"SELECT * FROM '{folder}/{t}.parquet'")]
                  for names in [[d[0] for d in cur.description]]}
        want = _compare(spark, folder, tables, str(tmp_path / name))
        assert {"not_null", "domain", "check", "fk"} <= {m for _, _, m in want}


def test_rejections_reach_everything_that_depends_on_a_row(spark, tmp_path):
    person = {"nombre": "A", "paterno": "B", "nacimiento": D("1990-01-01")}
    staff = {"rfc": "R ", "cedula": "C", "sueldo": M(1), "id_persona": 1, "id_tipopersonal": 1}
    sale = {"fecha": D("2020-01-01"), "hora": "10:00:00", "costo": M(1)}
    t = db(spark, persona=[{"id_persona": 1, **person}, {"id_persona": 2, **person, "id_genero": 9}],
           paciente=[{"id_paciente": 1, "id_persona": 2}, {"id_paciente": 2, "id_persona": 1, "curp": "x" * 18 + "  "}],
           personal=[{"id_personal": i, **staff} for i in (3, 1)] + [{"id_personal": 4, **staff, "rfc": "R"}],
           venta=[{"id_venta": 1, **sale, "id_personal": 3}, {"id_venta": 2, **sale, "id_personal": 1}] * 2,
           venta_medicamento=[{"id_medicamento_venta": i, "id_venta": i, "id_medicamento": 1} for i in (1, 2)],
           ingreso=[{"id_ingreso": i, "fechaingreso": D("2020-01-01"), "preciopd": M(5), "camas": beds, "habitaciones": []}
                    for i, beds in enumerate([[1, 2], [2, 7], [], [None]])])
    got = sorted(tuple(r) for r in load_constrained_tables(spark, t, str(tmp_path)).collect())
    assert got == [("ingreso", "1", "fk"), ("paciente", "1", "fk"), ("persona", "2", "fk"), ("personal", "3", "unique"),
                   ("venta", "1", "fk"), ("venta_medicamento", "1", "fk")]
    assert [r.curp for r in spark.read.parquet(str(tmp_path / "paciente.parquet")).collect()] == ["x" * 18]
