"""Jobs without a SQL statement, and skew cases, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import duckdb

from sanatorio.plans import clinical, pharmacy, quality
from tests.builders import D, M, db


def _norm(s):
    return None if s is None else re.sub(r"\s+", " ", s.strip(" \t\n\r\f\v")).lower()


def test_person_clusters_equal_union_find(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    people = con.execute(f"SELECT id_persona, nombre, paterno, materno, nacimiento FROM '{db_dir}/persona.parquet'").fetchall()
    patients = con.execute(f"SELECT id_persona, curp FROM '{db_dir}/paciente.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)

    ids = {p[0] for p in people}
    first = {}
    keys = [(("n", _norm(n), _norm(pa), _norm(m) or "", d), i) for i, n, pa, m, d in people]
    keys += [(("c", c.strip(" ").upper()), i) for i, c in patients if c is not None and i in ids]
    for key, i in keys:
        if key in first:
            union(first[key], i)
        else:
            first[key] = i
    roots = {i: find(i) for i in ids}
    size = Counter(roots.values())
    want = {i: (r, size[r]) for i, r in roots.items() if size[r] >= 2}
    got = {r.id_persona: (r.cluster, r.tamano) for r in quality.person_dedup_clusters(spark, db_dir).collect()}
    assert got == want


def test_sale_cost_reconciliation_statuses(spark):
    def sale(i, cost):
        return {"id_venta": i, "fecha": D("2020-01-01"), "hora": "10:00:00", "costo": M(cost),
                "capturado": dt.datetime(2020, 1, 1)}

    def line(i, venta, med, qty):
        return {"id_medicamento_venta": i, "id_venta": venta, "id_medicamento": med, "cantidad": qty}

    # Made-up sales: 1 and 2 price medicine 1 at 10 per unit; 3 matches, 4 is off, 5 has no lines,
    # 6 a zero quantity, 7 an unknown medicine, 8 a non-positive cost.
    t = db(spark,
           venta=[sale(1, 20), sale(2, 30), sale(3, 50), sale(4, 90), sale(5, 10), sale(6, 10), sale(7, 10),
                  sale(8, 0)],
           venta_medicamento=[line(1, 1, 1, 2), line(2, 2, 1, 3), line(3, 3, 1, 5), line(4, 4, 1, 5),
                              line(5, 6, 1, 0), line(6, 7, 99999, 1), line(7, 8, 1, 1)])
    got = {r.id_venta: r.estado for r in pharmacy.sale_cost_reconciliation(spark, t).collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "descuadre", 5: "sin_lineas", 6: "cantidad_invalida",
                   7: "medicamento_desconocido", 8: "costo_no_positivo"}


def _hot_patient_admissions(n_hot=400):
    # Made-up admissions: patient 1 holds most of them, in runs of close readmissions.
    rows, day, k = [], D("2000-01-01"), 0
    for i in range(n_hot):
        k += 1
        start = day + dt.timedelta(days=(i * 7) % 3000)
        rows.append({"id_ingreso": k, "id_paciente": 1, "fechaingreso": start,
                     "fechaegreso": start + dt.timedelta(days=i % 5) if i % 11 else None,
                     "preciopd": M(1), "camas": [], "habitaciones": []})
    for p in range(2, 6):
        k += 1
        rows.append({"id_ingreso": k, "id_paciente": p, "fechaingreso": day, "fechaegreso": day,
                     "preciopd": M(1), "camas": [], "habitaciones": []})
    return rows


def _chains(rows):
    out = {}
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r["id_paciente"], []).append(r)
    for adm in by_patient.values():
        adm.sort(key=lambda r: (r["fechaingreso"], r["id_ingreso"]))
        head, pos, prev = None, 0, None
        for r in adm:
            gap = (r["fechaingreso"] - prev["fechaegreso"]).days if prev and prev["fechaegreso"] else None
            if gap is not None and 0 <= gap <= 30:
                pos += 1
            else:
                head, pos = r["id_ingreso"], 1
            out[r["id_ingreso"]] = (head, pos)
            prev = r
    return out


def test_chains_with_one_hot_patient(spark):
    rows = _hot_patient_admissions()
    t = db(spark, ingreso=rows)
    got = {r.id_ingreso: (r.cadena, r.posicion) for r in clinical.readmission_chains(spark, t).collect()}
    assert got == _chains(rows)


def test_readmissions_with_one_hot_patient(spark):
    rows = _hot_patient_admissions()
    t = db(spark, ingreso=rows)
    want = Counter()
    for d in rows:
        if d["fechaegreso"] is None:
            continue
        again = any(o["id_paciente"] == d["id_paciente"] and o["id_ingreso"] != d["id_ingreso"]
                    and 0 <= (o["fechaingreso"] - d["fechaegreso"]).days <= 30 for o in rows)
        want[(d["fechaegreso"].year, "altas")] += 1
        want[(d["fechaegreso"].year, "re")] += int(again)
    got = {r.anio: (r.altas, r.reingresos) for r in clinical.readmission_30d(spark, t).collect()}
    assert got == {y: (want[(y, "altas")], want[(y, "re")]) for y, _ in want}
