"""Merged persons and spread infections against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb

from sanatorio.plans.persons import merge_duplicate_persons
from sanatorio.plans.quality import person_dedup_clusters
from sanatorio.plans.safety import GRAVE_INFECTION, infection_exposure
from tests.builders import BASE_CATALOG, D, M, db


def _rows(folder, table):
    cur = duckdb.connect().execute(f"SELECT * FROM '{folder}/{table}.parquet'")
    names = [c[0] for c in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def test_merged_persons(spark, data_root, tmp_path):
    for name in ("sf0.01", "odd"):
        folder, out = os.path.join(data_root, name), str(tmp_path / name)
        to = {r.id_persona: r.cluster for r in person_dedup_clusters(spark, folder).collect()}
        persons = sorted(_rows(folder, "persona"), key=lambda r: r["id_persona"])
        want = {}
        for r in persons:
            one = want.setdefault(to.get(r["id_persona"], r["id_persona"]), {**r, "registros": 0, "pacientes": set(), "empleos": set(), "ventas": set()})
            for c in ("materno", "correo", "telefono", "id_genero", "id_direccion"):
                one[c] = r[c] if one[c] is None else one[c]
            one["registros"] += 1
        for table, key, counted in (("paciente", "id_paciente", "pacientes"), ("personal", "id_personal", "empleos"), ("venta", "id_venta", "ventas")):
            for r in _rows(folder, table):
                person = to.get(r["id_persona"], r["id_persona"])
                if person in want:
                    want[person][counted].add(r[key])
        got = {r.id_persona: r.asDict() for r in merge_duplicate_persons(spark, folder, out).collect()}
        assert got == {k: {c: len(v) if isinstance(v, set) else v for c, v in r.items()} for k, r in want.items()}
        assert sum(r["registros"] for r in got.values()) == len(persons)
        for table in ("paciente", "personal", "venta"):
            moved = sorted(repr(sorted(r.asDict().items())) for r in spark.read.parquet(f"{out}/{table}.parquet").collect())
            assert moved == sorted(repr(sorted({**r, "id_persona": to.get(r["id_persona"], r["id_persona"])}.items())) for r in _rows(folder, table))


def _exposed(stays, links, sources):
    """Spread day by day until nothing changes."""
    places = {i: {("room", x) for x in rooms if x is not None} | {("staff", p) for p, j in links if j == i and p is not None}
              for i, (_, _, rooms) in stays.items()}
    when = {i: stays[i][0] for i in sources}
    changed = True
    while changed:
        changed = False
        for i, day in list(when.items()):
            for j, (start, end, _) in stays.items():
                meet = max(day, start)
                if i != j and places[i] & places[j] and meet <= min(end, stays[i][1]) and meet < when.get(j, dt.date.max):
                    when[j], changed = meet, True
    return {i: (day, i in sources) for i, day in when.items()}


def test_exposure_equals_spreading_day_by_day(spark):
    rng = random.Random(31)
    catalogue = [dict(zip(("catalogo", "clave", "etiqueta", "numero", "padre"), r)) for r in BASE_CATALOG]
    for n, spread in ((60, 60), (200, 300)):
        rows, links = [], []
        for i in range(n):
            start = D("2020-01-10") + dt.timedelta(rng.randrange(spread))
            end = rng.choice([None, *[start + dt.timedelta(rng.choice([-1, 0, 3, 8, 15, 45]))] * 9])
            rows.append({"id_ingreso": i, "fechaingreso": start, "fechaegreso": end, "preciopd": M(1), "camas": [],
                         "id_motivo": 9 if rng.random() < .08 else rng.choice([1, None]),
                         "habitaciones": rng.choice([[], [1], [2, 2, None], [rng.randrange(3, 9)], [rng.randrange(3, 9), rng.randrange(20)]])})
            links += [(rng.choice([None, *range(12)]), i)] * rng.randrange(3)
        links.append((1, 999))
        t = db(spark, catalogo=[*catalogue, {"catalogo": "motivo", "clave": 9, "etiqueta": GRAVE_INFECTION}], ingreso=rows,
               personal_ingreso=[{"id_personal_ingreso": k, "id_personal": p, "id_ingreso": i} for k, (p, i) in enumerate(links)])
        stays = {r["id_ingreso"]: (r["fechaingreso"], r["fechaegreso"], r["habitaciones"]) for r in rows
                 if r["fechaegreso"] and r["fechaegreso"] >= r["fechaingreso"]}
        want = _exposed(stays, links, {r["id_ingreso"] for r in rows if r["id_ingreso"] in stays and r["id_motivo"] == 9})
        assert {r.id_ingreso: (r.expuesto, r.fuente) for r in infection_exposure(spark, t).collect()} == want
        assert len(want) > 5
