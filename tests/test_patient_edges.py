"""Edge cases of spend and latest-admission lookups on small made-up tables."""

from __future__ import annotations

from sanatorio.plans import patients, sql_functions
from tests.builders import D, M, db


def person(i, nombre="Ana", paterno="Rios", materno="Luna"):
    return {"id_persona": i, "nombre": nombre, "paterno": paterno, "materno": materno,
            "nacimiento": D("1980-01-01"), "id_genero": 2}


def base(egreso="2020-01-03", extra_people=()):
    return dict(
        persona=[person(1), *extra_people],
        paciente=[{"id_paciente": 10, "id_persona": 1, "id_tiposangre": 1}],
        venta=[{"id_venta": 1, "fecha": D("2020-01-05"), "hora": "10:00:00", "costo": M(100), "id_persona": 1}],
        consulta=[{"id_consulta": 1, "fecha": D("2020-01-01"), "hora": "09:00:00", "precio": M(50),
                   "id_paciente": 10}],
        ingreso=[{"id_ingreso": 7, "id_paciente": 10, "fechaingreso": D("2020-01-01"),
                  "fechaegreso": D(egreso) if egreso else None, "preciopd": M(10), "camas": [1], "habitaciones": [1]}])


def test_total_spend_bills_both_end_days(spark):
    t = db(spark, **base())
    row = patients.patient_total_spend_all(spark, t).collect()[0]
    assert row.total == M(180) and row.estancias == M(30)
    named = patients.patient_total_spend(spark, t).collect()[0]
    assert named.total == M(180) and named.id_persona == 1


def test_open_stay_makes_total_null_but_breakdown_counts_zero(spark):
    t = db(spark, **base(egreso=None))
    assert patients.patient_total_spend_all(spark, t).collect()[0].total is None
    years = {r.anio: r.total for r in patients.patient_spend_breakdown(spark, t).collect()}
    assert years == {2020: M(150)}


def test_two_people_with_the_name_are_ambiguous(spark):
    t = db(spark, **base(extra_people=[person(2)]))
    row = patients.patient_total_spend(spark, t).collect()[0]
    assert row.error == "ambiguous_person" and row.total is None
    fn = {(r.nombre, r.total) for r in sql_functions.spend_sql_function(spark, t).collect()}
    assert fn == {("Ana", None)}


def test_null_materno_never_matches(spark):
    t = db(spark, **base(extra_people=[person(3, nombre="Eva", materno=None)]))
    rows = {r.nombre: r for r in patients.patient_total_spend(spark, t).collect()}
    assert rows["Eva"].id_persona is None and rows["Eva"].error is None


def test_latest_stay_without_bed_gives_no_rows(spark):
    tables = base()
    tables["ingreso"] = tables["ingreso"] + [
        {"id_ingreso": 8, "id_paciente": 10, "fechaingreso": D("2021-01-01"), "fechaegreso": None,
         "preciopd": M(10), "camas": [], "habitaciones": [1]}]
    t = db(spark, **tables)
    assert patients.patient_latest_admission_all(spark, t).count() == 0


def test_two_beds_two_rooms_give_four_rows(spark):
    tables = base()
    tables["ingreso"][0]["camas"] = [1, 2]
    tables["ingreso"][0]["habitaciones"] = [1, 2]
    t = db(spark, **tables)
    rows = patients.patient_latest_admission_all(spark, t).collect()
    assert sorted((r.numcama, r.habitacion) for r in rows) == [(11, 101), (11, 102), (12, 101), (12, 102)]
    by_pattern = patients.patient_latest_admission(spark, t).collect()
    assert {(r.p_nombre, r.error) for r in by_pattern} == {("Ana", None), ("%", None)}
    fn = sql_functions.latest_admission_sql_function(spark, t).collect()
    assert len(fn) == 4


def test_pattern_matching_two_people_is_ambiguous(spark):
    t = db(spark, **base(extra_people=[person(2, nombre="Beto")]))
    rows = [r for r in patients.patient_latest_admission(spark, t).collect() if r.p_nombre == "%"]
    assert len(rows) == 1 and rows[0].error == "ambiguous" and rows[0].id_ingreso is None


def test_lookup_unique_flags_none_unique_and_ambiguous(spark):
    t = db(spark, persona=[person(1), person(2), person(3, nombre="Eva")])
    got = {(r.nombre, r.estado) for r in patients.person_lookup_unique(spark, t).collect()}
    assert ("Ana", "ambiguous") in got and ("Eva", "unique") in got and ("EVA", "none") in got


def test_latest_admission_keeps_ties(spark):
    adm = [{"id_ingreso": i, "id_paciente": 1, "fechaingreso": D(d), "preciopd": M(1), "camas": [], "habitaciones": []}
           for i, d in [(1, "2020-01-01"), (2, "2021-01-01"), (3, "2021-01-01")]]
    got = sorted(r.id_ingreso for r in patients.latest_admission_per_patient(spark, db(spark, ingreso=adm)).collect())
    assert got == [2, 3]
