"""More edge cases on small made-up tables."""

from __future__ import annotations

import datetime as dt

from sanatorio.plans import clinical, patients, pharmacy
from tests.builders import D, M, db


def sale(i, fecha="2020-01-01", hora="10:00:00", cost=10, persona=None, capturado=None):
    return {"id_venta": i, "fecha": D(fecha), "hora": hora, "costo": M(cost), "id_persona": persona,
            "capturado": capturado or dt.datetime(2020, 1, 1, 12)}


def test_page_past_the_end_is_empty_and_positions_are_global(spark):
    t = db(spark, venta=[sale(i) for i in range(1, 8)])
    assert pharmacy.sales_page(spark, t, skip=10, n=5).count() == 0
    got = [r.posicion for r in pharmacy.sales_page(spark, t, skip=5, n=5).collect()]
    assert sorted(got) == [6, 7]


def test_breakdown_keeps_buyers_missing_from_persona(spark):
    t = db(spark, venta=[sale(1, persona=99, cost=25), sale(2, persona=None, cost=5)])
    rows = [(r.id_persona, r.anio, r.compras, r.total) for r in patients.patient_spend_breakdown(spark, t).collect()]
    assert rows == [(99, 2020, M(25), M(25))]


def test_same_day_discharge_is_not_an_anomaly(spark):
    adm = [{"id_ingreso": 1, "id_paciente": 1, "fechaingreso": D("2020-01-02"), "fechaegreso": D("2020-01-02"),
            "preciopd": M(1), "camas": [], "habitaciones": []},
           {"id_ingreso": 2, "id_paciente": 1, "fechaingreso": D("2020-01-05"), "fechaegreso": D("2020-01-03"),
            "preciopd": M(1), "camas": [], "habitaciones": []}]
    rows = [(r.id_ingreso, r.dias_negativos) for r in clinical.discharge_anomalies(spark, db(spark, ingreso=adm)).collect()]
    assert rows == [(2, 2)]


def test_open_stay_occupies_days_until_the_last_date(spark):
    adm = [{"id_ingreso": 1, "id_paciente": 1, "fechaingreso": D("2020-01-01"), "fechaegreso": None,
            "preciopd": M(1), "camas": [], "habitaciones": []},
           {"id_ingreso": 2, "id_paciente": 2, "fechaingreso": D("2020-01-03"), "fechaegreso": D("2020-01-04"),
            "preciopd": M(1), "camas": [], "habitaciones": []},
           {"id_ingreso": 3, "id_paciente": 1, "fechaingreso": D("2020-01-02"), "fechaegreso": D("2020-01-02"),
            "preciopd": M(1), "camas": [], "habitaciones": []}]
    got = {r.dia: (r.ingresos_activos, r.pacientes, r.admisiones, r.altas)
           for r in clinical.daily_census(spark, db(spark, ingreso=adm)).collect()}
    assert got == {D("2020-01-01"): (1, 1, 1, 0), D("2020-01-02"): (2, 1, 1, 1),
                   D("2020-01-03"): (2, 2, 1, 0), D("2020-01-04"): (2, 2, 0, 1)}


def test_bed_double_booking(spark):
    adm = [{"id_ingreso": i, "id_paciente": i, "fechaingreso": D(a), "fechaegreso": D(b), "preciopd": M(1),
            "camas": [1, 1], "habitaciones": []} for i, a, b in [(1, "2020-12-30", "2021-01-02"), (2, "2021-01-01", "2021-01-01")]]
    got = {(r.tipocama, r.anio): (r.dias_cama, r.dobles) for r in clinical.bed_occupancy(spark, db(spark, ingreso=adm)).collect()}
    assert got == {("Normal", 2020): (2, 0), ("Normal", 2021): (2, 1)}
