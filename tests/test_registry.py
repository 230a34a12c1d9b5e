"""The growing patient register against registering one request at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sanatorio.plans.registry import commit_requests, current_tables, finished_days, patient_register
from tests.builders import BASE_CATALOG, db
from tests.sequential_registration import register_sequential
from tests.test_registration import request


def _requests():
    """Made-up requests over three days, not in the order of their numbers, with people, places and ids that recur."""
    day = [dt.datetime(2025, 1, d, 12) for d in (1, 2, 3)]
    return [request(1, recibido=day[2], municipio="Nueva", estado="??"), request(2, recibido=day[0], municipio="Nueva"),
            request(3, recibido=day[1], nombre="N2", curp="c3"), request(4, recibido=day[1], curp="C3"),
            request(5, recibido=day[0], tiposangre="ZZ"), request(6, recibido=day[2], calle="Calle 2", cpostal=None),
            request(7, recibido=day[2], calle="Calle 3", numerocalle=None), request(8, recibido=day[0], calle="Calle 3")]


def test_days_in_turn_equal_all_at_once_and_one_by_one(spark, tmp_path):
    requests = _requests()
    t = db(spark, solicitud_paciente=requests)
    ordered = sorted(requests, key=lambda r: (r["recibido"], r["request_id"]))
    place = {i + 1: r for i, r in enumerate(ordered)}
    _, created = register_sequential([(c[0], c[1], c[2], c[4]) for c in BASE_CATALOG], [], [], [],
                                     [{**r, "request_id": i} for i, r in place.items()])
    want = sorted((key, parent, place[i]["recibido"].date()) for table, key, i, parent in created if table == "paciente")
    whole, daily = str(tmp_path / "whole"), str(tmp_path / "daily")
    outcomes = sorted(tuple(r) for r in commit_requests(spark, t, whole, t.solicitud_paciente).select("request_id", "estatus", "error").collect())
    assert [r[0] for r in outcomes] == list(range(1, 9)) and outcomes[5][2] == "missing"
    for d in (1, 2, 3):
        commit_requests(spark, t, daily, t.solicitud_paciente.filter(F.dayofmonth("recibido") <= d))
        assert finished_days(spark, daily).count() == d
    first = sorted(tuple(r) for r in patient_register(spark, t, whole).collect())
    assert sorted((r[0], r[2], r[6]) for r in first) == want
    assert first == sorted(tuple(r) for r in patient_register(spark, t, daily).collect())

    commit_requests(spark, t, whole, t.solicitud_paciente)
    assert first == sorted(tuple(r) for r in patient_register(spark, t, whole).collect())


def test_rows_of_a_stopped_run_are_not_read(spark, tmp_path):
    t = db(spark, solicitud_paciente=_requests())
    store = str(tmp_path / "store")
    commit_requests(spark, t, store, t.solicitud_paciente.filter("request_id = 2"))
    # A run that stopped before its manifest entry leaves rows like these.
    current_tables(spark, t, store).paciente.withColumn("lote", F.lit(None).cast("date")).write.parquet(f"{store}/lotes-stopped/paciente")
    assert patient_register(spark, t, store).count() == 1
