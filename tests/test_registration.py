"""Bulk registration equals one-request-at-a-time registration (the sequential model)."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sanatorio.plans import registration
from tests.builders import BASE_CATALOG, D, db
from tests.sequential_registration import load_and_register, register_sequential


def _spark_outcomes(spark, t, requests=None):
    result, rows = registration.register_batch(spark, t, requests=requests)
    out = {r.request_id: (r.estatus, r.error, r.id_persona, r.id_paciente) for r in result.collect()}
    created = []
    for tabla, key, parent in [("municipio", "clave", "padre"), ("direccion", "id_direccion", "id_municipio"),
                               ("persona", "id_persona", "id_direccion"), ("paciente", "id_paciente", "id_persona")]:
        created += [(tabla, r[key], r.request_id, r[parent]) for r in rows[tabla].collect()]
    return out, sorted(created)


def test_equals_sequential_model_on_sample(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.01")
    want_out, want_rows = load_and_register(db_dir)
    got_out, got_rows = _spark_outcomes(spark, db_dir)
    assert got_out == want_out
    assert got_rows == sorted(want_rows)


def test_equals_sequential_model_on_odd_rows(spark, data_root):
    db_dir = os.path.join(data_root, "odd")
    want_out, want_rows = load_and_register(db_dir)
    got_out, got_rows = _spark_outcomes(spark, db_dir)
    assert got_out == want_out and got_rows == sorted(want_rows)


def request(i, **kw):
    row = {"request_id": i, "recibido": dt.datetime(2025, 1, 1), "nombre": f"N{i}", "paterno": "P", "materno": "M",
           "correo": None, "nacimiento": D("1990-01-01"), "telefono": "5512345678", "genero": "Femenino",
           "calle": "Calle 1", "cpostal": "01000", "numerocalle": 1, "municipio": "Villa Uno",
           "estado": "Estado Uno", "curp": f"CURP{i:014d}", "tiposangre": "O+"}
    row.update(kw)
    return row


def _compare(spark, requests, persona=(), paciente=(), direccion=()):
    t = db(spark, solicitud_paciente=list(requests), persona=list(persona), paciente=list(paciente),
           direccion=list(direccion))
    got_out, got_rows = _spark_outcomes(spark, t)
    want_out, want_rows = register_sequential(
        [(c[0], c[1], c[2], c[4]) for c in BASE_CATALOG], list(direccion), list(persona), list(paciente),
        list(requests))
    assert got_out == want_out
    assert got_rows == sorted(want_rows)
    return got_out


def test_same_curp_twice_first_rejected_then_accepted(spark):
    out = _compare(spark, [request(1, curp="X" * 18, tiposangre="ZZ"), request(2, curp="X" * 18)])
    assert out[1][0] == "Tipo de sangre no valido" and out[2][0] == "Insercion exitosa"


def test_new_municipality_twice_second_with_bad_state(spark):
    out = _compare(spark, [request(1, municipio="Nueva"), request(2, municipio="Nueva", estado="??")])
    assert out[1][0] == out[2][0] == "Insercion exitosa"


def test_identical_requests_with_null_curp_and_materno(spark):
    reqs = [request(1, curp=None, materno=None), request(2, curp=None, materno=None, nombre="N1")]
    out = _compare(spark, reqs)
    assert [out[1][0], out[2][0]] == ["Insercion exitosa"] * 2 and out[1][2] != out[2][2]


def test_duplicate_address_then_ambiguous(spark):
    stored = [{"id_direccion": 5, "calle": "Calle 1", "cpostal": "01000", "numerocalle": 1, "id_municipio": 1}]
    reqs = [request(1, municipio="Nueva"), request(2)]
    out = _compare(spark, reqs, direccion=stored)
    assert out[1][0] == "Insercion exitosa" and out[2][1] == "ambiguous"


def test_too_long_phone_creates_nothing(spark):
    out = _compare(spark, [request(1, municipio="Nueva", telefono="55123456789"), request(2, municipio="Nueva")])
    assert out[1][1] == "too_long" and out[2][0] == "Insercion exitosa"


def test_dense_ids_continue_from_stored_maximum(spark):
    stored = [{"id_persona": 7, "nombre": "X", "paterno": "Y", "materno": "Z", "nacimiento": D("1970-01-01")}]
    out = _compare(spark, [request(1), request(2)], persona=stored)
    assert sorted(v[2] for v in out.values()) == [8, 9]


names = st.sampled_from(["A", "B"])
curps = st.one_of(st.none(), st.sampled_from(["C1", "c1", "C2"]))
labels = st.sampled_from(["O+", "ZZ"])
genders = st.sampled_from(["Femenino", "ZZ"])
towns = st.sampled_from(["Villa Uno", "Nueva", "Otra"])
states = st.sampled_from(["Estado Uno", "??"])
streets = st.sampled_from(["Calle 1", "Calle 2"])
numbers = st.one_of(st.none(), st.sampled_from([1, 2]))
phones = st.sampled_from(["5512345678", "55123456789"])


@st.composite
def batches(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    return [request(i + 1, nombre=draw(names), materno=draw(st.one_of(st.none(), names)), curp=draw(curps),
                    tiposangre=draw(labels), genero=draw(genders), municipio=draw(towns), estado=draw(states),
                    calle=draw(streets), numerocalle=draw(numbers), telefono=draw(phones)) for i in range(n)]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches())
def test_random_colliding_batches_equal_sequential_calls(spark, reqs):
    stored_people = [{"id_persona": 1, "nombre": "A", "paterno": "P", "materno": "A", "nacimiento": D("1990-01-01")}]
    stored_patients = [{"id_paciente": 3, "curp": "c2", "id_persona": 1}]
    _compare(spark, reqs, persona=stored_people, paciente=stored_patients)


def test_split_batches_equal_one_batch(spark):
    from sanatorio.streaming.registration import current_tables
    reqs = [request(1, municipio="Nueva"), request(2, municipio="Nueva", nombre="N1"), request(3, curp="CURP00000000000001")]
    t = db(spark, solicitud_paciente=reqs)
    whole, _ = registration.register_batch(spark, t)
    first, rows1 = registration.register_batch(spark, t, requests=t.solicitud_paciente.filter("request_id <= 1"))
    t2 = t.with_tables(
        catalogo=t.catalogo.unionByName(rows1["municipio"].drop("request_id")),
        direccion=t.direccion.unionByName(rows1["direccion"].drop("request_id")),
        persona=t.persona.unionByName(rows1["persona"].drop("request_id")),
        paciente=t.paciente.unionByName(rows1["paciente"].drop("request_id")))
    second, _ = registration.register_batch(spark, t2, requests=t.solicitud_paciente.filter("request_id > 1"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, first.unionByName(second).collect()))
    assert callable(current_tables)


def test_per_table_new_rows_equal_model(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.01")
    _, want_rows = load_and_register(db_dir)
    jobs = [("municipio", registration.register_municipalities, "clave", "padre"),
            ("direccion", registration.register_addresses, "id_direccion", "id_municipio"),
            ("persona", registration.register_persons, "id_persona", "id_direccion"),
            ("paciente", registration.register_patient_rows, "id_paciente", "id_persona")]
    for tabla, job, key, parent in jobs:
        got = sorted((tabla, r[key], r.request_id, r[parent]) for r in job(spark, db_dir).collect())
        assert got == sorted(w for w in want_rows if w[0] == tabla)


def test_validation_finds_clashing_ids_and_orphans(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.001")
    from sanatorio.sources.tables import Tables
    from pyspark.sql import functions as F
    t = Tables(spark, db_dir)
    _, rows = registration.register_batch(spark, t)
    assert registration.validate_new_rows(t, rows).count() == 0
    # Made-up faults: a new patient reusing a stored id and pointing at a person that exists nowhere.
    stored_id = t.paciente.agg(F.min("id_paciente")).first()[0]
    bad = dict(rows)
    bad["paciente"] = rows["paciente"].limit(1).withColumn("id_paciente", F.lit(stored_id)).withColumn(
        "id_persona", F.lit(-5).cast("bigint"))
    found = {r.regla for r in registration.validate_new_rows(t, bad).collect()}
    assert found == {"paciente.id_paciente", "paciente.id_persona"}


def test_curp_typed_with_a_trailing_space_is_stored_without(spark):
    out = _compare(spark, [request(1, curp="ABCD900101HDFXYZ01 "), request(2, curp="ABCD900101HDFXYZ01")])
    assert out[2][0] == "El paciente ya existe"
