"""Edge cases of the standard reports on small made-up tables."""

from __future__ import annotations

import pytest

from sanatorio.plans import reports
from tests.builders import D, M, db


def staff(i, sueldo, rfc=None, tipo=1, persona=None):
    return {"id_personal": i, "rfc": rfc or f"RFC00000000{i}", "cedula": f"C{i}", "sueldo": M(sueldo),
            "id_persona": persona or i, "id_tipopersonal": tipo}


def test_below_average_is_strict_and_over_all_staff(spark):
    t = db(spark, personal=[staff(1, 10), staff(2, 20), staff(3, 30)])
    assert [r.id_personal for r in reports.staff_below_average(spark, t).collect()] == [1]


def test_tax_id_ending_in_newline_or_letter_does_not_match(spark):
    t = db(spark, personal=[staff(1, 10, "RFC000000001\n"), staff(2, 10, "RFC00000000A"), staff(3, 50)])
    assert reports.staff_below_average(spark, t).count() == 0


def _sales(seller, n, cost, start=1):
    return [{"id_venta": start + k, "fecha": D("2010-01-01"), "hora": "10:00:00", "costo": M(cost),
             "id_personal": seller, "capturado": None} for k in range(n)]


def _people(*ids, genero=1):
    return [{"id_persona": i, "nombre": f"N{i}", "paterno": f"P{i}", "nacimiento": D("1980-01-01"),
             "id_genero": genero} for i in ids]


def test_seller_needs_more_than_threshold_sales_strictly_above_cost(spark):
    sales = _sales(1, 30, 2500) + _sales(1, 1, 2000, start=100)
    t = db(spark, personal=[staff(1, 900)], persona=_people(1), venta=sales)
    assert reports.top_paid_seller(spark, t).count() == 0
    t = db(spark, personal=[staff(1, 900)], persona=_people(1), venta=sales + _sales(1, 1, 2001, start=200))
    assert reports.top_paid_seller(spark, t).count() == 1


def test_non_seller_with_the_top_salary_is_returned(spark):
    t = db(spark, personal=[staff(1, 900), staff(2, 900), staff(3, 100)], persona=_people(1, 2, 3),
           venta=_sales(1, 31, 2500))
    assert sorted(r.id_personal for r in reports.top_paid_seller(spark, t).collect()) == [1, 2]


def test_repeated_sale_rows_count_once(spark):
    sales = _sales(1, 30, 2500)
    t = db(spark, personal=[staff(1, 900)], persona=_people(1), venta=sales + sales[:5])
    assert reports.top_paid_seller(spark, t).count() == 0


def test_consultation_medications_lines_and_no_aplica(spark):
    cons = [{"id_consulta": 1, "fecha": D("2003-05-05"), "hora": "09:00:00", "precio": M(10), "capturado": None}]
    t = db(spark, consulta=cons,
           receta=[{"id_receta": 1, "id_consulta": 1}, {"id_receta": 2, "id_consulta": 1}],
           receta_medicamento=[{"id_medicamento_receta": 1, "id_receta": 1, "id_medicamento": 1, "cantidad": 1},
                               {"id_medicamento_receta": 2, "id_receta": 1, "id_medicamento": 2, "cantidad": 1}])
    meds = sorted(r.medicamento for r in reports.consultation_medications(spark, t).collect())
    assert meds == ["Jarabe 5 mg", "Medicina 10 mg tabletas", "No aplica"]


def test_consultation_year_bounds(spark):
    days = ["1999-12-31", "2000-01-01", "2005-12-31", "2006-01-01"]
    cons = [{"id_consulta": i, "fecha": D(d), "hora": "09:00:00", "precio": M(10), "capturado": None}
            for i, d in enumerate(days)]
    got = sorted(r.id_consulta for r in reports.consultation_medications(spark, db(spark, consulta=cons)).collect())
    assert got == [1, 2]


def _patients_with_blood_counts(counts):
    pac, per, k = [], [], 0
    for blood, n in enumerate(counts, start=1):
        for _ in range(n):
            k += 1
            pac.append({"id_paciente": k, "id_persona": k, "id_tiposangre": blood})
            per.append({"id_persona": k, "nombre": "A", "paterno": "B", "nacimiento": D("1990-01-01"),
                        "id_genero": 1})
    return pac, per


@pytest.mark.parametrize("counts,rows", [([5, 4, 3, 3, 1], 4), ([5, 5, 5, 4], 3), ([5, 4], 0)])
def test_top_blood_types_ties_and_too_few_groups(spark, counts, rows):
    pac, per = _patients_with_blood_counts(counts)
    assert reports.top_blood_types(spark, db(spark, paciente=pac, persona=per)).count() == rows


def test_positional_crosstab_shifts_when_a_gender_is_missing(spark):
    pac = [{"id_paciente": i, "id_persona": i, "id_tiposangre": 1} for i in range(1, 6)]
    per = [{"id_persona": i, "nombre": "A", "paterno": "B", "nacimiento": D("1990-01-01"),
            "id_genero": 2 if i <= 4 else 3} for i in range(1, 6)]
    t = db(spark, paciente=pac, persona=per)
    pos = reports.blood_gender_crosstab(spark, t).collect()[0]
    key = reports.blood_gender_crosstab_keyed(spark, t).collect()[0]
    assert (pos.masculino, pos.femenino, pos.no_binario) == (4, 1, None)
    assert (key.masculino, key.femenino, key.no_binario) == (None, 4, 1)


def test_payroll_shares_round_half_up(spark):
    t = db(spark, personal=[staff(1, 100, tipo=1), staff(2, 200, tipo=2)])
    for job in (reports.payroll_share_window, reports.payroll_share_grouped):
        got = [(r.tpersonal, str(r.porcentaje)) for r in job(spark, t).collect()]
        assert got == [("Farmacia", "66.666667"), ("Medico", "33.333333")]


def test_grouped_total_includes_untyped_staff(spark):
    t = db(spark, personal=[staff(1, 100, tipo=1), staff(2, 100, tipo=None)])
    w = reports.payroll_share_window(spark, t).collect()[0]
    g = reports.payroll_share_grouped(spark, t).collect()[0]
    assert (str(w.porcentaje), str(g.porcentaje)) == ("100.000000", "50.000000")


def test_zero_payroll_fails(spark):
    t = db(spark, personal=[staff(1, 0, tipo=1)])
    with pytest.raises(Exception):
        reports.payroll_share_grouped(spark, t).collect()


def test_all_reports_writes_each_report_and_reruns_replace(spark, tmp_path, data_root):
    import os
    out = str(tmp_path / "reports")
    src = os.path.join(data_root, "sf0.001")
    first = {r.report: r.n_rows for r in reports.all_reports(spark, src, out).collect()}
    second = {r.report: r.n_rows for r in reports.all_reports(spark, src, out).collect()}
    assert first == second and len(first) == 7
    assert spark.read.parquet(os.path.join(out, "top_blood_types")).count() == first["top_blood_types"]
