"""Approximate jobs stay within their stated error bounds; the sample follows its law."""

from __future__ import annotations

import math
import os

from sanatorio.plans import approx
from tests.helpers import duck


def test_distinct_counts_within_tolerance(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.1")
    got = {r.mes: (r.compradores, r.medicamentos) for r in approx.approx_distinct_buyers_monthly(spark, db_dir).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(db_dir).execute(approx.APPROX_DISTINCT_BUYERS_MONTHLY_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    for mes, (b, m) in exact.items():
        for est, true in zip(got[mes], (b, m)):
            assert (abs(est - true) <= 0.05 * true) if true >= 100 else abs(est - true) <= 5


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    strictly = sum(1 for x in values if x < v)
    return v in values and (strictly / n - tol) <= q <= (below / n + tol)


def test_stay_quantiles_rank_error(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.1")
    con = duck(db_dir)
    rows = con.execute("""SELECT k.etiqueta, fechaegreso - fechaingreso + 1 FROM ingreso i
        LEFT JOIN catalogo k ON k.catalogo = 'motivo' AND k.clave = i.id_motivo
        WHERE fechaegreso >= fechaingreso""").fetchall()
    groups = {}
    for m, d in rows:
        groups.setdefault(m, []).append(d)
    for r in approx.approx_stay_length_quantiles(spark, db_dir).collect():
        vals = groups[r.motivo]
        assert r.estancias == len(vals)
        for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q)


def test_salary_quartiles_rank_error(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.1")
    rows = duck(db_dir).execute("""SELECT t.etiqueta, p.sueldo FROM personal p
        LEFT JOIN catalogo t ON t.catalogo = 'tipopersonal' AND t.clave = p.id_tipopersonal""").fetchall()
    groups = {}
    for k, s in rows:
        groups.setdefault(k, []).append(s)
    for r in approx.approx_salary_percentiles(spark, db_dir).collect():
        vals = groups[r.tpersonal]
        assert r.personal == len(vals)
        for v, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            assert _rank_ok(vals, v, q)


def test_sample_is_reproducible_and_follows_its_law(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.1")
    a = sorted(r.id_venta for r in approx.sample_sales_audit(spark, db_dir).collect())
    b = sorted(r.id_venta for r in approx.sample_sales_audit(spark, db_dir).repartition(3).collect())
    assert a == b
    per_year = dict(duck(db_dir).execute(
        "SELECT year(fecha), count(DISTINCT id_venta) FROM venta GROUP BY 1").fetchall())
    got = {}
    for r in approx.sample_sales_audit(spark, db_dir).collect():
        got[r.anio] = got.get(r.anio, 0) + 1
    for year, n in per_year.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(got.get(year, 0) - mean) <= 4 * sd + 1e-9


def test_top_medications_threshold(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.1")
    con = duck(db_dir)
    n = con.execute("SELECT count(*) FROM venta_medicamento").fetchone()[0]
    exact = dict(con.execute("SELECT id_medicamento, count(*) FROM venta_medicamento GROUP BY 1").fetchall())
    got = {r.id_medicamento: r.lineas for r in approx.approx_top_medications(spark, db_dir).collect()}
    assert {m for m, f in exact.items() if f >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n and abs(c - exact[m]) <= 0.001 * n for m, c in got.items())
