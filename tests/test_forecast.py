"""Forecasts: earlier months alone decide them, and they beat the mean of a year."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from sanatorio.plans.forecast import medicine_demand_forecast
from sanatorio.sources.tables import Tables
from tests.helpers import duck

UNITS = """
SELECT id_medicamento, year(fecha) * 12 + month(fecha) - 1, CAST(sum(coalesce(cantidad, 0)) AS BIGINT)
FROM (SELECT DISTINCT * FROM venta_medicamento) JOIN (SELECT DISTINCT id_venta, fecha FROM venta) USING (id_venta) GROUP BY ALL
"""


def test_forecasts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    units = defaultdict(dict)
    for medicine, month, n in duck(folder).execute(UNITS).fetchall():
        units[medicine][month] = n
    latest = max(m for own in units.values() for m in own)
    rows = medicine_demand_forecast(spark, folder).collect()
    got = {(r.id_medicamento, r.mes.year * 12 + r.mes.month - 1): (r.unidades, r.pronostico) for r in rows}
    assert len(rows) == len(got) == 13 * len(units)
    ours = mean = 0
    for (medicine, month), (sold, forecast) in got.items():
        own = units[medicine]
        assert latest - 11 <= month <= latest + 1 and sold == (own.get(month, 0) if month <= latest else None)
        if sold is not None:
            ours += (forecast - sold) ** 2
            mean += (sum(own.get(m, 0) for m in range(month - 12, month)) / 12 - sold) ** 2
    assert ours < mean

    # Without the latest month's sales but one, forecasts up to that month stay as they are.
    t = Tables(spark, folder)
    first = t.venta.agg(F.trunc(F.max("fecha"), "month")).first()[0]
    one = t.venta.filter(F.col("fecha") >= first).join(t.venta_medicamento, "id_venta").agg(F.min("id_venta")).first()[0]
    fewer = t.with_tables(venta=t.venta.filter((F.col("fecha") < first) | (F.col("id_venta") == one)))
    for r in medicine_demand_forecast(spark, fewer).filter(F.col("mes") <= first).collect():
        assert abs(r.pronostico - got[r.id_medicamento, r.mes.year * 12 + r.mes.month - 1][1]) < 1e-9
