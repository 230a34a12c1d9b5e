"""Physical plans stay on the JVM, prune columns, push filters and avoid single-partition windows."""

from __future__ import annotations

import os

from sanatorio.plans import clinical, integrity, patients, pharmacy, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_headline_plans(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.001")
    for job in (reports.top_blood_types, reports.consultation_medications, patients.patient_total_spend_all,
                pharmacy.medication_basket_pairs, clinical.daily_census, integrity.check_domain):
        text = plan(job(spark, db_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_date_filter_and_columns_reach_the_scan(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.001")
    text = plan(reports.consultation_medications(spark, db_dir))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2000-01-01)" in text
    assert "ReadSchema: struct<id_consulta:bigint,fecha:date>" in text


def test_payroll_window_runs_on_grouped_rows_only(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.001")
    text = plan(reports.payroll_share_window(spark, db_dir))
    window_at = text.find("Window [")
    assert window_at >= 0
    assert "HashAggregate" in text[window_at:]


def test_sequences_never_window_per_patient_or_person(spark, data_root):
    import re
    db_dir = os.path.join(data_root, "sf0.001")
    for job in (clinical.readmission_chains, clinical.patient_timeline, clinical.bed_turnover):
        text = plan(job(spark, db_dir))
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
            assert "id_paciente" not in spec and "id_persona" not in spec and "_cama" not in spec


def test_census_does_not_expand_stays(spark, data_root):
    db_dir = os.path.join(data_root, "sf0.001")
    text = plan(clinical.daily_census(spark, db_dir))
    assert text.count("sequence(") <= 1
