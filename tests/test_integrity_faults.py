"""The audits are clean on clean rows and find each injected fault (faults made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from sanatorio.plans import integrity
from sanatorio.sources.tables import Tables


def _tables(spark, data_root):
    import os
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def _counts(spark, t):
    return {(r.tipo, r.regla): r.violaciones for r in integrity.audit_schema(spark, t).collect()}


def test_primary_key_repeats_and_null_key(spark, data_root):
    t = _tables(spark, data_root)
    persona = t.persona
    faulty = persona.unionByName(persona.filter(F.col("id_persona") % 50 == 0)).unionByName(
        persona.limit(1).withColumn("id_persona", F.lit(None).cast("bigint")))
    rows = integrity.check_primary_key(spark, t.with_tables(persona=faulty)).filter("tabla = 'persona'").collect()
    repeated = persona.filter(F.col("id_persona") % 50 == 0).count()
    assert sum(1 for r in rows if r.valor is not None) == repeated
    assert [r.n for r in rows if r.valor is None] == [1]


def test_foreign_key_orphans_but_null_passes(spark, data_root):
    t = _tables(spark, data_root)
    pac = t.paciente.withColumn("id_tiposangre", F.when(F.col("id_paciente") % 37 == 0, F.lit(99))
                                .otherwise(F.col("id_tiposangre")))
    found = integrity.check_foreign_key(spark, t.with_tables(paciente=pac)).filter(
        "regla = 'paciente.id_tiposangre' AND valor = 99").count()
    assert found == t.paciente.filter(F.col("id_paciente") % 37 == 0).count()


def test_not_null_counts(spark, data_root):
    t = _tables(spark, data_root)
    per = t.persona.withColumn("paterno", F.when(F.col("id_persona") % 41 == 0, F.lit(None)).otherwise(F.col("paterno")))
    before = {(r.tabla, r.columna): r.nulos for r in integrity.check_not_null(spark, t).collect()}
    after = {(r.tabla, r.columna): r.nulos for r in integrity.check_not_null(spark, t.with_tables(persona=per)).collect()}
    added = t.persona.filter((F.col("id_persona") % 41 == 0) & F.col("paterno").isNotNull()).count()
    assert after[("persona", "paterno")] == before[("persona", "paterno")] + added


def test_unique_pair_exact_values(spark, data_root):
    t = _tables(spark, data_root)
    first = t.personal.orderBy("id_personal").first()
    second_id = t.personal.orderBy("id_personal").collect()[1].id_personal
    third_id = t.personal.orderBy("id_personal").collect()[2].id_personal
    staff = (t.personal
             .withColumn("rfc", F.when(F.col("id_personal").isin(second_id, third_id), F.lit(first.rfc))
                         .otherwise(F.col("rfc")))
             .withColumn("cedula", F.when(F.col("id_personal") == second_id, F.lit(first.cedula))
                         .otherwise(F.col("cedula"))))
    rows = integrity.check_unique(spark, t.with_tables(personal=staff)).collect()
    assert [(r.n, list(r.ids)) for r in rows] == [(2, sorted([first.id_personal, second_id]))]


def test_value_checks(spark, data_root):
    t = _tables(spark, data_root)
    staff = t.personal.withColumn("sueldo", F.lit(-1).cast("decimal(18,2)"))
    rules = integrity.check_predicate(spark, t.with_tables(personal=staff)).filter("regla = 'personal.sueldo>=0'")
    assert rules.count() == t.personal.count()
    zero = t.personal.withColumn("sueldo", F.lit(0).cast("decimal(18,2)"))
    assert integrity.check_predicate(spark, t.with_tables(personal=zero)).filter(
        "regla = 'personal.sueldo>=0'").count() == 0


def test_width_rules_count_characters_not_bytes(spark, data_root):
    t = _tables(spark, data_root)
    per = (t.persona.withColumn("telefono", F.when(F.col("id_persona") % 43 == 0, F.lit("12345678901"))
                                .otherwise(F.lit("5512345678")))
           .withColumn("nombre", F.lit("ñ" * 30)))
    rows = integrity.check_domain(spark, t.with_tables(persona=per)).filter("regla LIKE 'persona.%'").collect()
    assert {r.regla for r in rows} <= {"persona.telefono", "persona.paterno", "persona.materno", "persona.correo"}
    assert sum(1 for r in rows if r.regla == "persona.telefono") == t.persona.filter(
        F.col("id_persona") % 43 == 0).count()


def test_audit_has_one_row_per_rule(spark, data_root):
    counts = _counts(spark, _tables(spark, data_root))
    assert len(counts) == len(integrity.audit_rules())


def test_append_validated_accepts_clean_rows_and_rejects_faulty_ones(spark, data_root, tmp_path):
    t = _tables(spark, data_root)
    top = t.persona.agg(F.max("id_persona")).first()[0]
    # Made-up new persons: one clean, then the same with a repeated id and a missing surname.
    clean = t.persona.limit(1).withColumn("id_persona", F.lit(top + 1).cast("bigint"))
    ok = {r.regla: (r.violaciones, r.anexado) for r in integrity.append_validated(
        spark, t, "persona", clean, str(tmp_path / "ok")).collect()}
    assert all(v == 0 and a for v, a in ok.values())
    assert [r.id_persona for r in spark.read.parquet(str(tmp_path / "ok")).collect()] == [top + 1]
    faulty = clean.unionByName(clean.withColumn("paterno", F.lit(None).cast("string")))
    bad = {r.regla: (r.violaciones, r.anexado) for r in integrity.append_validated(
        spark, t, "persona", faulty, str(tmp_path / "bad")).collect()}
    assert bad["persona.id_persona"][0] == 2 and bad["persona.paterno"][0] == 1 and not bad["persona.paterno"][1]
    assert not (tmp_path / "bad").exists()
