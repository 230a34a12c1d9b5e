"""Name patterns against testing every pattern on every person."""

from __future__ import annotations

import random
import re

from sanatorio.plans.patients import match_patterns
from sanatorio.plans.sql_functions import register_latest_admission_function
from tests.builders import D, M, db


def _like(text, pattern):
    parts = re.findall(r"\\.|.", pattern, re.S)
    wild = {"%": ".*", "_": "."}
    return text is not None and re.fullmatch("".join(wild.get(x) or re.escape(x[-1]) for x in parts), text, re.S) is not None


def test_equals_every_pattern_on_every_person(spark):
    rng = random.Random(5)
    names = ["Ana", "Anabel", "Luz", "Ñu", "A_b", "50%", "", None, "Maria Luz", "aná"]
    people = [{"id_persona": i, **{c: rng.choice(names) for c in ("nombre", "paterno", "materno")}, "nacimiento": D("1990-01-01")}
              for i in range(150)]
    patterns = ["%", "%%", "_", "Ana", "Ana%", "%uz", "%a%l%", "A\\_b", "%\\%", "___", "_n_", "", "%ria L%"]
    asked = [tuple(rng.choice(patterns) for _ in range(3)) for _ in range(250)] + [("%", "%", "%"), ("%", None, "%")]
    t = db(spark, persona=people)
    got = {tuple(r)[:3]: (r["_n"], r["_pid"]) for r in match_patterns(
        spark.createDataFrame(asked, "p_nombre string, p_paterno string, p_materno string"), t.persona).collect()}
    want = {}
    for a in {a for a in asked if None not in a}:
        ids = [p["id_persona"] for p in people if all(_like(p[c], x) for c, x in zip(("nombre", "paterno", "materno"), a))]
        if ids:
            want[a] = (len(ids), min(ids))
    assert got == want


def test_table_function_takes_wildcards_in_all_names(spark):
    person = {"nombre": "Ana", "paterno": "Luna", "materno": "Gil", "nacimiento": D("1990-01-01")}
    t = db(spark, persona=[{"id_persona": 1, **person}, {"id_persona": 2, **person, "paterno": "Sol"}],
           paciente=[{"id_paciente": 5, "id_persona": 1}],
           ingreso=[{"id_ingreso": 7, "id_paciente": 5, "fechaingreso": D("2020-01-01"), "preciopd": M(1), "camas": [1], "habitaciones": [2]}])
    fn = register_latest_admission_function(spark, t, "ultimo_de_prueba")
    assert [r.id_ingreso for r in spark.sql(f"SELECT * FROM {fn}('A%', '%un%', '%')").collect()] == [7]
    assert spark.sql(f"SELECT * FROM {fn}('A%', '%', '%')").count() == 0
