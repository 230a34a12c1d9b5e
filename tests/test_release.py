"""Released stays against generalising one group after the other."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from sanatorio.plans.release import research_release
from tests.helpers import duck

STAYS = """
SELECT p.id_persona, g.etiqueta, CAST(floor(year(p.nacimiento) / 10) * 10 AS INT), e.etiqueta, CASE WHEN e.etiqueta IS NOT NULL THEN m.etiqueta END,
  o.etiqueta, i.fechaegreso - i.fechaingreso
FROM ingreso i JOIN paciente q USING (id_paciente) JOIN persona p USING (id_persona) LEFT JOIN direccion d USING (id_direccion)
LEFT JOIN catalogo g ON g.catalogo = 'genero' AND g.clave = p.id_genero
LEFT JOIN catalogo m ON m.catalogo = 'municipio' AND m.clave = d.id_municipio
LEFT JOIN catalogo e ON e.catalogo = 'estado' AND e.clave = m.padre
LEFT JOIN catalogo o ON o.catalogo = 'motivo' AND o.clave = i.id_motivo
WHERE i.fechaegreso >= i.fechaingreso
"""


@pytest.mark.parametrize("name,k", [("sf0.01", 10), ("sf0.01", 2), ("odd", 3)])
def test_equals_generalising_step_by_step(spark, data_root, name, k):
    folder = os.path.join(data_root, name)
    stays = duck(folder).execute(STAYS).fetchall()
    people, settled = {r[0]: r[1:5] for r in stays}, {}
    for kept in (4, 3, 2, 1):
        known = {i: v[:kept] + (None,) * (4 - kept) for i, v in people.items() if i not in settled and (v[3] is not None or kept < 3)}
        sizes = Counter(known.values())
        settled |= {i: v for i, v in known.items() if sizes[v] >= k}
    got = Counter(tuple(r) for r in research_release(spark, folder, k).collect())
    assert got == Counter((*settled[r[0]], *r[5:]) for r in stays if r[0] in settled)
    assert got
