"""Manifests against a tree built level by level."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from sanatorio.llm.merkle import manifest, verification

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, leaf string, tree int, received_text string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(digests):
    """The top of a tree and, per leaf, its siblings from below."""
    proofs, level = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += [d for j, (d, _) in enumerate(run) if j != k]
        level = [(_digest(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], proofs


def _expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    found, tops = {}, []
    for lang in langs:
        mine = sorted(r for r in rows if r[2] == lang)
        top, proofs = _tree([_leaf(r) for r in mine])
        tops.append(top)
        for r, p in zip(mine, proofs):
            found[r[0]] = (_leaf(r), top, p)
    root, upper = _tree(tops)
    above = dict(zip(tops, upper))
    return {k: (leaf, top, root, _digest(*p, *above[top])) for k, (leaf, top, p) in found.items()}


def _rows(sizes):
    rng, rows = random.Random(4), []
    for lang, n in sizes:
        rows += [(lang, rng.choice([None, "web", "ñ"]), rng.choice([None, "", "Text é 中", f"T{i}"])) for i in range(n)]
    rng.shuffle(rows)
    return [(i - 5, source, lang, None if text is None else len(text), text) for i, (lang, source, text) in enumerate(rows)]


def test_equals_a_tree_built_level_by_level(spark):
    for sizes in ([("en", 1)], [("en", 8), (None, 9)], [("en", 600), ("EN", 1), ("é", 64), (None, 65), ("", 7)],
                  [(f"l{i}", 1 + i % 2) for i in range(10)]):
        rows = _rows(sizes)
        df = spark.createDataFrame([(*r, "x", 1, (r[4] or "").upper() if r[0] % 2 else r[4]) for r in rows], SCHEMA)
        got = verification(manifest(df, FIELDS, "lang", received={"text": "received_text"})).collect()
        assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == _expected(rows)
        assert len(got) == len(rows)
        same = {r[0]: r[0] % 2 == 0 or r[4] == (r[4] or "").upper() for r in rows}
        assert {r.doc_id: r.verified for r in got} == same


def test_nulls_repeats_and_empty_table(spark):
    df = spark.createDataFrame([(None, None, None, None, None), (1, "a", "en", 1, "x" * 100_000), (1, "a", "en", 1, "x" * 100_000)],
                               "doc_id bigint, source string, lang string, n_chars int, text string")
    got = manifest(df, FIELDS, "lang").collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1 and len({r.leaf for r in got}) == 2
    assert manifest(df.filter(F.lit(False)), FIELDS, "lang").count() == 0
