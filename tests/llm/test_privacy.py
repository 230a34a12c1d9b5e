"""Personal data against the plain patterns; every identifier here is made up for the test."""

from __future__ import annotations

import random
import re

from sanatorio.llm.privacy import base_spans, find_personal_data
from tests.llm.samples import odd_texts, text_table


def _expected(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m[0]))


def test_base_spans_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "x@y.zz", ".", "1", "10", "255", "256", " ", "-", "+", "(", ")", "é", "4111111111111111",
             "4111 1111 1111 1111", "+1 (555) 010-9999", "1.2.3.4", "_", "%", "000", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert sorted(base_spans(text)) == _expected(text), text
    long = "a" * 5000 + "@b.c " + "7" * 5000
    assert sorted(base_spans(long)) == [(0, 0, 5004)]


def test_contexts_of_seeds_reveal_other_forms(spark):
    texts = [t for t in odd_texts() if t != "x" * 300_000] + [f"please ring me on +44 20 7946 0{i:03d} tonight" for i in range(30)]
    texts += ["please ring me on 020 7946 0999 tonight", "the order has 020 7946 0999 items in it"]
    rows = {r.doc_id: r for r in find_personal_data(text_table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].base] == _expected(text or "")
    new = rows[len(texts) - 2]
    assert not new.base and [texts[-2][s.start:s.end] for s in new.spans] == ["020 7946 0999"]
    assert not rows[len(texts) - 1].spans


def test_discovered_identifiers_reveal_new_contexts(spark):
    local = [f"020 7946 1{i:03d}" for i in range(12)]
    texts = [f"please ring me on +44 20 7946 0{i:03d} tonight" for i in range(120)]
    texts += [f"please ring me on {n} tonight" for n in local] + [f"our front desk {n} answers" for n in local]
    texts += ["our front desk 020 7946 5555 answers", "of our shelves 020 7946 5555 remain"]
    rows = {r.doc_id: r for r in find_personal_data(text_table(spark, texts)).collect()}
    found = [[texts[i][s.start:s.end] for s in rows[i].spans] for i in range(len(texts))]
    assert found[120:-2] == [[n] for n in local * 2]
    assert found[-2:] == [["020 7946 5555"], []]


def test_masked_addresses_are_found_by_context(spark):
    texts = [f"the server answers at 10.0.0.{i} only" for i in range(30)]
    texts += ["the server answers at 10[.]0[.]7[.]1 only", "the server answers at fe80::1:2:3 only", "it took 1:02:03:04 or so"]
    rows = {r.doc_id: r for r in find_personal_data(text_table(spark, texts)).collect()}
    assert [[texts[i][s.start:s.end] for s in rows[i].spans] for i in (30, 31, 32)] == [["10[.]0[.]7[.]1"], ["fe80::1:2:3"], []]


def test_long_text_with_many_identifiers(spark):
    text = "write to a@b.cc or 020 7946 0999 now, " * 50_000
    row = find_personal_data(text_table(spark, [text, "x" * 300_000])).filter("doc_id = 0").first()
    assert len(row.base) == 50_000


def test_empty_table(spark):
    assert find_personal_data(text_table(spark, [])).count() == 0
