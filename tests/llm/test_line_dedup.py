"""Line runs against comparing every run with all earlier ones."""

from __future__ import annotations

import random

from sanatorio.llm.line_dedup import drop_repeated_lines, without_repeated_lines
from tests.llm.samples import odd_texts, text_table


def _expected(texts, size=3):
    seen, out = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        filled = [i for i, x in enumerate(lines) if x.encode().split()]
        gone = set()
        for i in range(len(filled) - size + 1):
            run = tuple(lines[k] for k in filled[i:i + size])
            if run in seen:
                gone.update(filled[i:i + size])
            seen.add(run)
        out.append((len(filled), len(gone), [x for i, x in enumerate(lines) if i not in gone]))
    return out


def test_equals_direct_comparison(spark):
    rng = random.Random(6)
    texts = odd_texts() + ["\n".join(rng.choice(["one", "two two", "", "  ", "drei", "é", "x"]) for _ in range(rng.randrange(25)))
                           for _ in range(40)]
    rows = {r.doc_id: r for r in drop_repeated_lines(text_table(spark, texts)).collect()}
    for i, (n_lines, n_removed, kept) in enumerate(_expected(texts)):
        assert (rows[i].n_lines, rows[i].n_removed) == (n_lines, n_removed), texts[i]
        if not n_removed:
            assert rows[i].text == texts[i]
        assert [x for x in (rows[i].text or "").split("\n") if x.strip()] == [x for x in kept if x.strip()]


def _expected_lines_removed(texts, min_lines, min_words):
    seen, out = set(), []
    for text in texts:
        lines = [x for x in text.split("\n") if x.split()]
        gone = set()
        for i in range(len(lines)):
            for k in range(1, min(min_lines, len(lines) - i) + 1):
                run = tuple(lines[i:i + k])
                if k == min_lines or len(" ".join(run).split()) >= min_words:
                    if run in seen:
                        gone.update(range(i, i + k))
                    seen.add(run)
        out.append((len(lines), len(gone), [x for i, x in enumerate(lines) if i not in gone]))
    return out


def test_runs_of_few_lines_and_enough_words_equal_direct_comparison(spark):
    rng = random.Random(8)
    lines = ["one", "two two", " ", "a b c", "d  e f ", "g h i j k", "l m n o p q", "r"] + [f"n{i} n" for i in range(12)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(9))) for _ in range(150)]
    for min_lines in (1, 3, 4):
        rows = {r.doc_id: r for r in drop_repeated_lines(text_table(spark, texts), min_lines, min_words=5).collect()}
        for i, (n_lines, n_removed, kept) in enumerate(_expected_lines_removed(texts, min_lines, 5)):
            assert (rows[i].n_lines, rows[i].n_removed) == (n_lines, n_removed), texts[i]
            assert [x for x in rows[i].text.split("\n") if x.split()] == kept


def test_one_long_line_goes_and_short_ones_stay(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = drop_repeated_lines(text_table(spark, [f"menu\n{long}", f"menu\nnew\n{long}\nend", long])).collect()
    assert {r.doc_id: r.text for r in rows} == {0: f"menu\n{long}", 1: "menu\nnew\nend", 2: ""}


def test_copies_go_and_columns_stay(spark):
    page = "first line\nsecond line\nthird line"
    docs = text_table(spark, [page, "intro\n" + page, page, None, ""])
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: page, 1: "intro\n", 3: None, 4: ""}


def test_empty_table(spark):
    assert drop_repeated_lines(text_table(spark, [])).count() == 0
