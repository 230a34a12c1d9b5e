"""Runs against trying every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from sanatorio.llm.periodic import collapse_runs, lyndon_lengths, run_summary
from tests.llm.samples import odd_texts, text_table


def _words(text):
    return (text or "").encode().split()


def _runs(words, exponent=4, least=6):
    out, seen = [], set()
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i + period < len(words):
            n = 0
            while i + period + n < len(words) and words[i + n] == words[i + period + n]:
                n += 1
            if n + period >= max(least, exponent * period) and (i, i + n + period) not in seen:
                seen.add((i, i + n + period))
                out.append((i, n + period, period))
            i += n + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def _left(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def _texts():
    rng = random.Random(12)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(150)]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            phrase = [rng.choice("abcdefg") for _ in range(rng.randrange(1, 9))]
            words += (phrase * 9)[:rng.randrange(len(phrase) * 9)] + [rng.choice("abcxyz") for _ in range(rng.randrange(3))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_lyndon_words_are_the_longest():
    rng = random.Random(2)
    for _ in range(200):
        letters = [rng.randrange(3) for _ in range(rng.randrange(1, 25))]
        n = len(letters)
        want = [next((j for j in range(i + 1, n) if letters[j:] < letters[i:]), n) - i for i in range(n)]
        assert lyndon_lengths(np.array([-1, *letters]), -1)[1:].tolist() == want


def test_equals_every_period_at_every_place(spark):
    texts = _texts() + [t for t in odd_texts() if len(t or "") < 1000]
    for exponent, least in ((4, 6), (3, 5)):
        for r in collapse_runs(text_table(spark, texts), exponent, least).collect():
            words = _words(texts[r.doc_id])
            runs = _runs(words, exponent, least)
            assert [(x.start, x.length, x.period) for x in r.runs] == runs, texts[r.doc_id]
            assert r.text == _left(words, runs)


def test_summary(spark):
    texts = ["a a a a a a b " + "c d " * 12, "x " + "é f g " * 5, "none here", None]
    rows = {r.doc_id: r for r in run_summary(collapse_runs(text_table(spark, texts))).collect()}
    assert [tuple(rows[i])[1:6] for i in range(4)] == [
        (2, 7, 24, 2, 12000), (1, 1, 15, 3, 5000), (0, None, None, None, None), (0, None, None, None, None)]
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,6,1\n7,24,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256("x é f g".encode()).hexdigest()
    assert rows[3].collapsed_sha256 == rows[3].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_texts_and_empty_table(spark):
    texts = [*odd_texts(), "same " * 200_000, " ".join(f"p{i % 5000}" for i in range(100_000)), "a b c " * 50_000 + "a"]
    rows = {r.doc_id: r for r in collapse_runs(text_table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    first = len(odd_texts())
    assert [tuple(rows[first + k].runs[0]) for k in range(3)] == [(0, 200_000, 1), (0, 100_000, 5000), (0, 150_001, 3)]
    assert rows[first].text == "same" and rows[first + 2].text == "a b c"
    assert tuple(rows[10].runs[0]) == (0, 40_000, 977)
    assert collapse_runs(text_table(spark, [])).count() == 0
