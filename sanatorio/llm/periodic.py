"""Passages that repeat one phrase over and over: the runs of a text, found from its Lyndon words.

A run with period q holds a Lyndon word of length q under the words' order or
under its reverse.  The first phase of Baier's suffix sorter gives the
longest Lyndon word at every place without sorting the suffixes; each of these
is then extended as far as its period holds.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, keyed_text, map_texts
from sanatorio.llm.words import Words, column_bytes, mix, rolling

MIN_EXPONENT = 4
MIN_WORDS = 6
# Words in the sequences whose return marks a stretch; fewer than in any run in question.
_GRAM = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(letters: np.ndarray, stop: int) -> np.ndarray:
    """The length of the longest Lyndon word at each place, by letters' order; ``stop`` parts texts.

    Places are grouped by the prefix known of their suffix, and groups are taken
    from the highest.  A member's prefix is then final, and is added to that of
    the nearest place before it that is still open.  Places that got the same
    prefixes move on together, to a group just above their old one.
    """
    order = np.argsort(letters, kind="stable")
    order = order[letters[order] != stop]
    cuts = np.flatnonzero(np.diff(letters[order])) + 1
    members = [m.tolist() for m in np.split(order, cuts)] if len(order) else []
    length = [1] * len(members)
    group = np.full(len(letters), -1)
    for g, m in enumerate(members):
        group[m] = g
    group = group.tolist()
    # Groups from low to high as a chain, as new ones come in between.
    lower = list(range(-1, len(members) - 1))
    top = len(members) - 1
    upper = [*range(1, len(members)), -1] if members else []
    # The nearest open place at or before each place, with paths shortened on the way.
    open_at = list(range(len(letters)))
    found = [0] * len(letters)
    while top >= 0:
        own, size = [i for i in members[top] if group[i] == top], length[top]
        members[top] = None
        for i in own:
            open_at[i] = i - 1
            found[i] = size
        gained: dict[int, int] = {}
        for i in own:
            at = i
            while open_at[at] != at:
                open_at[at] = open_at[open_at[at]]
                at = open_at[at]
            if group[at] >= 0:
                gained[at] = gained.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in gained.items():
            moved.setdefault((group[at], times), []).append(at)
        under: dict[int, int] = {}
        for old, times in sorted(moved):
            # More copies of the added prefix are higher.
            new, below = len(members), under.get(old, old)
            above = upper[below]
            members.append(moved[old, times])
            length.append(length[old] + times * size)
            lower.append(below)
            upper.append(above)
            upper[below] = lower[above] = under[old] = new
            for at in moved[old, times]:
                group[at] = new
        top = lower[top]
    return np.array(found, np.int64)


def _same_ahead(letters: np.ndarray, a: int, b: int, step: int) -> int:
    """How many letters agree from ``a`` and ``b`` on, a < b, going forward (step 1) or back (-1)."""
    left = len(letters) - b if step > 0 else a + 1
    done, size = 0, 32
    while done < left:
        n = min(size, left - done)
        x, y = a + step * done, b + step * done
        same = letters[x:x + n] == letters[y:y + n] if step > 0 else (letters[x - n + 1:x + 1] == letters[y - n + 1:y + 1])[::-1]
        if not same.all():
            return done + int(np.argmin(same))
        done, size = done + n, size * 4
    return left


def _runs(letters: np.ndarray, min_exponent: int, min_words: int) -> set[tuple[int, int, int]]:
    """All (start, length, period) of runs long enough; every text is preceded by a negative letter of its own."""
    ranked, found = np.where(letters < 0, -1, letters), set()
    copies = min_exponent - 2
    for order in (ranked, np.where(ranked < 0, -1, ranked.max(initial=0) - ranked)):
        size = lyndon_lengths(order, -1)
        at = np.flatnonzero(size)
        # The run holds its Lyndon word at least once less than its exponent says, and each time it is the longest.
        for k in range(1, copies + 1):
            at = at[at + k * size[at] < len(size)]
            at = at[size[at + k * size[at]] == size[at]]
        ends: dict[int, int] = {}
        for i, period in zip(at.tolist(), size[at].tolist()):
            if i + period <= ends.get(period, 0):
                continue
            start = i - _same_ahead(letters, i - 1, i + period - 1, -1)
            end = i + period + _same_ahead(letters, i, i + period, 1)
            ends[period] = end
            if end - start >= max(min_words, min_exponent * period):
                found.add((start, end - start, period))
    return found


def _stretches(words: Words, min_exponent: int) -> list[tuple[int, int]]:
    """Ranges of words outside which no run can lie.

    Within a run of period q, every few words come again after at most q
    words, and this holds for about (exponent - 1) * q places on end.
    """
    grams = rolling(words.hashes, _GRAM)
    owner = words.owner
    grams = np.where(owner[:len(grams)] == owner[_GRAM - 1:], mix(grams ^ owner[:len(grams)].astype(np.uint64)), np.uint64(0))
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    ahead = np.zeros(len(grams) + 1, np.int64)
    ahead[order[:-1][again]] = (order[1:] - order[:-1])[again]
    ahead[:-1][grams == 0] = 0
    while True:
        edge = np.flatnonzero(np.diff(np.concatenate(([False], ahead > 0, [False])).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        longest = (ends - starts + _GRAM - 1) // (min_exponent - 1)
        held = np.flatnonzero(ahead)
        far = held[ahead[held] > np.repeat(longest, ends - starts)]
        if not len(far):
            break
        ahead[far] = 0
    out: list[tuple[int, int]] = []
    for a, z in zip(starts.tolist(), (ends + longest + _GRAM).tolist()):
        z = min(z, int(words.first[owner[a] + 1]))
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(z, out[-1][1]))
        else:
            out.append((a, z))
    return out


def _collapse(min_exponent: int, min_words: int, batch: pa.RecordBatch) -> dict:
    words = Words(*column_bytes(batch.column("text")))
    ranges = _stretches(words, min_exponent) if len(words.hashes) else []
    runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
    if ranges:
        parts, places = [], []
        for k, (a, z) in enumerate(ranges):
            parts += [[-1 - k], np.zeros(z - a, np.int64)]
            places += [[a - 1], np.arange(a, z)]
        letters, place = np.concatenate(parts), np.concatenate(places)
        inside = letters >= 0
        letters[inside] = np.unique(words.hashes[place[inside]], return_inverse=True)[1]
        for start, period, length in sorted((int(place[s]), p, n) for s, n, p in _runs(letters, min_exponent, min_words)):
            text = int(np.searchsorted(words.first, start, "right")) - 1
            runs[text].append({"start": start - int(words.first[text]), "length": length, "period": period})
    data, bounds, texts = words.data.tobytes(), words.offsets.tolist(), []
    for own, a, z in zip(runs, bounds, bounds[1:]):
        split = data[a:z].split()
        if own:
            keep = np.ones(len(split), bool)
            for run in own:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            split = [split[i] for i in np.flatnonzero(keep)]
        texts.append(b" ".join(split))
    return {"doc_id": batch.column("doc_id"), "runs": pa.array(runs, pa.list_(pa.struct(
                [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
            "text": pa.array(texts, pa.binary()).cast(pa.string())}


def collapse_runs(docs: DataFrame, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find phrases repeated on end and keep the first of each: key, ``runs`` and the remaining ``text``.

    A run is a stretch of words with smallest period q, as long as q words apart
    are equal, of at least ``min_words`` words and ``min_exponent`` times q;
    the least values are 5 and 3.  Runs are in order of start, then period.  Of each, all
    but the first q words go; the other words are joined by single spaces.
    Null texts, empty ones and those without white space have no runs and an
    empty text or their one word.  Time grows with the text's length, however
    long.  Repeated rows are each returned; an empty table gives none.
    Columns besides the key and the text are ignored.
    """
    return map_texts(keyed_text(docs, id_col, text_col), functools.partial(_collapse, min_exponent, min_words),
                     f"doc_id {id_type(docs, id_col)}, runs {RUNS}, text string")


def run_summary(collapsed: DataFrame) -> DataFrame:
    """Per text: its number of runs, the run with most repetitions, and digests of the runs and of the text left.

    Among equal ratios of length to period the earliest run counts, then the shortest period.
    """
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapsed.withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 DIV best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
