"""Personal data in texts: fixed rules, and more identifiers found by the contexts of known ones."""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, stored
from sanatorio.llm.words import byte_class, column_bytes

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.9

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The group is optional so that a run of digits that begins no address is passed over once.
_IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier in another form: grouped digits, an IP address with masked dots or of version 6, or an
# e-mail address without a full domain.
_NUMBER = re.compile(r"(?<![\w@.+-])\(?[0-9](?:[ ()./-]{0,2}[0-9])++(?![\w@])")
_ADDRESS = re.compile(r"(?<![\w:.])(?:[0-9]{1,3}(?: ?[\[(](?:\.| ?dot ?)[\])] ?[0-9]{1,3}){3}|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){3,7})(?![\w:])")
_MAILBOX = re.compile(r"(?:@|\s?[\[(] ?at ?[\])]\s?)")
_WORD = re.compile(r"\w+")
_HINTS = byte_class(b"0123456789@[(")


def _luhn(digits: str) -> bool:
    twice = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of every identifier the fixed rules find, kind by kind."""
    done, at = 0, text.find("@")
    while at >= 0:
        # The longest local part that ends here; a window is widened until it holds all of it.
        width = 64
        while len(local := _LOCAL.search(text[max(done, at - width):at])[0]) == width:
            width *= 8
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            done = domain.end()
            yield at - len(local), 0, done
        at = text.find("@", max(done, at + 1))
    for m in _IP.finditer(text):
        parts = m[0].split(".")
        if len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts):
            yield m.start(), 1, m.end()
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            yield m.start(), 2, m.end()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield m.start(), 3, m.end()


def _candidates(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, list[int], int]]:
    """(start, kinds it may be of, end) of strings outside the known spans that look like identifiers."""
    starts, reach = [s for s, _, _ in base], [0, *itertools.accumulate((e for _, _, e in base), max)]
    # All known spans that start before z end by a.
    free = lambda a, z: reach[bisect.bisect_left(starts, z)] <= a
    for m in _NUMBER.finditer(text):
        n = len(_digits(m[0]))
        kinds = [2] * (12 <= n <= 19) + [3] * (7 <= n <= 15)
        if kinds and free(*m.span()):
            yield m.start(), kinds, m.end()
    for m in _ADDRESS.finditer(text):
        if free(*m.span()):
            yield m.start(), [1], m.end()
    for m in _MAILBOX.finditer(text):
        left = re.search(r"[\w.%+-]{1,64}\Z", text[max(0, m.start() - 64):m.start()])
        right = re.compile(r"[\w-]+(?:(?:\.|\s?[\[(] ?dot ?[\])]\s?)[\w-]+)*").match(text, m.end())
        if left and right and free(m.start() - len(left[0]), right.end()):
            yield m.start() - len(left[0]), [0], right.end()


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the two words before it, and one word on either side."""
    plain = lambda words: [re.sub(r"\d", "0", w.lower()) for w in words]
    before = plain(_WORD.findall(text[max(0, start - 40):start])[-2:])
    after = plain(_WORD.findall(text[end:end + 20])[:1])
    return [" ".join(before) + " _"] * (len(before) == 2) + [f"{a} _ {b}" for a in before[-1:] for b in after]


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])
_SEEN = pa.struct([("span", _SPAN), ("value", pa.string()), ("contexts", pa.list_(pa.string())), ("seed", pa.bool_())])


def _find(batch: pa.RecordBatch) -> dict:
    data, offsets = column_bytes(batch.column("text"))
    hinted = np.diff(np.concatenate(([0], np.cumsum(_HINTS[data], dtype=np.int64)))[offsets]) > 0
    base, seen = [[] for _ in hinted], [[] for _ in hinted]
    for i in np.flatnonzero(hinted):
        text = batch.column("text")[i].as_py()
        found = sorted(base_spans(text))
        base[i] = [dict(zip(("start", "kind", "end"), s)) for s in found]
        both = [(s, [k], e, True) for s, k, e in found] + [(*c, False) for c in _candidates(text, found)]
        for start, kinds, end, seed in both:
            value = _digits(text[start:end]) or text[start:end].lower()
            seen[i] += [{"span": {"start": start, "kind": k, "end": end}, "value": value, "seed": seed,
                         "contexts": _contexts(text, start, end)} for k in kinds]
    return {"doc_id": batch.column("doc_id"), "base": pa.array(base, pa.list_(_SPAN)), "seen": pa.array(seen, pa.list_(_SEEN))}


def _bootstrap(seen: DataFrame, rounds: int, min_seeds: int, min_confidence: float) -> DataFrame:
    """Contexts that reliably surround identifiers of a kind.

    A context's confidence is the mean score of the different values seen in
    it, with half a one more that scores nothing.  A value's score is the
    confidence of its best context, and that of a seed is one.  Values that
    score well support further contexts like seeds.
    """
    edges = seen.select(F.col("span.kind").alias("kind"), "value", "seed", F.explode("contexts").alias("context"))
    edges = stored(edges.groupBy("kind", "value", "context").agg(F.max("seed").alias("seed")), "contexts")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = scored.groupBy("kind", "context").agg(
            (F.sum("score") / (F.count("*") + 0.5)).alias("confidence"), F.count_if(F.col("score") >= min_confidence).alias("support"))
        patterns = stored(patterns.filter((F.col("support") >= min_seeds) & (F.col("confidence") >= min_confidence / 2)), "patterns")
        if turn < rounds - 1:
            values = (edges.join(patterns, ["kind", "context"]).groupBy("kind", "value")
                      .agg(F.max("confidence").alias("best")))
            scored = edges.join(values, ["kind", "value"], "left").withColumn(
                "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))))
    return patterns.filter(F.col("confidence") >= min_confidence).select("kind", "context")


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                       min_confidence: float = MIN_CONFIDENCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Identifiers that fixed rules find are the seeds.  Contexts that hold at
    least ``min_seeds`` different ones of a kind and hardly anything else
    then tell identifiers in other forms, which in turn support further
    contexts, up to ``rounds`` times.  ``base`` has the seeds' spans and
    ``spans`` all spans, as (start, kind, end) in code points.  Null and empty
    texts have none; repeated rows are reported each, and an empty table gives
    none.  Time grows with a text's length, however long.  Columns besides the
    key and the text are ignored.
    """
    span = "struct<start: bigint, kind: bigint, end: bigint>"
    found = map_texts(keyed_text(docs, id_col, text_col), _find,
                      f"doc_id {id_type(docs, id_col)}, base array<{span}>, "
                      f"seen array<struct<span: {span}, value: string, contexts: array<string>, seed: boolean>>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "identifiers")
    seen = found.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    patterns = _bootstrap(seen, rounds, min_seeds, min_confidence)
    more = (seen.filter("NOT seed").select("row", "span", F.col("span.kind").alias("kind"), F.explode("contexts").alias("context"))
            .join(patterns, ["kind", "context"]).groupBy("row").agg(F.collect_set("span").alias("more")))
    # Of two kinds for one string the first stays.
    more = more.select(F.col("row").alias("_row"), F.expr(
        "filter(array_sort(more), (s, i) -> i = 0 OR NOT exists(slice(array_sort(more), 1, greatest(i, 1)), p -> p.end > s.start))").alias("more"))
    return found.join(more, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.expr("slice(base, 1, 0)")))).alias("spans"))


def _listed(spans: str):
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[int(s.kind)], s.start, s.end)), ',')")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where it stands."""
    found = find_personal_data(read(spark, folder, "documents"))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {i})) AS bigint)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
