"""Quality rules on repetition inside a text, from its suffix array."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sanatorio.llm.tables import id_type, keyed_text, map_texts, read
from sanatorio.llm.words import NON_SPACE, Words, byte_class, column_bytes, mix

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# Limits of the suffix-array verdict.  Repeats of ten or more words may hold half as much of a text as
# five-word windows may.  The longest repeat may be a fixed share of the text: a passage of SHORT_PASSAGE
# words is always allowed, one of more than MAX_LONGEST never.
LONG_REPEAT = 10
MAX_LONG_SHARE = 0.1
MAX_LONGEST_SHARE = 0.04
SHORT_PASSAGE = 50
MAX_LONGEST = 250

_CHARACTER = ~byte_class(range(0x80, 0xC0))  # every UTF-8 byte but continuations
_IN_LINE = ~byte_class(b"\n")


def suffix_array(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of many sequences at once; return their order and common prefixes.

    ``lcp[j]`` is the length of the longest common prefix of suffixes
    ``order[j]`` and ``order[j + 1]``; suffixes of different owners share
    nothing.  Prefix doubling: each round sorts only suffixes that are still
    tied, by the rank of what follows the part already compared.
    """
    n = len(symbols)
    key = mix(symbols ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    fresh = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    last = np.append(owner, -1)
    levels, size = [rank.copy()], 1
    while True:
        tied = ~(fresh & np.append(fresh[1:], True))
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        at = order[slots]
        beyond = np.minimum(at + size, n)
        follow = np.where(last[beyond] == owner[at], rank[beyond], -1)
        sort = np.lexsort((follow, rank[at]))
        at, follow, group = at[sort], follow[sort], rank[at][sort]
        order[slots] = at
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])))
        fresh[slots] = new
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        levels.append(rank.copy())
        size *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(max(n - 1, 0), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        same = levels[power][a] == levels[power][b]
        step = same.astype(np.int64) << power
        lcp += step
        a, b = np.minimum(a + step, n), np.minimum(b + step, n)
    return order, lcp


def repeat_lengths(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Per position, the length of the longest sequence starting there that its text holds again.

    In the tree of common-prefix intervals this is the deepest interval the
    suffix lies in: the larger prefix it shares with a neighbour.
    """
    longest = np.zeros(len(symbols), np.int64)
    if len(symbols) > 1:
        order, lcp = suffix_array(symbols, owner)
        longest[order[:-1]] = lcp
        longest[order[1:]] = np.maximum(longest[order[1:]], lcp)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Flags of positions inside the union of all repeats of at least ``least``."""
    start = np.flatnonzero(longest >= least)
    change = np.bincount(start, minlength=len(longest) + 1) - np.bincount(
        start + longest[start], minlength=len(longest) + 1)
    return np.cumsum(change)[:-1] > 0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lines = Words(data, offsets, _IN_LINE)
    filled = np.concatenate(([0], np.cumsum(NON_SPACE[data], dtype=np.int64)))
    keep = filled[lines.ends] > filled[lines.starts]
    owner = lines.owner[keep]
    key = mix(lines.hashes[keep] ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(key, return_index=True)
    texts = len(offsets) - 1
    return np.bincount(owner, minlength=texts) - np.bincount(owner[first], minlength=texts)


def _judge(limits: tuple[float, int], batch: pa.RecordBatch) -> dict:
    data, offsets = column_bytes(batch.column("text"))
    words = Words(data, offsets)
    longest = repeat_lengths(words.hashes, words.owner)
    n_words = words.counts
    n_repeat = _per_text(covered(longest, REPEAT_WINDOW), words.first)
    long_share = _per_text(covered(longest, LONG_REPEAT), words.first) / np.maximum(n_words, 1)
    top = np.zeros(len(n_words), np.int64)
    np.maximum.at(top, words.owner, longest)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    max_long_share, max_longest = limits
    allowed = np.minimum(np.maximum(MAX_LONGEST_SHARE * n_words, SHORT_PASSAGE), max_longest)
    return {
        "doc_id": batch.column("doc_id"), "n_words": n_words,
        "word_chars": _per_text((NON_SPACE & _CHARACTER)[data], offsets),
        "n_symbols": _per_text(byte_class(SYMBOLS)[data], offsets),
        "n_dup_lines": _repeated_lines(data, offsets), "n_repeat_words": n_repeat,
        "base_failed": failed, "longest_repeat": top, "long_repeat_share": long_share,
        "kept": ~failed & (long_share <= max_long_share) & (top <= allowed),
    }


def judge_repetition(docs: DataFrame, max_long_share: float = MAX_LONG_SHARE, max_longest: int = MAX_LONGEST,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure how much each text repeats itself and say whether to keep it.

    A text fails when it has fewer than 10 words, when over 20 % of its words
    lie in five-word windows found twice, when too large a share of its words
    lies in repeats of ten or more words, or when its longest repeat is too
    long for its length or exceeds ``max_longest`` words.  Null and empty texts have no words and fail.  Repeated rows are
    judged each; an empty table gives no rows.
    """
    schema = (f"doc_id {id_type(docs, id_col)}, n_words bigint, word_chars bigint, n_symbols bigint, "
              "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, longest_repeat bigint, "
              "long_repeat_share double, kept boolean")
    return map_texts(keyed_text(docs, id_col, text_col),
                     functools.partial(_judge, (max_long_share, max_longest)), schema)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document of the corpus."""
    return judge_repetition(read(spark, folder, "documents"))
