"""Packing against the tokenizers library and an exact search for the fewest sequences."""

from __future__ import annotations

import functools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from sanatorio.llm.packing import minimum_slack, pack_documents
from tests.llm.samples import odd_texts, text_table


def test_pieces_hold_the_tokens_in_order_without_gaps(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Strings of special tokens in a text are ordinary text.
    tokenizer.encode_special_tokens = True
    texts = [*odd_texts(), "a<|endoftext|>b", "tabs\t\tand  spaces\r\n", "don't  stop", "汉字 और हिन्दी 👩‍👩‍👧"] + [f"short text {i}" for i in range(60)]
    rows = pack_documents(text_table(spark, texts), capacity=64).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        at = 0
        for r in own:
            assert r.start == at and zlib.crc32(ids[at:at + r.length].tobytes()) == r.ids_crc32
            at += r.length
        assert all(r.length == 64 for r in own[1:])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def _fewest(lengths, capacity):
    @functools.cache
    def bins(left):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        return 1 + min(bins(other) for other in _filled(rest, capacity - first))
    return bins(tuple(sorted(lengths, reverse=True)))


@functools.cache
def _filled(left, room):
    """What can remain once a bin's room is filled with some of the lengths."""
    if not left:
        return frozenset([()])
    out = {(left[0], *rest) for rest in _filled(left[1:], room)}
    if left[0] <= room:
        out |= _filled(left[1:], room - left[0])
    return frozenset(out)


def test_number_of_sequences_is_close_to_the_fewest_possible():
    rng, used, fewest = random.Random(10), 0, 0
    for _ in range(60):
        lengths = [rng.randrange(1, 21) for _ in range(rng.randrange(1, 10))]
        plan = minimum_slack(dict(Counter(lengths)), 20)
        assert Counter(x for times, chosen in plan for x in chosen * times) == Counter(lengths)
        own, best = sum(times for times, _ in plan), _fewest(lengths, 20)
        assert best <= own <= best + 1
        used, fewest = used + own, fewest + best
    assert used <= 1.02 * fewest


def test_empty_table(spark):
    assert pack_documents(text_table(spark, [])).count() == 0
