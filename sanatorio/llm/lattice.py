"""Unigram piece models that weigh every way to segment a word.

Pieces come from a public vocabulary file.  A word, written with a leading
space, is a lattice: its nodes are the places between bytes and its edges
the pieces that fit there.  The forward recursion adds up all paths in log
space.  No piece crosses a word's start, so a text's probability is the
product of its words' probabilities.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanatorio.llm.words import Words

VOCABULARY = "piece_bpe_32k.model"
WORDS_AT_ONCE = 20_000
KNOWN_WORDS = 1_500_000
ROUNDS = 2
PRIOR_WEIGHT = 100.0


class Pieces:
    """The vocabulary: an automaton that finds all pieces in a text, and the log weights its scores imply."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = len(model)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        rank = np.full(self.size, float(self.size))
        for i in range(self.size):
            piece = model.id_to_piece(i).replace("▁", " ")
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or " " in piece[1:]):
                rank[i] = -model.get_score(i)
                self._add(piece.encode(), i)
        for i in filter(model.is_byte, range(self.size)):
            byte = bytes([int(model.id_to_piece(i)[3:5], 16)])
            if byte.decode("latin-1") not in self.automaton:
                self._add(byte, i)
        self.automaton.make_automaton()
        # The file scores pieces by merge rank; frequencies fall about as the inverse of the rank.
        weight = 1 / (np.clip(rank, 0, self.size) + 10)
        self.prior = weight / weight.sum()

    def _add(self, piece: bytes, number: int) -> None:
        self.automaton.add_word(piece.decode("latin-1"), number << 8 | len(piece))


@functools.cache
def pieces(tokenizer_dir: str | None) -> Pieces:
    return Pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


class Lattice:
    """All segmentations of some words."""

    def __init__(self, vocabulary: Pieces, words: list[bytes]):
        text = b" ".join([b"", *words]).decode("latin-1")
        found = np.fromiter(itertools.chain.from_iterable(vocabulary.automaton.iter(text)), np.int64).reshape(-1, 2)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        number = np.arange(len(words))
        self.word = np.repeat(number, size)[found[:, 0]]
        self.piece = found[:, 1] >> 8
        # A word of n bytes has n + 1 nodes of its own.
        self.end = found[:, 0] + 1 + self.word
        self.start = self.end - (found[:, 1] & 255)
        self.last = np.cumsum(size) + number
        self.first = self.last - size

    def _sweep(self, weights, source, target, depth, seeds) -> np.ndarray:
        value = np.full((int(self.last[-1]) + 1, weights.shape[1]), -np.inf)
        value[seeds] = 0
        order = np.lexsort((target, depth))
        source, target, depth, weights = source[order], target[order], depth[order], weights[order]
        heads = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1])))
        level = np.concatenate(([0], np.flatnonzero(np.diff(depth[heads])) + 1, [len(heads)]))
        edge = np.append(heads, len(order))
        for a, z in zip(level[:-1], level[1:]):
            low, high = edge[a], edge[z]
            value[target[heads[a:z]]] = np.logaddexp.reduceat(
                value[source[low:high]] + weights[low:high], heads[a:z] - low, axis=0)
        return value

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Log sums over all paths from a word's start to each node; one column per model."""
        return self._sweep(weights, self.start, self.end, self.end - self.first[self.word], self.first)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self.end, self.start, self.last[self.word] - self.start, self.last)


def _chunks(words: list[bytes]) -> Iterator[slice]:
    return (slice(at, at + WORDS_AT_ONCE) for at in range(0, len(words), WORDS_AT_ONCE))


def word_log_probabilities(vocabulary: Pieces, model: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Natural log probability of each word under each column of ``model``, summed over segmentations."""
    out = np.zeros((len(words), model.shape[1]))
    for part in _chunks(words):
        lattice = Lattice(vocabulary, words[part])
        out[part] = lattice.forward(model[lattice.piece])[lattice.last]
    return out


class KnownWords:
    """Log probabilities of words met so far, in a table of bounded size sorted by word hash."""

    def __init__(self, vocabulary: Pieces, model: np.ndarray, limit: int = KNOWN_WORDS):
        self.vocabulary, self.model, self.limit = vocabulary, model, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros((0, self.model.shape[1]))

    def look_up(self, words: Words) -> np.ndarray:
        """One row for each word."""
        keys, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        out = np.empty((len(keys), self.model.shape[1]))
        out[known] = self.values[at[known]]
        out[~known] = word_log_probabilities(self.vocabulary, self.model, words.texts(first[~known]))
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
            at = np.zeros(len(keys), np.int64)
        self.keys = np.insert(self.keys, at[~known], keys[~known])
        self.values = np.insert(self.values, at[~known], out[~known], axis=0)
        return out[place]


_known: dict[str, KnownWords] = {}


def known_words(name: str, tokenizer_dir: str | None, model: np.ndarray) -> KnownWords:
    """The table of the model called ``name``, kept while this worker process uses no other model."""
    if name not in _known:
        _known.clear()
        _known[name] = KnownWords(pieces(tokenizer_dir), model)
    return _known[name]


def _expected(tokenizer_dir: str | None, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expected uses of each piece over the words of a task, by model."""
    vocabulary, model = pieces(tokenizer_dir), shared.value
    total = np.zeros(model.shape)
    for batch in batches:
        words = batch.column("word").cast(pa.binary()).to_pylist()
        column = batch.column("model").to_numpy(zero_copy_only=False)
        times = batch.column("n").to_numpy(zero_copy_only=False)
        for part in _chunks(words):
            lattice = Lattice(vocabulary, words[part])
            which = column[part][lattice.word]
            weights = model[lattice.piece, which][:, None]
            ahead, back = lattice.forward(weights)[:, 0], lattice.backward(weights)[:, 0]
            share = np.exp(ahead[lattice.start] + weights[:, 0] + back[lattice.end] - ahead[lattice.last][lattice.word])
            np.add.at(total, (lattice.piece, which), share * times[part][lattice.word])
    piece, column = np.nonzero(total)
    yield pa.RecordBatch.from_pydict({"piece": piece, "model": column, "n": total[piece, column]})


def learn(word_counts: DataFrame, ends: list[int], tokenizer_dir: str | None = None,
          rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of all pieces for each model, from its words and its number of texts.

    ``word_counts`` has the columns model (0, 1, ...), word and n.  Each
    round of expectation maximisation spreads the words over the tasks; what
    comes back is at most one number per piece and model.  A text's end is a
    symbol of its own, so piece probabilities add up to less than one.
    """
    vocabulary = pieces(tokenizer_dir)
    spark = word_counts.sparkSession
    prior = vocabulary.prior[:, None]
    model = np.log(np.repeat(prior, len(ends), 1))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        sums = (word_counts.mapInArrow(functools.partial(_expected, tokenizer_dir, shared),
                                       "piece bigint, model bigint, n double")
                .groupBy("piece", "model").agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros(model.shape)
        counts[sums["piece"].to_numpy(), sums["model"].to_numpy()] = sums["n"].to_numpy()
        model = np.log((counts + PRIOR_WEIGHT * prior) / (counts.sum(0) + PRIOR_WEIGHT + np.array(ends)))
    return model
