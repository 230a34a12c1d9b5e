"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled as UTF-8 bytes.  A word is a run of bytes of a chosen
class, so the same code serves "anything but ASCII white space" and
"letters and digits only".  Words are named by 64-bit hashes computed with a
few numpy passes over the column's buffer; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = bytes([0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def byte_class(members) -> np.ndarray:
    """A table of 256 flags, true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NON_SPACE = ~byte_class(SPACES)
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate(([np.uint64(1)], np.full(n, base, np.uint64))).cumprod(dtype=np.uint64)


_letters = np.random.RandomState(20240229).randint(0, 2**63 - 1, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``n``; the usual chunk's tables are kept."""
    size = max(n, CHUNK_BYTES)
    if size in _tables:
        return _tables[size]
    made = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    if size == CHUNK_BYTES:
        _tables[size] = made
    return made


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = column.cast(pa.large_binary())
    _, offsets, data = large.buffers()
    if len(large) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[large.offset:large.offset + len(large) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes (one longer text stands alone)."""
    _, offsets = column_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


class Words:
    """Words of some texts in order: byte ``starts`` and ``ends``, 64-bit ``hashes``, and per text ``first``.

    Text i has the words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NON_SPACE,
                 fold: np.ndarray = AS_IS):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = member[data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] |= inside[1:-1][cuts]
        stops[cuts - 1] |= inside[1:-1][cuts - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash(_letters[fold])

    def _hash(self, values: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            end = max(at + 1, int(np.searchsorted(self.ends, base + CHUNK_BYTES, "right")))
            size = int(self.ends[end - 1] - base)
            power, inverse = _power_tables(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(values[self.data[base:base + size]] * power[:size], out=sums[1:])
            s, e = self.starts[at:end] - base, self.ends[at:end] - base
            out[at:end] = mix((sums[e] - sums[s]) * inverse[s])
            at = end
        return out

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def texts(self, at: np.ndarray) -> list[bytes]:
        """The words at the given places."""
        data = self.data.tobytes()
        return [data[a:z] for a, z in zip(self.starts[at].tolist(), self.ends[at].tolist())]

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """The distinct words and, for each word, its place among them."""
        _, first, place = np.unique(self.hashes, return_index=True, return_inverse=True)
        return self.texts(first), place


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive words, by start; runs across texts are the caller's to leave out."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    power = _powers(_BASE, n)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k:len(hashes) - n + 1 + k] * power[k]
    return mix(total)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return np.ascontiguousarray(h).view(np.int64)
