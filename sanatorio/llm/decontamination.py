"""Finding benchmark passages in documents by a prefix-filtered exact join."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, row_type, stored
from sanatorio.llm.words import ASCII_LOWER, Words, byte_class, column_bytes, mix, rolling, signed

WINDOW = 10
SHINGLE = 3
BLOCK_WINDOWS = 200_000
_FILTER_BITS = 20
# Words are runs of ASCII digits and letters and of anything that is not ASCII.
WORD = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _item_windows(size: int, batch: pa.RecordBatch) -> dict | None:
    words = Words(*column_bytes(batch.column("text")), WORD, ASCII_LOWER)
    hashes = signed(words.hashes)
    rows, windows = [], []
    for i, (a, z) in enumerate(zip(words.first[:-1], words.first[1:])):
        for at in range(a, max(a + (z > a), z - size + 1)):
            rows.append(i)
            windows.append(hashes[at:min(at + size, z)])
    if not rows:
        return None
    return {"item": batch.column("doc_id").take(pa.array(rows)), "words": pa.array(windows, pa.list_(pa.int64()))}


@dataclass
class Block:
    """Windows of one block, ordered by the shingle under which documents look them up."""

    words: np.ndarray  # a row of word hashes for each distinct window
    size: np.ndarray
    key: np.ndarray
    width: np.ndarray  # words in the key's shingle
    offset: np.ndarray  # the shingle's place in the window
    items: list[list[str]]

    @classmethod
    def build(cls, windows: pa.Table, size: int) -> Block:
        items: dict[tuple, set[str]] = {}
        for item, words in zip(windows["item"].to_pylist(), windows["words"].to_pylist()):
            items.setdefault(tuple(words), set()).add(item)
        found = [np.array(w, np.int64).view(np.uint64) for w in items]
        shingles = [rolling(w, min(SHINGLE, len(w))) for w in found]
        values, counts = np.unique(np.concatenate([*shingles, np.zeros(0, np.uint64)]), return_counts=True)
        # A document that holds a window holds each of its shingles; the rarest one is looked up.
        offset = np.array([np.argmin(counts[np.searchsorted(values, s)]) for s in shingles], np.int64)
        key = np.array([s[o] for s, o in zip(shingles, offset)], np.uint64)
        order = np.argsort(key, kind="stable")
        table = np.zeros((len(found), size), np.uint64)
        for i, w in enumerate(found):
            table[i, :len(w)] = w
        length = np.array([len(w) for w in found], np.int64)
        sets = [sorted(x) for x in items.values()]
        return cls(table[order], length[order], key[order], np.minimum(length, SHINGLE)[order], offset[order],
                   [sets[i] for i in order])

    @functools.cached_property
    def filter(self) -> np.ndarray:
        """Which leading bits any key has; most words of a document stop here."""
        bits = np.zeros(1 << _FILTER_BITS, bool)
        bits[self.key >> np.uint64(64 - _FILTER_BITS)] = True
        return bits

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and which window each is of."""
        starts, which = [], []
        for width in np.unique(self.width):
            shingles = rolling(words.hashes, int(width))
            at = np.flatnonzero(self.filter[shingles >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.key, shingles[at], side) for side in ("left", "right"))
            many = high - low
            window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            start = np.repeat(at, many) - self.offset[window]
            # The window must lie inside the text that holds the shingle.
            text = np.searchsorted(words.first, np.repeat(at, many), "right") - 1
            fits = ((self.width[window] == width) & (start >= words.first[text])
                    & (start + self.size[window] <= words.first[text + 1]))
            start, window = start[fits], window[fits]
            for k in range(self.words.shape[1]):
                inside = k < self.size[window]
                same = words.hashes[np.minimum(start + k, len(words.hashes) - 1)] == self.words[window, k]
                start, window = start[same | ~inside], window[same | ~inside]
            starts.append(start)
            which.append(window)
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(which)


def _scan(shared, batch: pa.RecordBatch) -> dict:
    block: Block = shared.value
    words = Words(*column_bytes(batch.column("text")), WORD, ASCII_LOWER)
    start, window = block.occurrences(words)
    text = np.searchsorted(words.first, start, "right") - 1
    spans, items = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
    hit = np.bincount(start, minlength=len(words.hashes) + 1) - np.bincount(
        start + block.size[window], minlength=len(words.hashes) + 1)
    inside = np.concatenate(([0], np.cumsum(hit)[:-1] > 0, [0])).astype(np.int8)
    inside = np.diff(inside)
    begins, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    for a, z in zip(begins, ends):
        # Occurrences in neighbouring texts may touch; each text gets its own part.
        i = int(np.searchsorted(words.first, a, "right")) - 1
        while a < z:
            while words.first[i + 1] <= a:
                i += 1
            end = min(z, words.first[i + 1])
            spans[i].append({"start": int(a - words.first[i]), "end": int(end - words.first[i])})
            a = end
    for i, w in {*zip(text.tolist(), window.tolist())}:
        items[i].update(block.items[w])
    return {"doc_id": batch.column("doc_id"), "text_key": signed(_text_keys(words)), "n_words": words.counts,
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}


def _text_keys(words: Words) -> np.ndarray:
    """A hash of each text's words, to tell apart rows that share a key."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.first[:-1], words.counts).astype(np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(words.hashes ^ mix(place + np.uint64(1))))))
    return np.diff(sums[words.first])


# Words inside the union of the spans.
_COVERED = """aggregate(array_sort(spans), struct(0L AS upto, 0L AS n),
    (a, s) -> struct(greatest(a.upto, s.end) AS upto, a.n + greatest(0L, s.end - greatest(a.upto, s.start)) AS n), a -> a.n)"""


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_windows: int = BLOCK_WINDOWS, whole: bool = False,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or a shorter item
    as a whole.  The benchmark's windows are dealt into blocks of bounded
    size, each sent to all tasks; one pass over the documents serves a block.
    Null and empty texts have no words; items without words match nothing.
    Repeated documents are reported each; repeated items count once.  With
    an empty benchmark nothing is hit.  ``whole`` adds the document's row.
    """
    spark = docs.sparkSession
    windows = stored(map_texts(
        keyed_text(benchmark, item_col, item_text_col), functools.partial(_item_windows, window),
        f"item {id_type(benchmark, item_col)}, words array<bigint>")
        .filter("item IS NOT NULL").selectExpr("CAST(item AS string) AS item", "words").distinct(), "windows")
    blocks = windows.count() // block_windows + 1
    schema = (f"doc_id {id_type(docs, id_col)}, text_key bigint, n_words bigint, "
              "spans array<struct<start: bigint, end: bigint>>, items array<string>")

    def scan(number: int, whole: bool) -> DataFrame:
        mine = windows.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == number).toArrow()
        shared = spark.sparkContext.broadcast(Block.build(mine, window))
        return map_texts(keyed_text(docs, id_col, text_col, whole), functools.partial(_scan, shared),
                         schema + row_type(docs, whole))

    found = scan(0, whole)
    if blocks > 1:
        more = functools.reduce(DataFrame.union, [scan(k, False).filter("size(spans) > 0") for k in range(1, blocks)])
        more = more.distinct().groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
            F.flatten(F.collect_list("spans")).alias("_spans"), F.flatten(F.collect_list("items")).alias("_items"))
        found = (found.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
                 .withColumn("spans", F.concat("spans", F.coalesce("_spans", F.expr("slice(spans, 1, 0)"))))
                 .withColumn("items", F.concat("items", F.coalesce("_items", F.expr("slice(items, 1, 0)")))))
    return found.select("doc_id", "n_words", F.expr(_COVERED).alias("n_hit"), "spans",
                        F.array_sort(F.array_distinct("items")).alias("items"), *["row"] * whole)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return find_contamination(docs, benchmark, whole=True).filter("n_hit = 0").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages, and the items they come from."""
    found = find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
