"""Packing tokenised documents into sequences of fixed length by minimum bin slack."""

from __future__ import annotations

import base64
import functools
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, stored

CAPACITY = 2048
END_ID = 0
RANK_GROUP_ROWS = 50_000
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def encoder(tokenizer_dir: str | None) -> tiktoken.Encoding:
    """The public byte-level vocabulary; strings of special tokens are ordinary text to it."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _pieces(tokenizer_dir: str | None, capacity: int, keep_ids: bool, batch: pa.RecordBatch) -> dict:
    encode = encoder(tokenizer_dir).encode_ordinary
    rows, piece, start, length, crc, kept = [], [], [], [], [], []
    for row, text in enumerate(batch.column("text").to_pylist()):
        ids = np.array([*encode(text or ""), END_ID], "<u4")
        at, number = 0, 0
        while at < len(ids):
            end = at + ((len(ids) - at) % capacity or capacity)
            rows.append(row)
            piece.append(number)
            start.append(at)
            length.append(end - at)
            crc.append(zlib.crc32(ids[at:end].tobytes()))
            if keep_ids:
                kept.append(ids[at:end].astype(np.int32))
            at, number = end, number + 1
    out = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
           "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
           "ids_crc32": pa.array(crc, pa.int64())}
    return out | ({"ids": pa.array(kept, pa.list_(pa.int32()))} if keep_ids else {})


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                 keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, end it with one end token and cut what exceeds ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``.
    """
    schema = (f"doc_id {id_type(docs, id_col)}, piece int, start bigint, length bigint, ids_crc32 bigint"
              + ", ids array<int>" * keep_ids)
    return map_texts(keyed_text(docs, id_col, text_col),
                     functools.partial(_pieces, tokenizer_dir, capacity, keep_ids), schema)


def fullest(available: dict[int, int], room: int) -> list[int]:
    """The lengths, each at most as often as available, whose sum comes closest to ``room`` from below.

    Bit t of ``sums`` says that some combination adds up to t.
    """
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in available if x <= room), reverse=True):
        steps.append((length, sums))
        left, part = min(available[length], room // length), 1
        while left:
            part = min(part, left)
            sums |= (sums << (part * length)) & mask
            left, part = left - part, part * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def minimum_slack(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Bins as (how many alike, lengths in each).

    Each bin takes the longest length left and the combination that fills the
    rest best; it is used for as many bins as the counts allow before the
    next search.  Every search so uses up a length, and their number depends
    on ``capacity``, not on how many pieces there are.
    """
    left, bins = {k: v for k, v in counts.items() if v > 0}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest({k: v for k, v in rest.items() if v}, capacity - longest)]
        use = {k: chosen.count(k) for k in chosen}
        times = min(left[k] // n for k, n in use.items())
        bins.append((times, chosen))
        for k, n in use.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    The bins are planned from the number of pieces of each length, a table of
    at most ``capacity`` rows.  Pieces then take the planned places by their
    position among those of equal length.  ``pieces`` is read twice, so it
    should be a stored table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    used, places, first = dict.fromkeys(counts, 0), [], 0
    for times, lengths in minimum_slack(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + times, first - used[length], offset))
            used[length] += times
            offset += length
        first += times
    plan = spark.createDataFrame(places, "_length bigint, _from bigint, _to bigint, _shift bigint, offset bigint")

    salts = max(counts.values(), default=0) // RANK_GROUP_ROWS + 1
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    sizes = salted.groupBy(F.col("length").alias("_length"), F.col("_salt").alias("_part")).count()
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (salted.withColumn("_rank", F.row_number().over(within))
              .join(sizes, (F.col("length") == F.col("_length")) & (F.col("_salt") == F.col("_part")))
              .withColumn("_rank", F.col("_rank") - 1 + F.col("_before")).drop("_length", "_part", "_before"))
    # The plan's size depends on the capacity alone.
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                         & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(*pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                   keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them into as few sequences of ``capacity`` tokens as possible.

    A null or empty text is the end token alone.  Repeated rows are packed
    once each.  An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_dir, capacity, keep_ids, id_col, text_col), "pieces")
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document of the corpus in training sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"))
