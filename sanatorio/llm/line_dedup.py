"""Removing runs of lines that stand earlier in the corpus."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, keyed_text, map_texts, read, row_type, stored
from sanatorio.llm.winnowing import window_minima
from sanatorio.llm.words import NON_SPACE, Words, byte_class, column_bytes, mix, rolling, signed

# A repeated run is deleted from so many lines on, or from so many words on if it has fewer lines.
MIN_LINES = 3
MIN_WORDS = 20
_IN_LINE = ~byte_class(b"\n")


class Lines(Words):
    """The lines of some texts that hold more than white space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        super().__init__(data, offsets, _IN_LINE)
        filled = np.concatenate(([0], np.cumsum(NON_SPACE[data], dtype=np.int64)))
        keep = filled[self.ends] > filled[self.starts]
        self.starts, self.ends, self.hashes = self.starts[keep], self.ends[keep], self.hashes[keep]
        self.first = np.searchsorted(self.starts, offsets)


def _word_sums(lines: Lines) -> np.ndarray:
    """Words before each line, and in the end all of them; words are parted by white space."""
    begins = NON_SPACE[lines.data]
    begins[1:] &= ~begins[:-1]
    # A text's first word begins there, whatever the text before it ends in.
    heads = lines.offsets[:-1][lines.offsets[:-1] < len(begins)]
    begins[heads] = NON_SPACE[lines.data[heads]]
    before = np.concatenate(([0], np.cumsum(begins, dtype=np.int64)))
    return np.concatenate(([0], np.cumsum(before[lines.ends] - before[lines.starts])))


def _runs(min_lines: int, min_words: int, batch: pa.RecordBatch) -> dict | None:
    """Per fingerprint line, the hashes of all runs of one length around it that chose it.

    A run has ``min_lines`` lines, or fewer with ``min_words`` words.  Runs
    that shorter ones cover whole are left out.  A run is named by its first
    line times ``min_lines`` plus its number of further lines.
    """
    lines = Lines(*column_bytes(batch.column("text")))
    words = _word_sums(lines)
    parts = []
    for size in range(1, min_lines + 1):
        starts, anchors = window_minima(lines.hashes, lines.first, size)
        enough = (size == min_lines) | (words[starts + size] - words[starts] >= min_words)
        covered = (size > 1) & (np.minimum(words[starts + size - 1] - words[starts],
                                           words[starts + size] - words[starts + 1]) >= min_words)
        starts, anchors = starts[enough & ~covered], anchors[enough & ~covered]
        parts.append((starts, anchors, rolling(lines.hashes, size)[starts], np.full(len(starts), size)))
    starts, anchors, runs, sizes = map(np.concatenate, zip(*parts))
    if not len(starts):
        return None
    new = np.flatnonzero(np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(starts) != 1) | (np.diff(sizes) != 0))))
    text = np.searchsorted(lines.first, anchors[new], "right") - 1
    return {"doc_id": batch.column("doc_id").take(pa.array(text)),
            "fingerprint": signed(mix(lines.hashes[anchors[new]] ^ sizes[new].astype(np.uint64))),
            "start": (starts[new] - lines.first[text]) * min_lines + sizes[new] - 1,
            "runs": pa.ListArray.from_arrays(pa.array(np.append(new, len(starts)), pa.int32()), pa.array(signed(runs)))}


def _cut(min_lines: int, batch: pa.RecordBatch) -> dict:
    """The texts without their repeated runs; a removed line takes its line break along."""
    data, offsets = column_bytes(batch.column("text"))
    lines = Lines(data, offsets)
    texts = batch.column("text").to_pylist()
    removed = np.zeros(len(texts), np.int64)
    for i, starts in enumerate(batch.column("starts").to_pylist()):
        if not starts:
            continue
        gone = sorted({run // min_lines + k for run in starts for k in range(run % min_lines + 1)})
        removed[i] = len(gone)
        whole, base, kept, at = data[offsets[i]:offsets[i + 1]].tobytes(), offsets[i], [], 0
        for line in gone:
            a, z = lines.starts[lines.first[i] + line] - base, lines.ends[lines.first[i] + line] - base
            kept.append(whole[at:a])
            at = min(z + 1, len(whole))
        texts[i] = b"".join([*kept, whole[at:]]).decode()
    return {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "n_lines": lines.counts, "n_removed": removed}


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, whole: bool = False,
                        id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every run of lines that occurs earlier, in order of id and place.

    A run has at least ``min_lines`` lines or at least ``min_words`` words, so
    long lines go alone and short common ones stay.  Blank lines don't count
    and don't break a run.  Each shortest run picks one line as its
    fingerprint; only runs whose fingerprint occurs again are compared, and
    neighbouring runs extend a match both ways.  The
    first occurrence always stays, also of what one text repeats.  Rows that
    repeat an id are taken for one text.  Null and empty texts stay as they
    are.  Gives ``doc_id``, ``text`` and the numbers of lines and of removed
    lines; ``whole`` adds the row before removal.
    """
    kind = id_type(docs, id_col)
    runs = stored(map_texts(keyed_text(docs, id_col, text_col), functools.partial(_runs, min_lines, min_words),
                            f"doc_id {kind}, fingerprint bigint, start bigint, runs array<bigint>"), "line-runs")
    again = runs.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").select("fingerprint")
    placed = runs.join(again, "fingerprint").select("doc_id", "start", F.posexplode("runs").alias("k", "run"))
    placed = stored(placed.select("run", F.struct("doc_id", (F.col("start") + F.col("k") * min_lines).alias("at")).alias("place")), "repeated-runs")
    earliest = placed.groupBy("run").agg(F.min("place").alias("earliest"), F.max("place").alias("last")).filter("earliest < last")
    later = (placed.join(earliest, "run").filter("place > earliest").groupBy(F.col("place.doc_id").alias("_id"))
             .agg(F.collect_set("place.at").alias("starts")))
    texts = keyed_text(docs, id_col, text_col, whole)
    marked = texts.join(later, texts["doc_id"] == later["_id"], "left").drop("_id")
    return map_texts(marked, functools.partial(_cut, min_lines),
                     f"doc_id {kind}, text string, n_lines bigint, n_removed bigint" + row_type(docs, whole))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated runs deleted; those of which nothing is left are dropped."""
    cut = drop_repeated_lines(docs, whole=True).filter("n_removed = 0 OR n_removed < n_lines")
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*[F.when(F.col("n_removed") > 0, columns[c]).otherwise(F.col(f"row.`{c}`")).alias(c)
                        if c in columns else F.col(f"row.`{c}`") for c in docs.columns])


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines and runs of lines that an earlier one holds."""
    return drop_repeated_lines(read(spark, folder, "documents"))
