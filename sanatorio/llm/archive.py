"""Web archives packaged as ZIP files: writing, and reading single records in place.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj`` (a line per record with its place), both stored
without ZIP compression.  A reader therefore needs only the directory at the
package's end, the index and the wanted byte ranges.
"""

from __future__ import annotations

import functools
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, read, stored
from sanatorio.session import scratch_path

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 26
MIN_REVISIT_BYTES = 1000
SALTS = 16
DATE = "2024-01-01T00:00:00Z"


def _record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit has the response's HTTP header but no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>",
              "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%"), "WARC-Date": DATE,
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _written(folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write packages of about ``archive_bytes`` and name each; a retried task writes new files."""
    files, root = fs.FileSystem.from_uri(folder)
    rows = (row for batch in batches for part in range(0, batch.num_rows, 500)
            for row in batch.slice(part, 500).to_pylist())
    row = next(rows, None)
    while row is not None:
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                while row is not None and at < archive_bytes:
                    member = gzip.compress(_record(row["page"], row["url"], row["payload"], row["digest"],
                                                   row["refers_to"]), 5, mtime=0)
                    records.write(member)
                    index.append(f"page:{row['page']} {DATE} " + json.dumps({"offset": at, "length": len(member)}))
                    at += len(member)
                    row = next(rows, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record and return the packages' paths.

    Of pages with equal payloads of at least 1000 bytes only the one with the
    largest id keeps its payload; the others refer to it.  A null page is an
    empty payload.  Rows that repeat id and payload are records of their own.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    payload = F.encode(F.coalesce(F.col(f"`{html_col}`"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(f"`{id_col}`").alias("page"), F.coalesce(F.col(f"`{url_col}`"), F.lit("")).alias("url"),
                        payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "key": F.unhex(F.sha2("payload", 256))})
    # Only payloads that occur again are joined back; a salt spreads one that very many pages share.
    again = (rows.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("key")
             .agg(F.max("page").alias("original"), F.count("*").alias("n")).filter("n > 1")
             .select(F.col("key").alias("_key"), "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page"), F.lit(SALTS)))
    rows = rows.join(again, (F.col("key") == F.col("_key")) & (F.col("salt") == F.col("_salt")), "left")
    refers = F.when(F.col("original") > F.col("page"), F.col("original").cast("string"))
    rows = rows.select(F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", "payload", "digest",
                       refers.alias("refers_to"))
    return stored(rows.mapInArrow(functools.partial(_written, folder, archive_bytes), "path string"), "archive-paths")


class Package:
    """A ZIP file's stored members, read by byte range."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        tail_at = max(0, size - 65_557 - 20)
        tail = self.range(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("no ZIP directory found")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
            record = self.range(struct.unpack_from("<Q", tail, end - 12)[0], 56)
            entries, length, start = struct.unpack_from("<QQQ", record, 32)
        self.members: dict[str, tuple[int, int]] = {}
        directory, at = self.range(start, length), 0
        for _ in range(entries):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_size].decode()
            extra, wide = directory[at + 46 + name_size:at + 46 + name_size + extra_size], b""
            while len(extra) >= 4:
                kind, n = struct.unpack_from("<HH", extra)
                wide, extra = extra[4:4 + n] if kind == 1 else wide, extra[4 + n:]
            # The ZIP64 field holds, in this order, only the values that did not fit.
            values = []
            for value in (full, packed, header):
                if value == 0xFFFFFFFF:
                    value, wide = struct.unpack_from("<Q", wide)[0], wide[8:]
                values.append(value)
            if method != zipfile.ZIP_STORED:
                raise ValueError(f"{name} is compressed and can't be read in place")
            self.members[name] = values[2], values[0]
            at += 46 + name_size + extra_size + note_size

    def range(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    @functools.cache
    def _data(self, member: str) -> int:
        header = self.members[member][0]
        return header + 30 + sum(struct.unpack("<HH", self.range(header + 26, 4)))

    def read(self, member: str, start: int = 0, length: int | None = None) -> bytes:
        return self.range(self._data(member) + start, self.members[member][1] - start if length is None else length)


def parse_record(record: bytes) -> dict:
    """A record's page, kind, payload and what it refers to."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    full = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    out = {"page": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
           "payload_bytes": int(full["Content-Length"]), "payload_digest": fields["WARC-Payload-Digest"][len("sha1:"):],
           "payload": payload if fields["WARC-Type"] == "response" else None}
    if out["payload"] is not None and hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        raise ValueError(f"payload of page {out['page']} differs from its digest")
    return out


_SCHEMA = pa.schema([("page", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _records(payloads: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        files, name = fs.FileSystem.from_uri(path)
        with files.open_input_file(name) as file:
            package, rows, held = Package(file), [], 0
            for line in package.read(INDEX).decode().splitlines():
                place = json.loads(line.split(" ", 2)[2])
                rows.append(parse_record(gzip.decompress(package.read(RECORDS, place["offset"], place["length"]))))
                held += rows[-1]["payload_bytes"]
                if not payloads:
                    rows[-1]["payload"] = None
                if len(rows) == 1000 or held > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages in the column ``path``, one row each."""
    tasks = max(1, min(paths.count(), 4 * paths.sparkSession.sparkContext.defaultParallelism))
    return paths.repartition(tasks).mapInArrow(
        functools.partial(_records, payloads), "page string, record_type string, refers_to string, "
        "payload_bytes bigint, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages, read the archives back and list each page's record."""
    pages = read(spark, folder, "pages")
    kind = id_type(pages, "page_id")
    records = read_archives(write_archives(pages, scratch_path(spark, "archives")), payloads=False)
    return records.selectExpr(f"try_cast(page AS {kind}) AS page_id", "payload_bytes", "payload_digest", "record_type",
                              f"try_cast(refers_to AS {kind}) AS refers_to")
