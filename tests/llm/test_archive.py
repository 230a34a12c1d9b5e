"""Archive packages: exact round trips, and directories as the standard library writes them."""

from __future__ import annotations

import hashlib
import zipfile

import pyarrow as pa
import pytest

from sanatorio.llm.archive import Package, read_archives, write_archives

PAGES = [(1, "http://a.example/é x", "<p>one</p>"), (2, None, None), (3, "u", "long" * 300), (4, "u", "long" * 300),
         (9, "u", "ñ" * 600), (5, "u", "ñ" * 600), (6, "u", "short"), (7, "u", "short"), (7, "u", "short"), (8, "u", ""),
         (10, "u\r\nWARC-Type: x", "a\r\n\r\nb" * 9)]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    paths = write_archives(pages, str(tmp_path / "out"), archive_bytes=300)
    assert paths.count() > 3
    got = sorted(((int(r.page), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
                  for r in read_archives(paths).collect()), key=str)
    again = {3: 4, 5: 9}
    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        kind = "revisit" if page in again else "response"
        want.append((page, kind, str(again[page]) if page in again else None, len(payload),
                     hashlib.sha1(payload).hexdigest(), None if page in again else payload))
    assert got == sorted(want, key=str)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "out"))).count() == 0


def test_directory_with_wide_fields_and_note(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as made:
        with made.open("first", "w", force_zip64=True) as member:
            member.write(b"0123456789")
        made.writestr("second", b"abc")
        made.comment = b"a note"
    with pa.OSFile(str(path)) as file:
        package = Package(file)
        assert package.read("first", 3, 4) == b"3456" and package.read("second") == b"abc"


def test_compressed_member_is_refused(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as made:
        made.writestr("x", b"abc" * 100)
    with pa.OSFile(str(path)) as file, pytest.raises(ValueError):
        Package(file)
