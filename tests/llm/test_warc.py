"""Round-trip tests for writing and reading WARC archives. The corrupt archives are synthetic test data."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from datetime import UTC, datetime
from itertools import repeat
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from snapstrata.llm.warc import (
    summarize_archived_pages,
    build_page_records,
    read_archives,
    write_archives,
)
from snapstrata.llm.warc_format import read_records, write_record
from snapstrata.sources.literal import literal_rows
from tests.support import values

LONG_TEXT = "é😀\r\n\r\nWARC/1.1\r\n" * 500
PAGES = [
    (1, "http://a.example.org/", LONG_TEXT),
    (5, "http://b.example.org/\r\nWARC-Type: forged", LONG_TEXT),
    (None, "http://c.example.org/", LONG_TEXT),
    (2, None, None),
    (3, "http://d.example.org/ü", ""),
    *[(4, "http://e.example.org/", "x" * 1000)] * 2,
]
RESOURCE_RECORD = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive(spark, output_dir, rows, **options):
    pages = literal_rows(
        spark, rows, "page_id long, url string, html string"
    ).selectExpr("*", "0 AS digest")
    records, chunks = build_page_records(
        pages, datetime(2026, 3, 1, tzinfo=UTC), chunk_bytes=500
    )
    return write_archives(records, chunks, str(output_dir), **options)


def test_largest_id_among_duplicate_payloads_becomes_response_record(spark, tmp_path):
    files = archive(spark, tmp_path, PAGES, max_file_bytes=1)
    assert values(files, "records") == [(1,)] * 6
    long_summary, empty_summary = (
        (len(payload), digest(payload)) for payload in (LONG_TEXT.encode(), b"")
    )
    assert values(summarize_archived_pages(read_archives(files)).drop("url")) == [
        (None, *long_summary, "revisit", 5),
        (1, *long_summary, "revisit", 5),
        (2, *empty_summary, "revisit", 3),
        (3, *empty_summary, "response", None),
        (4, 1000, digest(b"x" * 1000), "response", None),
        (5, *long_summary, "response", None),
    ]
    for (uri,) in values(files, "path"):
        header, _, body = gzip.decompress(
            (tmp_path / Path(uri).name).read_bytes()
        ).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        ) and body.endswith(b"\r\n\r\n")


def test_chunks_have_running_digests_and_reassemble_into_payloads(spark, tmp_path):
    payloads = defaultdict(bytes)
    for row in (
        read_archives(archive(spark, tmp_path, PAGES), chunk_bytes=250)
        .orderBy("chunk_number")
        .collect()
    ):
        payloads[row.record_id] += row.data
        assert len(row.data) <= 250
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(payloads[row.record_id]),
            digest(payloads[row.record_id]),
        )
    assert sorted(payloads.values()) == [*[b""] * 4, b"x" * 1000, LONG_TEXT.encode()]


def test_empty_input_writes_no_files(spark, tmp_path):
    assert summarize_archived_pages(
        read_archives(archive(spark, tmp_path, []))
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_corrupt_archive_yields_preceding_records_and_reports_error(spark, tmp_path):
    contents = {
        "cut.warc": RESOURCE_RECORD + RESOURCE_RECORD[:-6],
        "cut.warc.gz": gzip.compress(RESOURCE_RECORD)
        + gzip.compress(RESOURCE_RECORD)[:-30],
        "noise.warc": RESOURCE_RECORD + b"noise",
        "whole.warc.gz": gzip.compress(RESOURCE_RECORD),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    chunks = read_archives(
        literal_rows(
            spark, [(str(tmp_path / name),) for name in contents], "path string"
        )
    )
    assert (
        values(chunks.filter("is_last"), "record_id", "data")
        == [("<urn:x>", b"hello")] * 4
    )
    assert [
        Path(path).name for (path,) in values(chunks.dropna(subset="error"), "path")
    ] == list(contents)[:3]
    with pytest.raises(PySparkException, match="warc"):
        summarize_archived_pages(chunks)


def test_large_record_is_streamed_with_bounded_memory():
    chunk, buffer = bytes(1 << 16), io.BytesIO()
    tracemalloc.start()
    write_record(
        buffer,
        ["WARC-Type: resource"],
        b"",
        1000 * len(chunk),
        repeat(chunk, 1000),
        level=1,
    )
    bytes_read = max(
        row["bytes_so_far"]
        for row in read_records(gzip.open(io.BytesIO(buffer.getvalue())), len(chunk))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 1000 * len(chunk) > 20 * peak_bytes
