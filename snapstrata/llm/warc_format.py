"""Read and write WARC 1.1 records on a byte stream, holding at most one payload chunk in memory."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


def write_record(
    out: BinaryIO,
    fields: Sequence[str],
    http_head: bytes,
    size: int,
    chunks: Iterable[bytes],
    level: int,
) -> None:
    """Append a record with a payload of ``size`` bytes as a separate gzip member, so that readers can seek to it.

    ``fields`` are the header lines, excluding Content-Length. Embedded line breaks are percent-encoded.
    """
    lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    lines.append(f"Content-Length: {len(http_head) + size}")
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    out.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
        )
    )
    for chunk in chunks:
        size -= len(chunk)
        out.write(compressor.compress(chunk))
    if size:
        raise ValueError(
            f"the chunks do not add up to the size of the record with {fields[0]}"
        )
    out.write(compressor.compress(_LINE_END * 2) + compressor.flush())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one row per chunk of each record. See ``warc.read_archives`` for the schema."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"expected the start of a record, found {line[:40]!r}"
            )
        headers = _parse_header_fields(_read_header(stream, _MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no usable Content-Length")
        content_length = int(headers["content-length"])
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head = (
            _read_header(stream, min(content_length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        for row in _read_chunks(stream, content_length - len(http_head), chunk_bytes):
            metadata = (
                {"headers": headers, "http_head": http_head} if row["is_last"] else {}
            )
            yield {"record_id": headers.get("warc-record-id"), **row, **metadata}


def _read_chunks(stream: BinaryIO, size: int, chunk_bytes: int) -> Iterator[dict]:
    digest = hashlib.sha1()
    for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise CorruptArchiveError("the archive ends inside a record")
        digest.update(data)
        cumulative_fields = {
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        yield {
            "chunk_number": chunk_number,
            "data": data,
            **cumulative_fields,
            "is_last": end == size,
        }


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read through the first empty line, up to a maximum of ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (_LINE_END, b"\n"):
            break
    return b"".join(lines)


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }
