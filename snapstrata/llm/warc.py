"""Write and read WARC archives using a chunked record table.

Payloads are split into rows of ``(record_id, chunk_number, data)``, so no shuffle, Arrow batch or
Python object ever holds a whole oversized record. Tasks stream the files through ``pyarrow.fs``,
which supports shared mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    raise_error,
    regexp_replace,
    regexp_substr,
    sequence,
    sha1,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from snapstrata.llm.batches import SLICE_BYTES, byte_ranges
from snapstrata.llm.warc_format import CorruptArchiveError, read_records, write_record
from snapstrata.operators.joins import lookup_join
from snapstrata.session import materialize
from snapstrata.sources.files import Folder

CHUNK_BYTES = 1 << 16
PAGE_ID_HEADER = "X-Page-ID"
_ROW_OVERHEAD = 2048
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "error": pa.string(),
    }
)
# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_records(
    pages_df: DataFrame, fetched_at: datetime, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Build the record and chunk tables for ``write_archives`` from ``(page_id, url, html)`` rows.

    Among pages with identical payloads, the largest id becomes the response record and the rest become
    revisit records. Null html becomes an empty payload, a null url becomes ``about:blank``, a null id
    sorts lowest, and duplicate rows produce one record. Other columns are ignored.
    """
    payloads_df = pages_df.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    payloads_df = payloads_df.withColumn("digest", sha1("payload")).withColumn(
        "record_id", _record_id("page_id", "url", "digest")
    )
    metadata_df = payloads_df.select(
        "record_id",
        "page_id",
        "url",
        "digest",
        length("payload").cast("long").alias("size"),
    )
    metadata_df = materialize(metadata_df.distinct(), "record-heads")
    originals_df = metadata_df.groupBy("digest").agg(
        F.max(struct("page_id", "record_id", "url")).alias("original")
    )

    is_revisit = col("record_id") != col("original.record_id")
    warc_date = lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("digest"))),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records_df = lookup_join(metadata_df, originals_df, "digest", "inner").select(
        "record_id",
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(http_head), col("size").cast("string"), lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        when(is_revisit, 0).otherwise(col("size")).alias("size"),
    )
    return records_df, split_payloads(payloads_df, chunk_bytes)


def split_payloads(payloads_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``(record_id, payload)`` rows into a chunk table. Empty or null payloads produce no chunks."""
    last_chunk = expr(f"(length(payload) - 1) DIV {chunk_bytes}")
    exploded_df = payloads_df.where("length(payload) > 0").withColumn(
        "chunk_number", explode(sequence(lit(0), last_chunk))
    )
    data = substring(
        "payload", (col("chunk_number") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return exploded_df.select("record_id", "chunk_number", data.alias("data"))


def write_archives(
    records: DataFrame,
    chunks_df: DataFrame,
    output_dir: str,
    max_file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write ``.warc.gz`` files to a shared ``output_dir`` and return their ``path``, ``records`` and ``bytes``.

    ``records`` has ``record_id``, a map of ``headers``, the ``http_head`` preceding the payload, and the
    payload's ``size``. Duplicate chunks and chunks of zero-size records are skipped. Each task attempt
    uses new file names, and only files from successful attempts are returned. Use the returned manifest
    instead of listing the directory, which may contain orphaned files from lost executors.
    """
    uri = Folder(records.sparkSession, output_dir).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in byte_ranges(batch["data"])
            for row in batch[row_slice].to_pylist()
        )
        record_groups = (record for _, record in groupby(rows, itemgetter("record_id")))
        for first in record_groups:
            yield pa.RecordBatch.from_pylist(
                [_write_file(chain([first], record_groups), uri, max_file_bytes, level)]
            )

    header_lines = expr(
        "transform(map_entries(headers), field -> field.key || ': ' || field.value)"
    )
    metadata_df = records.select(
        "record_id", array_compact(header_lines).alias("fields"), "http_head", "size"
    )
    joined_df = metadata_df.repartition("record_id").join(
        chunks_df.repartition("record_id"), "record_id", "left"
    )
    sorted_df = joined_df.sortWithinPartitions("record_id", "chunk_number")
    return materialize(
        sorted_df.mapInArrow(write_partition, "path string, records long, bytes long"),
        "archive-list",
    )


def read_archives(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives in the ``path`` column of ``files_df`` into a chunk table.

    Returns:
        ``path``, ``record_id``, ``chunk_number`` and ``data``; the cumulative payload size ``bytes_so_far``
        and base32 SHA-1 ``digest_so_far``; and ``is_last``. A record's last chunk also has its ``headers``,
        keyed by lowercase name, and ``http_head``. An empty payload produces one empty chunk.
        A corrupt or truncated file ends with a row containing only its path and an ``error``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            row for path in paths for row in _read_file(path, chunk_bytes)
        )

    paths_df = files_df.select("path").dropna()
    return paths_df.repartitionByRange(max(paths_df.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def summarize_archived_pages(chunks_df: DataFrame) -> DataFrame:
    """Summarize each archived page in ``chunks_df``, failing on a corrupt archive or a digest mismatch.

    Returns:
        ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``. A revisit
        record takes its size and digest from the referenced response, whose page id is in ``refers_to``.
    """
    get_header = col("headers").getItem
    declared_digest = regexp_substr(
        get_header("warc-payload-digest"), lit("(?<=^sha1:)[A-Z2-7]{32}$")
    )
    is_mismatch = (get_header("warc-type") == "response") & (
        declared_digest != col("digest_so_far")
    )
    error_message = coalesce(
        "error", when(is_mismatch, concat(lit("wrong digest of "), "record_id"))
    )
    raise_expr = raise_error(concat_ws(": ", "path", error_message))
    records_df = chunks_df.where(
        when(error_message.isNull(), col("is_last")).otherwise(raise_expr)
    ).select(
        get_header(PAGE_ID_HEADER.lower()).try_cast("long").alias("page_id"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        coalesce(get_header("warc-refers-to"), "record_id").alias("response_id"),
        get_header("warc-target-uri").alias("url"),
    )
    records_df = materialize(records_df, "archived-records")
    responses_df = records_df.where("record_type = 'response'")
    targets_df = responses_df.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = lookup_join(revisits_df, targets_df, "response_id").unionByName(
        responses_df, allowMissingColumns=True
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    md5_hex = md5(concat_ws(" ", *columns))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: Column) -> Column:
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_file(
    records: Iterable[Iterator[dict]], output_dir: str, max_bytes: int, level: int
) -> dict:
    """Write records, each an iterator of chunk rows, to a new archive until it reaches ``max_bytes``."""
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    record_count = 0
    fs, fs_path = _resolve_file_system(output_dir)
    fs.create_dir(fs_path)
    with fs.open_output_stream(
        f"{fs_path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as out:
        for record_count, rows in enumerate(records, start=1):
            first_row = next(rows)
            chunk_groups = (
                groupby(chain([first_row], rows), itemgetter("chunk_number"))
                if first_row["size"]
                else ()
            )
            chunks = (next(duplicates)["data"] for _, duplicates in chunk_groups)
            fields = [f"WARC-Record-ID: {first_row['record_id']}", *first_row["fields"]]
            write_record(
                out, fields, first_row["http_head"], first_row["size"], chunks, level
            )
            if out.tell() >= max_bytes:
                break
        return {
            "path": f"{output_dir.rstrip('/')}/{file_name}",
            "records": record_count,
            "bytes": out.tell(),
        }


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = _resolve_file_system(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 1 << 20
    ) as stream:
        try:
            for row in read_records(
                gzip.open(stream) if path.endswith(".gz") else stream, chunk_bytes
            ):
                yield {"path": path, **row}
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield {"path": path, "error": str(exc)}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row.get("data", b"")) + _ROW_OVERHEAD
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
