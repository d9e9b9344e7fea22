"""Two binary formats for change data capture (CDC) messages, and their decoders.

Each decoder parses the binary ``value`` column and adds two columns. ``change`` is a struct of the
entity's columns, ``_sequence`` and ``_is_deleted``; a higher ``_sequence`` means a later change.
``reason`` holds the rejection reason, or null if the message is valid.

Framed JSON:

    byte 1      format version, 1
    byte 2      operation: U for an upsert, D for a delete
    bytes 3-6   CRC-32 of the body, big-endian
    bytes 7+    body: a UTF-8 JSON object with the entity's columns, row_id and load_ts

Protobuf:

    field 1     operation: 1 for an upsert, 2 for a delete
    field 2     change_seq, the change's sequence number in the source
    field 3     the row, whose field n is the entity's n-th column
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    crc32,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    lpad,
    struct,
    substr,
    substring,
    to_json,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from snapstrata.entity import Entity
from snapstrata.functions.columns import quoted, schema_ddl
from snapstrata.names import (
    LOAD_TS,
    NULL_KEY,
    REASON,
    ROW_ID,
    LOAD_METADATA_COLUMNS,
    UPDATED_AT,
)
from snapstrata.sources.protobuf_wire import DELIMITED, VARINT, read_fields, read_row

# Source metadata and payload columns, named to match Spark's Kafka source.
MESSAGE_COLUMNS = {
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "value": "binary",
}
SEQUENCE, IS_DELETED = "_sequence", "_is_deleted"

_UPSERT_HEADER = b"\x01U"
_DELETE_HEADER = b"\x01D"
_UPSERT_OPERATION, _DELETE_OPERATION = 1, 2
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}


def encode_change(entity: Entity, is_delete: Column) -> Column:
    """Encode a row's entity columns, ``row_id`` and ``load_ts`` as a framed JSON message."""
    body = to_json(struct(ROW_ID, LOAD_TS, *entity.columns), _WRITE_OPTIONS).cast(
        "binary"
    )
    return concat(
        when(is_delete, _DELETE_HEADER).otherwise(_UPSERT_HEADER), _checksum(body), body
    )


def decode_json(messages: DataFrame, entity: Entity) -> DataFrame:
    """Decode framed JSON. Fields that the entity does not declare are ignored, and missing ones are null."""
    header = substring("value", 1, 2)
    checksum = substring("value", 3, 4)
    body = substr("value", lit(7))
    schema = schema_ddl(
        {**LOAD_METADATA_COLUMNS, **entity.columns, "_corrupt": "string"}
    )
    reason = (
        when(
            header.isNull() | ((header != _UPSERT_HEADER) & (header != _DELETE_HEADER)),
            "bad_header",
        )
        .when(checksum != _checksum(body), "bad_checksum")
        .when(
            isnotnull("change._corrupt") | _has_null_field(LOAD_METADATA_COLUMNS),
            "bad_body",
        )
        .when(_has_null_field(entity.key), NULL_KEY)
    )
    sequence = expr(
        f"struct(change.{LOAD_TS} AS {UPDATED_AT}, ~change.{ROW_ID} AS earliness_in_load)"
    )
    parsed_df = messages.withColumn(
        "change", from_json(body.cast("string"), schema, _READ_OPTIONS)
    )
    return parsed_df.withColumns(
        {
            REASON: reason,
            "change": _change_struct(entity, sequence, header == _DELETE_HEADER),
        }
    )


def decode_protobuf(messages: DataFrame, entity: Entity) -> DataFrame:
    """Decode Protobuf. Unknown fields are ignored, and missing ones are null."""
    schema = StructType.fromDDL(
        schema_ddl({"_operation": "bigint", SEQUENCE: "bigint", **entity.columns})
    )
    data_types = list(entity.columns.values())
    arrow_type = to_arrow_type(schema)

    def parse_message(message: bytes) -> tuple | None:
        try:
            fields = list(read_fields(message))
            row = read_row(
                (value for tag, value in fields if tag == (3, DELIMITED)), data_types
            )
        except ValueError:
            return None
        return dict(fields).get((1, VARINT)), dict(fields).get((2, VARINT)), *row

    @arrow_udf(schema)
    def decode_changes(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if value is None else parse_message(value)
                for value in values.to_pylist()
            ],
            arrow_type,
        )

    operation = zeroifnull("change._operation")
    reason = (
        when(isnull("change"), "undecodable")
        .when(~operation.isin(_UPSERT_OPERATION, _DELETE_OPERATION), "bad_operation")
        .when(_has_null_field([SEQUENCE]), "no_sequence")
        .when(_has_null_field(entity.key), NULL_KEY)
    )
    change = _change_struct(
        entity,
        struct(col("change")[SEQUENCE].alias("change_seq")),
        operation == _DELETE_OPERATION,
    )
    return messages.withColumn("change", decode_changes("value")).withColumns(
        {REASON: reason, "change": change}
    )


def _change_struct(entity: Entity, sequence: Column, is_deleted: Column) -> Column:
    columns = (col("change")[name].alias(name) for name in entity.columns)
    return struct(*columns, sequence.alias(SEQUENCE), is_deleted.alias(IS_DELETED))


def _has_null_field(field_names: Iterable[str]) -> Column:
    return expr(" OR ".join(f"change.{quoted(name)} IS NULL" for name in field_names))


def _checksum(body: Column) -> Column:
    return unhex(lpad(F.hex(crc32(body)), 8, "0"))
