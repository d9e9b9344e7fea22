"""A wire format parser for flat Protobuf messages.

Spark's ``from_protobuf`` requires a package that is not in the default installation. This module is
pickled by value and shipped with each job, so executors do not need the library installed.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5
WIRE_TYPES = {
    "int": VARINT,
    "bigint": VARINT,
    "date": VARINT,
    "double": FIXED64,
    "string": DELIMITED,
}
_FIXED_SIZES = {FIXED64: 8, FIXED32: 4}


def read_fields(message: bytes) -> Iterator[tuple[tuple[int, int], int | bytes]]:
    """Yield ``((field_number, wire_type), raw_value)`` per field. Raise ``ValueError`` on a malformed message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if field_number == 0 or wire_type not in (VARINT, DELIMITED, *_FIXED_SIZES):
            raise ValueError(f"no field has the tag {tag}")
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, start = (
                _read_varint(message, offset)
                if wire_type == DELIMITED
                else (_FIXED_SIZES[wire_type], offset)
            )
            if not 0 <= size <= len(message) - start:
                raise ValueError("a field is cut off")
            value = message[start : start + size]
            offset = start + size
        yield (field_number, wire_type), value


def read_row(fragments: Iterable[bytes], types: Sequence[str]) -> list:
    """Merge message ``fragments`` and decode fields 1..n as ``types``. Raise ``ValueError`` on an invalid value.

    If a field is repeated, the last value is used. Missing fields are None, and fields with an
    unexpected wire type are skipped.
    """
    fields = dict(field for fragment in fragments for field in read_fields(fragment))
    return [
        _decode_value(fields.get((number, WIRE_TYPES[data_type])), data_type)
        for number, data_type in enumerate(types, 1)
    ]


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return (value + 2**63) % 2**64 - 2**63, offset + index + 1
    raise ValueError("a varint is cut off or too long")


def _decode_value(raw: int | bytes | None, data_type: str) -> object:
    if raw is None or data_type == "bigint":
        return raw
    if data_type == "string":
        return raw.decode()
    if data_type == "double":
        return struct.unpack("<d", raw)[0]
    epoch = date(1970, 1, 1)
    low, high = (
        ((date.min - epoch).days, (date.max - epoch).days)
        if data_type == "date"
        else (-(2**31), 2**31 - 1)
    )
    if not low <= raw <= high:
        raise ValueError(f"{raw} is no {data_type}")
    return epoch + timedelta(days=raw) if data_type == "date" else raw
