"""Column and SQL expression helpers shared by most operators."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, expr, get

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def typed_select_list(columns: Mapping[str, str]) -> str:
    """Build a SELECT list that casts each column to its type."""
    return ", ".join(
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in columns.items()
    )


def normalized_name(name: str) -> str:
    """Normalize a source column name for comparison, so that ``StartDT`` matches ``start_dt``."""
    return name.replace("_", "").lower()


def snake_case(name: str) -> str:
    """Convert a name to snake case: ``SalesChannel`` becomes ``sales_channel``."""
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"[\W_]+", "_", underscored).strip("_").lower()


def normalize_column_name(header: str, reserved: Collection[str] = ()) -> str:
    """Sanitize a header into a column name, avoiding collisions between headers with different normalized names.

    A name that starts with a digit or is ``reserved`` gets a prefix: ``3DSecure`` becomes
    ``source_3_d_secure``. A lossy conversion adds a hash suffix: ``Größe`` becomes ``grosse_`` followed by
    six hex digits.
    """
    reserved_names = set(map(normalized_name, reserved))

    def needs_prefix(candidate: str) -> bool:
        return candidate[:1].isdigit() or candidate in reserved_names

    normalized = normalized_name(header)
    name = snake_case(
        unicodedata.normalize("NFKD", snake_case(header).casefold())
        .encode("ascii", "ignore")
        .decode()
    )
    if (
        not re.fullmatch("[a-z0-9]+", normalized)
        or normalized.startswith("source")
        and needs_prefix(normalized[6:])
    ):
        name = (
            f"{name or 'source'}_{hashlib.sha256(normalized.encode()).hexdigest()[:6]}"
        )
    return f"source_{name}" if needs_prefix(normalized_name(name)) else name


def instant(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of time zone settings."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Return an array literal of ``timestamp_ntz`` values."""
    return array(*map(instant, timestamps)).cast("array<timestamp_ntz>")


def shift_timestamp(name: str, timestamps: Iterable[datetime], offset: int) -> Column:
    """Return the element of ``timestamps`` that is ``offset`` positions after the column's value, or null if out of range."""
    timestamps_col = timestamp_array(timestamps)
    return get(
        timestamps_col,
        array_position(timestamps_col, col(name)).cast("int") + (offset - 1),
    )


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in names))


def is_finite(name: str) -> Column:
    """Return true where the value is neither NaN nor infinite, and null for null input."""
    return F.abs(name) < float("inf")


def is_positive(name: str) -> Column:
    """Return true where the value is finite and greater than zero, and null for null input."""
    return (col(name) > 0) & is_finite(name)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]
