"""Row hashing: a hex hash for external tools, a digest for change detection and a fast fingerprint for filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, unhex

from snapstrata.functions.columns import quoted

# Persisted hash format: values are joined with the separator, and nulls are replaced with the sentinel.
SEPARATOR = "||"
NULL_SENTINEL = "␀"
# Jackson ships with Spark and produces the shortest representation of a double on every Java version.
_DOUBLE_TO_STRING_METHOD = "'com.fasterxml.jackson.core.io.NumberOutput', 'toString'"


def row_hash(columns: Mapping[str, str]) -> Column:
    """Return the hex SHA-256 of ``columns`` (name to type), concatenated as strings in the given order.

    Different rows can collide if a value contains the separator or equals the null sentinel, so the
    library uses ``state_digest`` for change detection and stores this hash for external tools.
    """
    return _sha256(
        [_text_sql(quoted(name), data_type) for name, data_type in columns.items()]
    )


def state_digest(columns: Mapping[str, str]) -> Column:
    """Return a SHA-256 truncated to 128 bits that matches exactly when rows are null-safe equal in SQL.

    Values are length-prefixed, so they cannot be confused with a separator or a null. NaN equals
    NaN, and -0.0 equals 0.0.
    """
    exprs = [
        _canonical_sql(quoted(name), data_type) for name, data_type in columns.items()
    ]
    return unhex(
        substring(
            _sha256([f"concat(length({expr}), ':', {expr})" for expr in exprs]), 1, 32
        )
    )


def fingerprint(names: Iterable[str]) -> Column:
    """Return a 64-bit hash that matches for equal rows and is sensitive to which columns are null."""
    parts = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, names))
    return F.expr(f"xxhash64({parts})")


def _sha256(exprs: Iterable[str]) -> Column:
    parts = ", ".join(f"coalesce({expr}, '{NULL_SENTINEL}')" for expr in exprs) or "''"
    return F.expr(f"sha2(concat_ws('{SEPARATOR}', {parts}), 256)")


def _text_sql(column: str, data_type: str) -> str:
    """Build SQL that converts a value to a string.

    Before version 19, Java prints extra or inexact digits for some very large and very small
    doubles (2.0E23 as 1.9999999999999998E23), so only doubles in the safe range use a plain cast.
    """
    cast_sql = f"CAST({column} AS STRING)"
    if data_type != "double":
        return cast_sql
    return f"IF(abs({column}) NOT BETWEEN 1E-3 AND 1E15, java_method({_DOUBLE_TO_STRING_METHOD}, {column}, true), {cast_sql})"


def _canonical_sql(column: str, data_type: str) -> str:
    """Build SQL for a canonical string that depends only on the value. XXH64 is one-to-one on a number's bits."""
    if data_type in ("float", "double", "timestamp"):
        return f"IF({column} IS NULL, NULL, CAST(xxhash64({column}) AS STRING))"
    if data_type.startswith(("array", "map", "struct")):
        return f"to_json({column})"
    return f"hex({column})" if data_type == "binary" else f"CAST({column} AS STRING)"
