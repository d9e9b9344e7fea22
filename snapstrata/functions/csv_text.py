"""SQL expressions for strict parsing of single-line CSV records (RFC 4180).

Spark's CSV reader repairs misplaced quotes, accepts values such as ``1.5f`` and does not report
why a record is malformed. These expressions accept only the documented formats, so everything else
can be quarantined with a reason. Each function takes and returns SQL expression strings.
"""

from __future__ import annotations

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Accepted format for each type. Unlisted types accept anything Spark can cast.
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?"
_PATTERNS_BY_TYPE = {
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _DECIMAL_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}


def split_fields(line: str) -> str:
    """Split a line into fields, keeping their quotes. Evaluates to null if a quote is misplaced or unclosed."""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} RLIKE r'{_RECORD_PATTERN}' THEN regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1) END"
    )


def unquote_field(field: str) -> str:
    """Strip the enclosing quotes from a field and unescape doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def field_text(field: str, data_type: str) -> str:
    """Unquote a field and, for non-string types, trim surrounding spaces."""
    return (
        unquote_field(field)
        if data_type == "string"
        else f"trim({unquote_field(field)})"
    )


def parse_value(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``. Evaluates to null if the text is empty or invalid."""
    value = f"try_cast({text} AS {data_type})"
    pattern = _PATTERNS_BY_TYPE.get(data_type)
    is_valid = rf"{text} RLIKE r'\A{pattern}\z'" if pattern else f"{text} <> ''"
    if data_type in ("float", "double"):
        is_valid += f" AND abs({value}) < DOUBLE('Infinity')"
    return f"IF({is_valid}, {value}, NULL)"
