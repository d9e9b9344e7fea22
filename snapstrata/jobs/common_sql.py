"""DuckDB subqueries shared by the jobs' reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from snapstrata.entity import Entity
from snapstrata.retail import CSV_FEEDS, ORDER, ORDERROW
from snapstrata.sources.snapshots import snapshot_table_name

OPEN_END = "TIMESTAMP '9999-12-31 23:59:59'"

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
SPLIT_LINES = f"""(
    SELECT *, regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') AS well_quoted,
        list_transform(
            regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda raw: CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END) AS fields
    FROM csv_lines)"""


def column_list(names: Iterable[str]) -> str:
    """Join column names into a comma-separated list."""
    return ", ".join(names)


def non_null_key_rows_sql(entity: Entity, source: str | None = None) -> str:
    """Build a subquery for the source rows with no null key columns."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in entity.key)
    return (
        f"(SELECT * FROM {source or snapshot_table_name(entity)} WHERE {key_not_null})"
    )


def backlog(entity: Entity) -> str:
    """Build a subquery for the source rows of every load except the latest."""
    table = snapshot_table_name(entity)
    return f"(SELECT * FROM {table} WHERE load_ts < (SELECT max(load_ts) FROM {table}))"


def latest_rows_sql(entity: Entity, source: str | None = None) -> str:
    """Build a subquery for the latest row per key, breaking ties by the lowest ``row_id``."""
    row_number = f"row_number() OVER (PARTITION BY {column_list(entity.key)} ORDER BY load_ts DESC, row_id)"
    return f"(SELECT * FROM {non_null_key_rows_sql(entity, source)} QUALIFY {row_number} = 1)"


def deduplicated_rows_sql(entity: Entity, source: str | None = None) -> str:
    """Build a subquery that deduplicates by key and load, keeping the lowest ``row_id``."""
    row_number = f"row_number() OVER (PARTITION BY {column_list(entity.key)}, load_ts ORDER BY row_id)"
    return f"(SELECT * FROM {non_null_key_rows_sql(entity, source)} QUALIFY {row_number} = 1)"


def logged(entity: Entity, source: str | None = None) -> str:
    """Build a subquery for the bronze rows: deduplicated rows whose values appear in no earlier load."""
    first_seen = f"min(load_ts) OVER (PARTITION BY {column_list(entity.columns)})"
    return f"(SELECT * FROM {deduplicated_rows_sql(entity, source)} QUALIFY load_ts = {first_seen})"


def last_logged(entity: Entity, source: str | None = None) -> str:
    """Build a subquery for the latest bronze row per key, with the key's first load time as ``first_load_ts``."""
    key_window = f"OVER (PARTITION BY {column_list(entity.key)})"
    return f"""(
        SELECT *, min(load_ts) {key_window} AS first_load_ts FROM {logged(entity, source)}
        QUALIFY load_ts = max(load_ts) {key_window})"""


def versions_sql(entity: Entity, version_starts: str | None = None) -> str:
    """Build a subquery that adds SCD Type 2 validity ranges to ``version_starts`` (default: the bronze rows)."""
    next_start = (
        f"lead(load_ts) OVER (PARTITION BY {column_list(entity.key)} ORDER BY load_ts)"
    )
    return f"""(
        SELECT *, load_ts AS _valid_from, coalesce({next_start}, {OPEN_END}) AS _valid_to,
            {next_start} IS NULL AS _is_current
        FROM {version_starts or logged(entity)})"""


def loads(entity: Entity) -> str:
    """Build a subquery for the distinct load times, each with its sequence number and the next load time."""
    return f"""(
        SELECT load_ts, row_number() OVER (ORDER BY load_ts) AS load_no,
            lead(load_ts) OVER (ORDER BY load_ts) AS next_load
        FROM (SELECT DISTINCT load_ts FROM {snapshot_table_name(entity)}))"""


def any_column_differs_sql(left: str, right: str, names: Iterable[str]) -> str:
    """Build a null-safe predicate that is true if two aliased rows differ in any of the given columns."""
    return (
        "("
        + " OR ".join(
            f"{left}.{name} IS DISTINCT FROM {right}.{name}" for name in names
        )
        + ")"
    )


def row_hash_sql(columns: Mapping[str, str]) -> str:
    """Build the DuckDB expression equivalent to ``row_hash``."""
    exprs = (
        _double_to_string_sql(name) if data_type == "double" else f"{name}::VARCHAR"
        for name, data_type in columns.items()
    )
    parts = column_list(f"coalesce({expr}, '␀')" for expr in exprs)
    return f"sha256(concat_ws('||', {parts}))"


def _double_to_string_sql(name: str) -> str:
    """Build SQL that converts DuckDB's shortest representation of a double to the notation used by the row hash."""
    text = f"abs({name})::VARCHAR"
    digits = f"trim(replace(split_part({text}, 'e', 1), '.', ''), '0')"
    plain_exponent = f"if(abs({name}) < 1, -4, strpos({text}, '.') - 2)"
    exponent = (
        f"coalesce(try_cast(split_part({text}, 'e', 2) AS INT), {plain_exponent})"
    )
    return f"""CASE WHEN isnan({name}) THEN 'NaN' WHEN isinf({name}) THEN replace({name}::VARCHAR, 'inf', 'Infinity')
        WHEN {name} = 0 OR abs({name}) >= 0.001 AND abs({name}) < 1e7 THEN {name}::VARCHAR
        ELSE if({name} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || {exponent} END"""


def parsed_lines_sql(feed: str, *extra_string_columns: str) -> str:
    """Build a subquery that parses a CSV feed into typed columns, with each line's validation status in ``verdict``."""
    entity = CSV_FEEDS[feed]
    columns = {**entity.columns, **dict.fromkeys(extra_string_columns, "string")}
    patterns = {"int": r"[+-]?\d+", "bigint": r"[+-]?\d+", "date": r"\d{4}-\d\d-\d\d"}
    patterns["double"] = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    select_exprs, invalid_conditions = [], []
    for name, data_type in columns.items():
        text = f"fields[list_position(names, '{entity.spellings(name)[0]}')]"
        if data_type == "string":
            select_exprs.append(f"nullif({text}, '') AS {name}")
            continue
        text = f"trim({text}, ' ')"
        value = f"try_cast({text} AS {data_type})"
        in_range = {
            "double": f"isfinite({value})",
            "date": f"{text} NOT LIKE '0000%'",
        }.get(data_type, "true")
        select_exprs.append(
            f"CASE WHEN regexp_full_match({text}, '{patterns[data_type]}') AND {in_range} THEN {value} END AS {name}"
        )
        invalid_conditions.append(f"{text} <> '' AND {name} IS NULL")
    return f"""(
        WITH split AS (SELECT * FROM {SPLIT_LINES} WHERE entity = '{feed}'),
        headers AS (
            SELECT load_ts, file_name, list_transform(fields, lambda name: lower(replace(name, '_', ''))) AS names
            FROM split WHERE line_no = 1),
        typed AS (SELECT *, {column_list(select_exprs)} FROM split LEFT JOIN headers USING (load_ts, file_name))
        SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty'
            WHEN names IS NULL THEN 'no_header' WHEN NOT well_quoted THEN 'quoting'
            WHEN len(fields) <> len(names) THEN 'field_count' WHEN {" OR ".join(invalid_conditions)} THEN 'bad_value'
            WHEN {" OR ".join(f"{name} IS NULL" for name in entity.key)} THEN 'null_key' ELSE 'accepted' END AS verdict
        FROM typed)"""


def accepted_records_sql(feed: str, *extra_string_columns: str) -> str:
    """Build a subquery for the records of a CSV feed that pass validation."""
    return f"(SELECT * FROM {parsed_lines_sql(feed, *extra_string_columns)} WHERE verdict = 'accepted')"


SALES = f"""(
    SELECT order_key, product_key, quantity, quantity * net_price AS revenue, customer_key, store_key, order_date
    FROM {latest_rows_sql(ORDERROW)} JOIN {latest_rows_sql(ORDER)} USING (order_key)
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND isfinite(net_price))"""
