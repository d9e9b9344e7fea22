"""DuckDB reference queries for the jobs in ``histories``."""

from snapstrata.jobs.common_sql import (
    OPEN_END,
    deduplicated_rows_sql,
    any_column_differs_sql,
    row_hash_sql,
    column_list,
    loads,
    logged,
    versions_sql,
)
from snapstrata.retail import CUSTOMER, ORDERROW, PRODUCT

_VALIDITY_COLUMNS = "_valid_from, _valid_to, _is_current"


def with_next_valid_from_sql(history_table: str) -> str:
    """Build a subquery that adds ``next_valid_from``, the product's next strictly later ``valid_from``, to each row."""
    return f"""(
        SELECT *, (
            SELECT min(valid_from) FROM {history_table} later
            WHERE later.product_key = own.product_key AND later.valid_from > own.valid_from) AS next_valid_from
        FROM {history_table} own)"""


def _expire_superseded_sql(history_table: str) -> str:
    return f"""
        SELECT {column_list(PRODUCT.columns)}, valid_from, if(superseded, next_valid_from, valid_to) AS valid_to,
            is_current AND NOT superseded AS is_current, superseded AS was_expired
        FROM (SELECT *, is_current AND next_valid_from IS NOT NULL AS superseded FROM {with_next_valid_from_sql(history_table)})"""


CUSTOMER_HISTORY = f"SELECT {column_list(CUSTOMER.columns)}, load_ts AS _ingested_at, {_VALIDITY_COLUMNS} FROM {versions_sql(CUSTOMER)}"

HASHED_PRODUCT_HISTORY = f"""
SELECT {column_list(PRODUCT.columns)}, load_ts AS _ingested_at, {row_hash_sql(PRODUCT.columns)} AS _scd_hash, {_VALIDITY_COLUMNS}
FROM {versions_sql(PRODUCT)}
"""

ORDER_LINE_HISTORY = f"SELECT {column_list(ORDERROW.columns)}, {_VALIDITY_COLUMNS} FROM {versions_sql(ORDERROW)}"

MIRRORED_CUSTOMER_HISTORY = f"""
WITH sightings AS (SELECT * FROM {deduplicated_rows_sql(CUSTOMER)} JOIN {loads(CUSTOMER)} USING (load_ts)),
runs AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY {column_list(CUSTOMER.columns)} ORDER BY load_no) AS run
    FROM sightings),
spans AS (
    SELECT {column_list(CUSTOMER.columns)}, min(load_ts) AS _valid_from, max(coalesce(next_load, {OPEN_END})) AS _valid_to
    FROM runs GROUP BY {column_list(CUSTOMER.columns)}, run)
SELECT spans.*, _valid_to = {OPEN_END} AS _is_current,
    CASE WHEN next.load_ts IS NOT NULL THEN 'changed' WHEN _valid_to < {OPEN_END} THEN 'deleted' END AS end_reason
FROM spans LEFT JOIN sightings next ON next.customer_key = spans.customer_key AND next.load_ts = _valid_to
"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH moves AS (
    SELECT customer_key, load_ts FROM {logged(CUSTOMER)}
    QUALIFY [street_address, city, zip_code, country] IS DISTINCT FROM
        lag([street_address, city, zip_code, country]) OVER (PARTITION BY customer_key ORDER BY load_ts))
SELECT r.customer_key, street_address, city, zip_code, country, occupation, company, vehicle,
    r.load_ts AS _updated_at, {_VALIDITY_COLUMNS}
FROM {versions_sql(CUSTOMER, "moves")} v
JOIN {logged(CUSTOMER)} r ON r.customer_key = v.customer_key AND r.load_ts >= _valid_from AND r.load_ts < _valid_to
QUALIFY r.load_ts = max(r.load_ts) OVER (PARTITION BY r.customer_key, _valid_from)
"""

PAST_CUSTOMERS = f"""
SELECT {column_list(CUSTOMER.columns)}, _valid_from, _valid_to FROM {versions_sql(CUSTOMER)}
WHERE _valid_from <= TIMESTAMP '2025-01-02 06:00:00' AND _valid_to > TIMESTAMP '2025-01-02 06:00:00'
"""

PRODUCT_PRICE_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {deduplicated_rows_sql(PRODUCT)}
    QUALIFY [list_price, list_cost] IS DISTINCT FROM
        lag([list_price, list_cost]) OVER (PARTITION BY product_key ORDER BY load_ts))
SELECT product_key, list_price, list_cost, {_VALIDITY_COLUMNS} FROM {versions_sql(PRODUCT, "changes")}
"""

MERGED_PRODUCT_VERSIONS = f"""
WITH combined AS (
    SELECT * FROM product_versions
    UNION ALL
    SELECT {column_list(PRODUCT.columns)}, load_ts, {OPEN_END}, true FROM {logged(PRODUCT)} delivered
    WHERE NOT EXISTS (
        SELECT 1 FROM product_versions known
        WHERE known.product_key = delivered.product_key AND NOT {any_column_differs_sql("known", "delivered", PRODUCT.tracked)}))
SELECT * EXCLUDE (was_expired) FROM ({_expire_superseded_sql("combined")})
"""

EXPIRED_PRODUCT_VERSIONS = _expire_superseded_sql("product_versions")

REPAIRED_PRODUCT_VERSIONS = f"""
WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY product_key, valid_from) AS merged_rows FROM product_versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_key, valid_from
        ORDER BY valid_to DESC, {column_list(f"{name} NULLS FIRST" for name in PRODUCT.tracked)}))
SELECT {column_list(PRODUCT.columns)}, valid_from, coalesce(next_valid_from, {OPEN_END}) AS valid_to,
    next_valid_from IS NULL AS is_current, merged_rows
FROM {with_next_valid_from_sql("kept")}
"""
