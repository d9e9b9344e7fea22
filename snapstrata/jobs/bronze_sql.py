"""DuckDB reference queries for the jobs in ``bronze``."""

from snapstrata.jobs.common_sql import (
    deduplicated_rows_sql,
    any_column_differs_sql,
    row_hash_sql,
    non_null_key_rows_sql,
    column_list,
    loads,
    logged,
)
from snapstrata.retail import CUSTOMER, ORDER, ORDERROW

ORDER_LOG = f"""
SELECT {column_list(ORDER.columns)}, load_ts AS _ingested_at, {row_hash_sql(ORDER.columns)} AS _dedup_hash,
    year(order_date)::INT AS order_year
FROM {logged(ORDER)}
"""

ORDER_LINE_LOG = f"""
SELECT {column_list(ORDERROW.columns)}, load_ts AS _ingested_at, {row_hash_sql(ORDERROW.columns)} AS _dedup_hash
FROM {logged(ORDERROW)}
"""

DROPPED_DUPLICATES = f"""
SELECT dropped.row_id, load_ts, order_key, line_number, kept.row_id AS kept_row_id,
    {any_column_differs_sql("dropped", "kept", ORDERROW.tracked)} AS conflicting
FROM {non_null_key_rows_sql(ORDERROW)} dropped JOIN {deduplicated_rows_sql(ORDERROW)} kept USING (load_ts, order_key, line_number)
WHERE dropped.row_id <> kept.row_id
"""

ORDER_LINE_CHANGES = f"""
WITH now AS (SELECT load_ts, {column_list(ORDERROW.columns)} FROM {deduplicated_rows_sql(ORDERROW)}),
before AS (
    SELECT next_load AS load_ts, {column_list(ORDERROW.columns)} FROM now JOIN {loads(ORDERROW)} USING (load_ts)
    WHERE next_load IS NOT NULL)
SELECT load_ts, 'insert' AS change_type, now.* EXCLUDE (load_ts)
FROM now ANTI JOIN before USING (load_ts, order_key, line_number)
UNION ALL
SELECT load_ts, 'delete', before.* EXCLUDE (load_ts) FROM before ANTI JOIN now USING (load_ts, order_key, line_number)
UNION ALL
SELECT load_ts, 'update', now.* EXCLUDE (load_ts) FROM now JOIN before USING (load_ts, order_key, line_number)
WHERE {any_column_differs_sql("now", "before", ORDERROW.tracked)}
"""

CUSTOMER_TEXT_CHANGES = " UNION ALL ".join(
    f"""SELECT customer_key, load_ts, '{name}' AS column_name,
        lag({name}) OVER in_time AS old_value, {name} AS new_value
    FROM {deduplicated_rows_sql(CUSTOMER)} WINDOW in_time AS (PARTITION BY customer_key ORDER BY load_ts)
    QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value"""
    for name, data_type in CUSTOMER.columns.items()
    if data_type == "string"
)

CUSTOMER_ROW_HASHES = f"""
WITH hashes AS (SELECT *, {row_hash_sql(CUSTOMER.columns)} AS row_hash FROM customer_snapshots),
variants AS (SELECT DISTINCT row_hash, {column_list(CUSTOMER.columns)} FROM hashes)
SELECT row_id, customer_key, row_hash, ambiguous
FROM hashes JOIN (SELECT row_hash, count(*) > 1 AS ambiguous FROM variants GROUP BY ALL) USING (row_hash)
"""
