"""DuckDB SQL equivalents of the jobs in ``upserts``."""

from snapstrata.jobs.common_sql import (
    deduplicated_rows_sql,
    any_column_differs_sql,
    row_hash_sql,
    last_logged,
    latest_rows_sql,
    column_list,
    versions_sql,
)
from snapstrata.retail import ORDER, ORDERROW

UPSERTED_ORDERS = f"""
SELECT {column_list(ORDER.columns)}, load_ts AS _ingested_at, {row_hash_sql(ORDER.types(ORDER.tracked))} AS _scd1_hash,
    first_load_ts AS _loaded_at, load_ts AS _updated_at, year(order_date)::INT AS order_year
FROM {last_logged(ORDER)}
"""

UPSERTED_ORDER_LINES = f"""
SELECT {column_list(ORDERROW.columns)}, load_ts AS _ingested_at, first_load_ts AS _loaded_at, load_ts AS _updated_at
FROM {last_logged(ORDERROW)}
"""

ORDERS_WITH_REVERTS = f"""
WITH steps AS (SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY load_ts) AS step FROM {deduplicated_rows_sql(ORDER)}),
compared AS (
    SELECT now.order_key, now.load_ts, now.step > 1 AND {any_column_differs_sql("now", "before", ORDER.tracked)} AS changed
    FROM steps now LEFT JOIN steps before ON now.order_key = before.order_key AND now.step = before.step + 1),
times AS (
    SELECT order_key, min(load_ts) AS _loaded_at, coalesce(max(load_ts) FILTER (changed), min(load_ts)) AS _updated_at,
        count(*) FILTER (changed) AS change_count
    FROM compared GROUP BY ALL)
SELECT {column_list(ORDER.columns)}, _loaded_at, _updated_at, change_count FROM {latest_rows_sql(ORDER)} JOIN times USING (order_key)
"""

YEAR_PARTITION_MOVEMENTS = f"""
WITH states AS (SELECT order_key, _valid_from, _valid_to, year(order_date)::INT AS order_year FROM {versions_sql(ORDER)}),
steps AS (
    SELECT now._valid_from AS load_ts, now.order_year AS new_year, before.order_year AS old_year,
        CASE WHEN before.order_key IS NULL THEN 'inserted'
            WHEN now.order_year IS NOT DISTINCT FROM before.order_year THEN 'updated' ELSE 'moved_in' END AS kind
    FROM states now LEFT JOIN states before ON now.order_key = before.order_key AND now._valid_from = before._valid_to),
movements AS (
    SELECT load_ts, new_year AS order_year, kind FROM steps
    UNION ALL SELECT load_ts, old_year, 'moved_out' FROM steps WHERE kind = 'moved_in'),
counts AS (
    SELECT load_ts, order_year, count(*) FILTER (kind = 'inserted') AS inserted,
        count(*) FILTER (kind = 'updated') AS updated, count(*) FILTER (kind = 'moved_in') AS moved_in,
        count(*) FILTER (kind = 'moved_out') AS moved_out
    FROM movements GROUP BY ALL)
SELECT *, (
    SELECT count(*) FROM states WHERE states.order_year IS NOT DISTINCT FROM counts.order_year
        AND _valid_from <= counts.load_ts AND counts.load_ts < _valid_to) AS rows_after
FROM counts
"""
