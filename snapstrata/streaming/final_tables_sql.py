"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from snapstrata.jobs.common_sql import (
    accepted_records_sql,
    any_column_differs_sql,
    non_null_key_rows_sql,
    latest_rows_sql,
    column_list,
    versions_sql,
)
from snapstrata.retail import CUSTOMER, ORDER, ORDERROW

INGESTED_ORDERS = f"""SELECT row_id, load_ts, file_name, {column_list(ORDER.columns)} FROM {accepted_records_sql("orders")}"""

# The stream may use the timestamp of any load that contained the record. Within a single batch, it uses the earliest.
DISTINCT_ORDER_LINES = f"""
SELECT {column_list(ORDERROW.columns)}, min(load_ts) AS _ingested_at FROM {non_null_key_rows_sql(ORDERROW)} GROUP BY ALL
"""

LATEST_ORDERS = f"""
SELECT {column_list(ORDER.columns)}, _loaded_at, load_ts AS last_seen_at, year(order_date)::INT AS order_year
FROM {latest_rows_sql(ORDER)}
JOIN (SELECT order_key, min(load_ts) AS _loaded_at FROM order_snapshots GROUP BY ALL) USING (order_key)
"""

CUSTOMER_HISTORY = f"SELECT {column_list(CUSTOMER.columns)}, _valid_from, _valid_to, _is_current FROM {versions_sql(CUSTOMER)}"

WEEKLY_ORDERS = f"""
SELECT date_trunc('week', order_date)::DATE AS week_start, store_key, count(*) AS order_count,
    count(*) FILTER (delivery_date IS NULL) AS undelivered_count
FROM {latest_rows_sql(ORDER)} WHERE order_date IS NOT NULL GROUP BY ALL
"""

LINES_WITH_ORDERS = f"""
SELECT order_key, line_number, product_key, quantity, net_price, o.row_id IS NOT NULL AS has_order,
    customer_key, store_key, order_date
FROM {latest_rows_sql(ORDERROW)} LEFT JOIN {latest_rows_sql(ORDER)} o USING (order_key)
"""

LOAD_WINDOWS = """
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS row_count,
    count(*) FILTER (order_key IS NULL OR line_number IS NULL) AS null_key_rows,
    count(*) FILTER (net_price IS NULL OR NOT isfinite(net_price)) AS missing_price_rows,
    count(*) FILTER (quantity <= 0) AS nonpositive_quantity_rows, null_key_rows = 0 AS passed
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, load_ts) AS window_start FROM orderrow_snapshots) GROUP BY window_start
"""

LINES_FROM_BOTH_LAYERS = f"""
WITH earlier AS (SELECT * FROM orderrow_snapshots WHERE load_ts < (SELECT max(load_ts) FROM orderrow_snapshots))
SELECT {column_list(f"served.{name}" for name in ORDERROW.columns)},
    if({any_column_differs_sql("served", "batch", ORDERROW.columns)}, 'speed', 'batch') AS served_from
FROM {latest_rows_sql(ORDERROW)} served LEFT JOIN {latest_rows_sql(ORDERROW, "earlier")} batch USING (order_key, line_number)
"""
