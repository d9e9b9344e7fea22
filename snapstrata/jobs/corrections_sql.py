"""DuckDB reference queries for the jobs in ``corrections``."""

from snapstrata.jobs.common_sql import (
    backlog,
    deduplicated_rows_sql,
    any_column_differs_sql,
    last_logged,
    column_list,
    logged,
    versions_sql,
)
from snapstrata.retail import CUSTOMER, ORDERROW

_ERASED_PII_COLUMNS = column_list(
    f"if(erased, NULL, {name}) AS {name}" for name in CUSTOMER.personal
)

ERASED_CUSTOMER_HISTORY = f"""
WITH expired AS (SELECT customer_key FROM {last_logged(CUSTOMER, backlog(CUSTOMER))} WHERE end_dt < '2025-01-01'),
candidates AS (
    SELECT *, false AS is_newest FROM {logged(CUSTOMER, backlog(CUSTOMER))}
    UNION ALL SELECT *, true FROM {deduplicated_rows_sql(CUSTOMER)} WHERE load_ts = (SELECT max(load_ts) FROM customer_snapshots)),
blanked AS (SELECT * REPLACE ({_ERASED_PII_COLUMNS}) FROM (SELECT *, customer_key IN (FROM expired) AS erased FROM candidates)),
log AS (FROM blanked QUALIFY NOT is_newest OR count(*) OVER (PARTITION BY {column_list(CUSTOMER.columns)}) = 1)
SELECT {column_list(CUSTOMER.columns)}, _valid_from, _valid_to, _is_current, erased FROM {versions_sql(CUSTOMER, "log")}
"""

ALTERED_ORDER_LINES = f"""
WITH faulty AS (SELECT DISTINCT load_ts FROM orderrow_snapshots ORDER BY load_ts DESC LIMIT 1 OFFSET 1),
sound AS (FROM orderrow_snapshots ANTI JOIN faulty USING (load_ts))
SELECT order_key, line_number, if(fixed.row_id IS NULL, 'removed', 'corrected') AS effect,
    {column_list(f"if(fixed.row_id IS NULL, served.{name}, fixed.{name}) AS {name}" for name in ORDERROW.tracked)}
FROM {last_logged(ORDERROW)} served LEFT JOIN {last_logged(ORDERROW, "sound")} fixed USING (order_key, line_number)
WHERE fixed.row_id IS NULL OR {any_column_differs_sql("served", "fixed", ORDERROW.tracked)}
"""
