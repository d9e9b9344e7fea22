"""DuckDB SQL equivalents of the jobs in ``serving``."""

from snapstrata.jobs.common_sql import (
    backlog,
    any_column_differs_sql,
    last_logged,
    latest_rows_sql,
    column_list,
)
from snapstrata.retail import (
    CALENDAR,
    CUSTOMER,
    ENTITIES,
    FX,
    ORDER,
    ORDERROW,
    PRODUCT,
    STORE,
)

SERVED_CUSTOMERS = (
    f"SELECT {column_list(CUSTOMER.columns)} FROM {last_logged(CUSTOMER)}"
)
SERVED_PRODUCTS = f"SELECT {column_list(PRODUCT.columns)} FROM {last_logged(PRODUCT)}"
SERVED_STORES = f"SELECT {column_list(STORE.columns)} FROM {last_logged(STORE)}"
SERVED_ORDERS = f"SELECT {column_list(ORDER.columns)}, year(order_date)::INT AS order_year FROM {last_logged(ORDER)}"
SERVED_ORDER_LINES = (
    f"SELECT {column_list(ORDERROW.columns)} FROM {last_logged(ORDERROW)}"
)
SERVED_CALENDAR = f"SELECT {column_list(CALENDAR.columns)} FROM {last_logged(CALENDAR)}"
SERVED_RATES = f"SELECT {column_list(FX.columns)} FROM {last_logged(FX)}"

NEWEST_YEAR_ORDER_COUNTS = f"""
WITH gold AS ({SERVED_ORDERS})
SELECT order_year, month(order_date)::INT AS month_number, currency_code, count(*) AS order_count,
    count(*) FILTER (delivery_date IS NULL) AS undelivered_count
FROM gold WHERE order_year = (SELECT max(order_year) FROM gold) GROUP BY ALL
"""

MASKED_CUSTOMERS = f"""
WITH customers AS (SELECT {column_list(CUSTOMER.columns)} FROM {latest_rows_sql(CUSTOMER)})
SELECT 'prod' AS environment, * REPLACE (birthday::VARCHAR AS birthday) FROM customers
UNION ALL
SELECT 'dev', * REPLACE ({column_list(f"sha256({name}::VARCHAR) AS {name}" for name in CUSTOMER.personal)}) FROM customers
"""

ORDERS_BY_READER_ROLE = f"""
SELECT country_code AS reader_role, {column_list(ORDER.columns)}
FROM {latest_rows_sql(ORDER)} JOIN {latest_rows_sql(STORE)} USING (store_key) WHERE country_code IS NOT NULL
"""

SERVED_ROW_CHANGES = " UNION ALL ".join(
    f"""SELECT '{entity.name}' AS entity, count(earlier.row_id) AS rows_before, count(*) AS rows_after,
        count(*) - count(earlier.row_id) AS added_rows,
        count(earlier.row_id) FILTER ({any_column_differs_sql("earlier", "later", entity.columns)}) AS changed_rows
    FROM {last_logged(entity)} later
    LEFT JOIN {last_logged(entity, backlog(entity))} earlier USING ({column_list(entity.key)})"""
    for entity in ENTITIES
)
