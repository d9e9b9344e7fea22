"""DuckDB reference query for the job in ``daily_revenue``."""

from snapstrata.jobs.common_sql import SALES

DAILY_REVENUE = f"""
SELECT order_date, store_key, count(*) AS line_count, count(DISTINCT order_key) AS order_count,
    sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM {SALES} GROUP BY ALL
"""
