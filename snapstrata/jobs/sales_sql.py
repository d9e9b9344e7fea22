"""DuckDB reference queries for the expected output of the ``sales`` jobs."""

from snapstrata.entity import Entity
from snapstrata.jobs.common_sql import (
    SALES,
    deduplicated_rows_sql,
    latest_rows_sql,
    versions_sql,
)
from snapstrata.jobs.dates_and_rates_sql import VALID_RATES
from snapstrata.retail import CALENDAR, CUSTOMER, ORDER, ORDERROW, PRODUCT, STORE


def _backdated_versions_sql(entity: Entity) -> str:
    return f"""(
        SELECT *,
            if(load_ts = min(load_ts) OVER (PARTITION BY {entity.key[0]}), TIMESTAMP '-infinity', load_ts) AS since
        FROM {versions_sql(entity)})"""


def _surrogate_keys_sql(entity: Entity) -> str:
    return f"(SELECT {entity.key[0]}, row_number() OVER (ORDER BY {entity.key[0]}) AS number FROM {latest_rows_sql(entity)})"


FLAT_SALES = f"""
WITH orders AS (
    SELECT *, if(currency_code = 'USD', 1, (
        SELECT arg_max(exchange_rate, rate_date) FROM {VALID_RATES}
        WHERE from_currency = 'USD' AND to_currency = currency_code AND rate_date <= order_date)) AS rate
    FROM {latest_rows_sql(ORDER)})
SELECT order_key, line_number, order_date, delivery_date, customer_key, store_key, product_key, quantity, unit_price,
    net_price, unit_cost, currency_code, rate AS exchange_rate, quantity * net_price AS net_amount,
    quantity * net_price * rate AS billed_amount
FROM {latest_rows_sql(ORDERROW)} JOIN orders USING (order_key)
"""

SALES_WITH_PAST_ATTRIBUTES = f"""
SELECT order_key, line_number, order_date, l.product_key, o.customer_key, list_price, category_name,
    p.load_ts AS product_valid_from, country, city, c.load_ts AS customer_valid_from
FROM {latest_rows_sql(ORDERROW)} l JOIN {latest_rows_sql(ORDER)} o USING (order_key)
LEFT JOIN {_backdated_versions_sql(PRODUCT)} p
    ON p.product_key = l.product_key AND p.since <= order_date AND order_date < p._valid_to
LEFT JOIN {_backdated_versions_sql(CUSTOMER)} c
    ON c.customer_key = o.customer_key AND c.since <= order_date AND order_date < c._valid_to
WHERE order_date IS NOT NULL
"""

SALES_FACTS = f"""
SELECT order_key, line_number, coalesce(c.number, 0) AS customer_sk, coalesce(p.number, 0) AS product_sk,
    coalesce(s.number, 0) AS store_sk, coalesce(strftime(order_date, '%Y%m%d')::BIGINT, 0) AS order_date_key,
    coalesce(strftime(delivery_date, '%Y%m%d')::BIGINT, 0) AS delivery_date_key, quantity,
    quantity * net_price AS net_amount, quantity * unit_cost AS cost_amount
FROM {latest_rows_sql(ORDERROW)} JOIN {latest_rows_sql(ORDER)} USING (order_key)
LEFT JOIN {_surrogate_keys_sql(CUSTOMER)} c USING (customer_key)
LEFT JOIN {_surrogate_keys_sql(PRODUCT)} p USING (product_key)
LEFT JOIN {_surrogate_keys_sql(STORE)} s USING (store_key)
"""

SALES_CUBE = f"""
SELECT grouping(order_year) = 1 AS all_years, grouping(country_code) = 1 AS all_countries,
    grouping(category_name) = 1 AS all_categories, order_year, country_code, category_name,
    count(DISTINCT order_key) AS order_count, count(DISTINCT customer_key) AS customer_count,
    sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM (SELECT *, year(order_date)::INT AS order_year FROM {SALES})
LEFT JOIN {latest_rows_sql(STORE)} USING (store_key) LEFT JOIN {latest_rows_sql(PRODUCT)} USING (product_key)
GROUP BY CUBE (order_year, country_code, category_name) HAVING count(*) > 0
"""

STORE_MONTHS = f"""
WITH months AS (
    SELECT store_key, date_trunc('month', order_date)::DATE AS order_month, sum(revenue) AS revenue
    FROM {SALES} GROUP BY ALL)
SELECT now.*,
    sum(now.revenue) OVER (PARTITION BY now.store_key, year(now.order_month) ORDER BY now.order_month)
        AS year_to_date_revenue,
    before.revenue AS prior_year_revenue
FROM months now LEFT JOIN months before
    ON now.store_key IS NOT DISTINCT FROM before.store_key AND now.order_month = before.order_month + INTERVAL 1 YEAR
"""

TOP_PRODUCTS = f"""
WITH totals AS (
    SELECT year(order_date)::INT AS order_year, product_key, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
    FROM {SALES} GROUP BY ALL)
SELECT order_year, category_key,
    (row_number() OVER (PARTITION BY order_year, category_key ORDER BY units DESC, product_key))::INT AS rank_no,
    product_key, product_name, units, revenue
FROM totals JOIN {latest_rows_sql(PRODUCT)} USING (product_key) WHERE category_key IS NOT NULL QUALIFY rank_no <= 10
"""

RESTATED_REVENUE = f"""
WITH stated AS (
    SELECT load_ts, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
        sum(quantity)::BIGINT AS units, sum(quantity * net_price) AS revenue
    FROM {deduplicated_rows_sql(ORDERROW)} JOIN {deduplicated_rows_sql(ORDER)} USING (load_ts, order_key)
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND isfinite(net_price) GROUP BY ALL)
SELECT *, lag(units) OVER in_time AS previous_units, lag(revenue) OVER in_time AS previous_revenue
FROM stated WINDOW in_time AS (PARTITION BY order_month ORDER BY load_ts)
"""

DELIVERY_WORKING_DAYS = f"""
WITH working AS (SELECT DISTINCT calendar_date FROM {latest_rows_sql(CALENDAR)} WHERE working_day = 1),
durations AS (
    SELECT *, CASE WHEN delivery_date >= order_date THEN (
        SELECT count(*) FROM working WHERE calendar_date > order_date AND calendar_date <= delivery_date) END AS days
    FROM {latest_rows_sql(ORDER)} WHERE order_date IS NOT NULL)
SELECT store_key, year(order_date)::INT AS order_year, count(days) AS delivered_count,
    count(*) FILTER (delivery_date IS NULL) AS undelivered_count,
    count(*) FILTER (delivery_date < order_date) AS invalid_count,
    avg(days) AS mean_working_days, max(days) AS max_working_days
FROM durations GROUP BY ALL
"""
