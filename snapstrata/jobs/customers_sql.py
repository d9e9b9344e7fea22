"""DuckDB reference queries for the jobs in ``customers``."""

from string import ascii_lowercase, ascii_uppercase

from snapstrata.jobs.common_sql import SALES, latest_rows_sql, column_list
from snapstrata.retail import CUSTOMER, ORDER, ORDERROW

CUSTOMER_VALUE = f"""
WITH sales AS {SALES}
SELECT customer_key, country, count(DISTINCT order_key) AS order_count, count(DISTINCT product_key) AS product_count,
    coalesce(sum(revenue), 0) AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    ((SELECT max(order_date) FROM sales) - max(order_date))::INT AS days_since_last
FROM {latest_rows_sql(CUSTOMER)} LEFT JOIN sales USING (customer_key) GROUP BY customer_key, country
"""

COHORT_RETENTION = f"""
WITH orders AS (SELECT * FROM {latest_rows_sql(ORDER)} WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
members AS (SELECT customer_key, date_trunc('month', min(order_date))::DATE AS cohort_month FROM orders GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
    count(DISTINCT customer_key) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM orders JOIN members USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

_NORMALIZED_COLUMNS = column_list(
    f"nullif(translate(trim({name}, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS {name}"
    for name in ("given_name", "surname", "street_address", "zip_code")
)
IDENTITY_CLUSTERS = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_key, nullif(birthday, DATE '1900-01-01') AS birthday, {_NORMALIZED_COLUMNS} FROM {latest_rows_sql(CUSTOMER)}),
links AS (
    SELECT a.customer_key AS here, b.customer_key AS there
    FROM accounts a JOIN accounts b USING (given_name, surname, birthday)
    UNION
    SELECT a.customer_key, b.customer_key FROM accounts a JOIN accounts b USING (surname, street_address, zip_code)),
reachable(customer_key, other) AS (
    SELECT customer_key, customer_key FROM accounts
    UNION
    SELECT customer_key, there FROM reachable JOIN links ON other = here)
SELECT customer_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reachable GROUP BY ALL
"""

FREQUENT_PRODUCT_SETS = f"""
WITH contents AS (
    SELECT DISTINCT order_key, product_key FROM {latest_rows_sql(ORDERROW)} WHERE quantity > 0 AND product_key IS NOT NULL),
pairs AS (
    SELECT order_key, [a.product_key, b.product_key] AS products FROM contents a JOIN contents b USING (order_key)
    WHERE a.product_key < b.product_key QUALIFY count(*) OVER (PARTITION BY a.product_key, b.product_key) >= 10),
triples AS (
    SELECT order_key, list_append(pairs.products, product_key) AS products FROM pairs JOIN contents USING (order_key)
    WHERE product_key > pairs.products[2] QUALIFY count(*) OVER (PARTITION BY pairs.products, product_key) >= 10),
quadruples AS (
    SELECT order_key, list_append(products, product_key) FROM triples JOIN contents USING (order_key)
    WHERE product_key > products[3] QUALIFY count(*) OVER (PARTITION BY products, product_key) >= 10)
SELECT products AS product_keys, len(products)::INT AS set_size, count(*) AS order_count,
    count(*) / (SELECT count(DISTINCT order_key) FROM contents) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY products
"""
