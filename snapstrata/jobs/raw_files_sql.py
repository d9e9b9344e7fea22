"""DuckDB reference queries for the expected output of the ``raw_files`` jobs."""

from snapstrata.jobs.common_sql import (
    SPLIT_LINES,
    accepted_records_sql,
    last_logged,
    column_list,
    logged,
    parsed_lines_sql,
)
from snapstrata.retail import CSV_FEEDS, CUSTOMER, ORDER, ORDERROW

LANDED_CUSTOMERS = f"""
SELECT * RENAME (state_code AS state) FROM (
    SELECT row_id, {column_list(CUSTOMER.columns)} FROM {accepted_records_sql("customer")}
    WHERE load_ts = (SELECT max(load_ts) FROM csv_lines WHERE entity = 'customer'))
"""

LANDED_ORDER_LINES = f"""
SELECT row_id, {column_list(ORDERROW.columns)} FROM {accepted_records_sql("orderrows")}
WHERE load_ts = (SELECT max(load_ts) FROM csv_lines WHERE entity = 'orderrows')
"""

REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT row_id, load_ts, entity, file_name, line_no, line_text, verdict AS reason FROM {parsed_lines_sql(feed)}
    WHERE verdict NOT IN ('accepted', 'header', 'empty')"""
    for feed in CSV_FEEDS
)

FILE_COUNTS = " UNION ALL ".join(
    f"""SELECT entity, load_ts, file_name, count(*) FILTER (verdict = 'accepted') AS landed_rows,
        count(*) FILTER (verdict NOT IN ('accepted', 'header', 'empty')) AS rejected_rows,
        count(*) FILTER (verdict = 'empty') AS empty_lines
    FROM {parsed_lines_sql(feed)} GROUP BY ALL"""
    for feed in CSV_FEEDS
)

SERVED_CSV_ORDERS = f"""
SELECT {column_list(ORDER.columns)}, year(order_date)::INT AS order_year FROM {last_logged(ORDER, accepted_records_sql("orders"))}
"""

SERVED_CSV_CUSTOMERS = f"""SELECT {column_list(CUSTOMER.columns)} FROM {last_logged(CUSTOMER, accepted_records_sql("customer"))}"""

SERVED_CSV_ORDER_LINES = f"""SELECT {column_list(ORDERROW.columns)} FROM {last_logged(ORDERROW, accepted_records_sql("orderrows"))}"""

ORDER_LOG_WITH_CHANNEL = f"""
SELECT {column_list(ORDER.columns)}, load_ts AS _ingested_at, sales_channel
FROM {logged(ORDER, accepted_records_sql("orders", "sales_channel"))}
"""

HEADER_COMPARISON = """
WITH declarations(entity, declared) AS (VALUES
    ('orders', ['OrderKey', 'CustomerKey', 'StoreKey', 'OrderDate', 'DeliveryDate', 'CurrencyCode']),
    ('orderrows', ['OrderKey', 'LineNumber', 'ProductKey', 'Quantity', 'UnitPrice', 'NetPrice', 'UnitCost'])),
headers AS (
    SELECT entity, file_name, declared, string_split(line_text, ',') AS found
    FROM csv_lines JOIN declarations USING (entity) WHERE line_no = 1),
names AS (SELECT *, unnest(list_distinct(declared || found)) AS column_name FROM headers)
SELECT entity, file_name, column_name, list_position(declared, column_name) AS declared_position,
    list_position(found, column_name) AS found_position,
    CASE WHEN found_position IS NULL THEN 'missing' WHEN declared_position IS NULL THEN 'added'
        WHEN declared_position <> found_position THEN 'moved' ELSE 'ok' END AS status,
    found_position IS NULL AS breaking
FROM names
"""

SILVER_WITH_ADDED_COLUMNS = " UNION ALL ".join(
    f"""SELECT entity, {entity.key[0]} AS business_key, load_ts AS _ingested_at,
        load_ts = max(load_ts) OVER (PARTITION BY {entity.key[0]}) AS _is_current, loyalty_tier, sales_channel
    FROM {silver_rows_sql(entity, accepted_records_sql(feed, "loyalty_tier", "sales_channel"))}"""
    for feed, entity, silver_rows_sql in (
        ("customer", CUSTOMER, logged),
        ("orders", ORDER, last_logged),
    )
)

DRAFTED_COLUMNS = rf"""
WITH split AS (SELECT * FROM {SPLIT_LINES} WHERE well_quoted),
headers AS (SELECT entity, load_ts, file_name, fields AS names FROM split WHERE line_no = 1),
named AS (SELECT *, unnest(list_distinct(names)) AS column_name, len(names) AS width FROM headers),
records AS (SELECT *, len(fields) AS width FROM split WHERE line_no <> 1 AND line_text <> ''),
cells AS (
    SELECT entity, column_name, load_ts, trim(fields[list_position(names, column_name)], ' ') AS text,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND NOT regexp_matches(text, '^0\d') AS is_number,
        is_number AND regexp_full_match(text, '[+-]?\d+') AS is_whole,
        regexp_full_match(text, '\d\d\d\d-\d\d-\d\d') AND text NOT LIKE '0000%' AS is_day
    FROM named LEFT JOIN records USING (entity, load_ts, file_name, width) WHERE column_name <> ''),
counts AS (
    SELECT entity, column_name, count(text) AS record_count, count(nullif(text, '')) AS filled_count,
        count(DISTINCT (load_ts, text)) FILTER (text <> '') AS distinct_count,
        [count(try_cast(text AS INT)) FILTER (is_whole), count(try_cast(text AS BIGINT)) FILTER (is_whole),
            count(*) FILTER (is_number AND isfinite(try_cast(text AS DOUBLE))),
            count(try_cast(text AS DATE)) FILTER (is_day), filled_count] AS readable
    FROM cells GROUP BY entity, column_name),
chosen AS (
    SELECT *, coalesce(list_position([n > 0 AND 100 * n >= 95 * filled_count FOR n IN readable], true), 5) AS choice
    FROM counts)
SELECT entity, column_name, ['int', 'bigint', 'double', 'date', 'string'][choice] AS data_type,
    filled_count < record_count AS nullable, 100 * distinct_count > 95 * record_count AS key_candidate,
    record_count, filled_count, filled_count - readable[choice] AS misfit_count
FROM chosen
"""
