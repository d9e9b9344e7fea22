"""DuckDB reference queries for the expected output of the ``quality`` jobs."""

from snapstrata.entity import Entity
from snapstrata.jobs.common_sql import (
    deduplicated_rows_sql,
    any_column_differs_sql,
    non_null_key_rows_sql,
    last_logged,
    latest_rows_sql,
    column_list,
    loads,
)
from snapstrata.jobs.histories_sql import with_next_valid_from_sql
from snapstrata.retail import CUSTOMER, ENTITIES, ORDER, ORDERROW, PRODUCT, STORE
from snapstrata.sources.snapshots import snapshot_table_name

NULL_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{entity.name}' AS entity, load_ts, '{name}' AS column_name, count(*) AS checked_rows,
        count(*) - count({name}) AS null_rows, count(*) = count({name}) AS passed
    FROM {snapshot_table_name(entity)} GROUP BY load_ts"""
    for entity in ENTITIES
    for name in entity.key
)

REPEATED_KEYS = " UNION ALL ".join(
    f"""SELECT '{entity.name}' AS entity, load_ts, concat_ws('||', {column_list(entity.key)}) AS business_key,
        count(*) AS row_count
    FROM {non_null_key_rows_sql(entity)} GROUP BY load_ts, {column_list(entity.key)} HAVING count(*) > 1"""
    for entity in ENTITIES
)

SEVERAL_CURRENT_VERSIONS = """
SELECT product_key, count(*) AS current_rows, min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from
FROM product_versions WHERE is_current GROUP BY ALL HAVING count(*) > 1
"""

BROKEN_VERSION_LINKS = f"""
SELECT product_key, valid_from, valid_to, next_valid_from FROM {with_next_valid_from_sql("product_versions")}
WHERE valid_to <> next_valid_from
"""

OVERLAPPING_VERSIONS = """
SELECT product_key, a.valid_from AS a_valid_from, a.valid_to AS a_valid_to,
    b.valid_from AS b_valid_from, b.valid_to AS b_valid_to
FROM product_versions a JOIN product_versions b USING (product_key)
WHERE a.valid_from < b.valid_from AND a.valid_to > b.valid_from
"""


def _key_checks_sql(entity: Entity) -> str:
    table = snapshot_table_name(entity)
    latest_snapshot = (
        f"(SELECT * FROM {table} WHERE load_ts = (SELECT max(load_ts) FROM {table}))"
    )
    return f"""
    SELECT '{table}', 'not_null', (SELECT count(*) FROM {latest_snapshot}) - (SELECT count(*) FROM {non_null_key_rows_sql(entity, latest_snapshot)})
    UNION ALL
    SELECT '{table}', 'unique', count(*)
    FROM (SELECT 1 FROM {non_null_key_rows_sql(entity, latest_snapshot)} GROUP BY {column_list(entity.key)} HAVING count(*) > 1)"""


SOURCE_CHECK_REPORT = f"""
WITH checks(table_name, check_name, violations) AS (
    {" UNION ALL ".join(map(_key_checks_sql, ENTITIES))}
    UNION ALL SELECT 'product_versions', 'unique_current', count(*) FROM ({SEVERAL_CURRENT_VERSIONS})
    UNION ALL SELECT 'product_versions', 'no_gaps', count(*) FROM ({BROKEN_VERSION_LINKS})
    UNION ALL SELECT 'product_versions', 'no_overlap', count(*) FROM ({OVERLAPPING_VERSIONS}))
SELECT *, violations = 0 AS passed FROM checks
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child.name}_{parent.name}' AS relation, {parent.key[0]} AS missing_key, count(*) AS referring_rows
    FROM {latest_rows_sql(child)} ANTI JOIN {snapshot_table_name(parent)} USING ({parent.key[0]})
    WHERE {parent.key[0]} IS NOT NULL GROUP BY {parent.key[0]}"""
    for child, parent in (
        (ORDER, CUSTOMER),
        (ORDER, STORE),
        (ORDERROW, ORDER),
        (ORDERROW, PRODUCT),
    )
)

_MISMATCHED_COLUMNS = column_list(
    f"CASE WHEN gold.{name} IS DISTINCT FROM newest.{name} THEN '{name}' END"
    for name in ORDER.tracked
)
GOLD_DISAGREEMENTS = f"""
WITH newest AS (SELECT * FROM {deduplicated_rows_sql(ORDER)} WHERE load_ts = (SELECT max(load_ts) FROM order_snapshots))
SELECT order_key, if(newest.row_id IS NULL, 'missing_in_source', 'stale') AS status,
    if(newest.row_id IS NULL, NULL, concat_ws(',', {_MISMATCHED_COLUMNS})) AS differing_columns, gold.load_ts AS gold_ingested_at
FROM {last_logged(ORDER)} gold LEFT JOIN newest USING (order_key)
WHERE newest.row_id IS NULL OR {any_column_differs_sql("gold", "newest", ORDER.tracked)}
"""

LATE_ORDERS = f"""
WITH arrivals AS (
    SELECT order_key, order_date, load_ts AS first_load_ts FROM {non_null_key_rows_sql(ORDER)}
    QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY load_ts, row_id) = 1)
SELECT order_key, order_date, min(load_ts) AS due_load_ts, first_load_ts, count(*) AS loads_missed,
    (first_load_ts::DATE - min(load_ts)::DATE)::INT AS days_late
FROM arrivals JOIN {loads(ORDER)} ON load_ts::DATE > order_date AND load_ts < first_load_ts
GROUP BY order_key, order_date, first_load_ts
"""

ORDER_LINE_PROFILE = " UNION ALL ".join(
    f"""SELECT load_ts, '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
        count(DISTINCT value) AS distinct_count, count(*) FILTER (value < 0) AS negative_count,
        min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value
    FROM (SELECT load_ts, CASE WHEN isfinite({name}) THEN {name} END AS value FROM orderrow_snapshots)
    GROUP BY load_ts"""
    for name in ORDERROW.columns
)

PRICE_OUTLIERS = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY net_price) AS place,
        count(*) OVER (PARTITION BY product_key) AS n
    FROM {latest_rows_sql(ORDERROW)} WHERE product_key IS NOT NULL AND isfinite(net_price) AND net_price > 0),
medians AS (SELECT product_key, net_price AS median_price FROM lines WHERE n >= 5 AND place = ceil(n / 2))
SELECT order_key, line_number, product_key, net_price, median_price FROM lines JOIN medians USING (product_key)
WHERE net_price > 10 * median_price OR median_price > 10 * net_price
"""
