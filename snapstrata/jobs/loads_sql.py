"""DuckDB reference queries for the jobs in ``loads``."""

from snapstrata.entity import Entity, Kind
from snapstrata.jobs.common_sql import (
    deduplicated_rows_sql,
    non_null_key_rows_sql,
    last_logged,
    column_list,
    logged,
    versions_sql,
)
from snapstrata.retail import CUSTOMER, ENTITIES, ORDER, ORDERROW, PRODUCT
from snapstrata.sources.snapshots import snapshot_table_name


def _layer_row_counts_sql(entity: Entity) -> str:
    table = snapshot_table_name(entity)
    from_clauses = {
        "landing": f"{table} WHERE load_ts = (SELECT max(load_ts) FROM {table})",
        "bronze": logged(entity),
        "silver": logged(entity) if entity.kind is Kind.MASTER else last_logged(entity),
        "gold": last_logged(entity),
        "serving": last_logged(entity),
    }
    return " UNION ALL ".join(
        f"SELECT '{entity.name}' AS entity, '{layer}' AS layer, count(*) AS row_count FROM {from_clause}"
        for layer, from_clause in from_clauses.items()
    )


def _load_counts_sql(entity: Entity) -> str:
    return f"""(
    WITH counts AS (
        SELECT load_ts, landed,
            (SELECT count(*) FROM {non_null_key_rows_sql(entity)} r WHERE r.load_ts = l.load_ts) AS keyed,
            (SELECT count(*) FROM {deduplicated_rows_sql(entity)} r WHERE r.load_ts = l.load_ts) AS counting,
            (SELECT count(*) FROM {logged(entity)} r WHERE r.load_ts = l.load_ts) AS logged,
            (SELECT count(*) FROM {last_logged(entity)} WHERE first_load_ts = l.load_ts) AS new_rows,
            (SELECT count(*) FROM {last_logged(entity)} WHERE first_load_ts <= l.load_ts) AS gold_rows
        FROM (SELECT load_ts, count(*) AS landed FROM {snapshot_table_name(entity)} GROUP BY ALL) l)
    SELECT '{entity.name}' AS entity, load_ts, landed AS landed_rows, landed - keyed AS rejected_rows,
        keyed - counting AS duplicate_rows, new_rows, logged - new_rows AS changed_rows,
        counting - logged AS known_rows, gold_rows
    FROM counts)"""


LAYER_ROW_COUNTS = " UNION ALL ".join(map(_layer_row_counts_sql, ENTITIES))
LOAD_COUNTS = " UNION ALL ".join(map(_load_counts_sql, ENTITIES))

LAYER_CHECK_REPORT = """
WITH entities(entity, has_history) AS (VALUES
    ('customer', true), ('product', true), ('store', true),
    ('calendar', false), ('fx', false), ('order', false), ('orderrow', false)),
layers AS (SELECT *, unnest(['bronze', 'silver', 'gold']) AS layer FROM entities)
SELECT layer || '_' || entity AS table_name,
    unnest(CASE WHEN has_history AND layer = 'silver' THEN ['unique_current', 'has_current', 'no_gaps', 'no_overlap']
        ELSE ['not_null', 'unique'] END) AS check_name,
    0::BIGINT AS violations, true AS passed
FROM layers
"""

CUSTOMER_VERSION_COUNTS = f"""
SELECT customer_key, logged AS bronze_rows, logged AS version_count, 1::BIGINT AS current_versions,
    first_load_ts AS first_valid_from, load_ts AS current_valid_from, city, company
FROM {last_logged(CUSTOMER)}
JOIN (SELECT customer_key, count(*) AS logged FROM {logged(CUSTOMER)} GROUP BY ALL) USING (customer_key)
"""

PRODUCT_HISTORY = f"SELECT {column_list(PRODUCT.columns)}, _valid_from, _valid_to, _is_current FROM {versions_sql(PRODUCT)}"

ORDER_LOG_BY_YEAR = f"""
SELECT year(order_date)::INT AS order_year, load_ts AS _ingested_at, count(*) AS row_count,
    min(order_key) AS min_order_key, max(order_key) AS max_order_key
FROM {logged(ORDER)} GROUP BY ALL
"""

FACT_ROWS_BY_YEAR = f"""
SELECT entity, unnest(['silver', 'gold']) AS layer, order_year, row_count FROM (
    SELECT 'order' AS entity, year(order_date)::INT AS order_year, count(*) AS row_count
    FROM {last_logged(ORDER)} GROUP BY order_year
    UNION ALL SELECT 'orderrow', NULL, count(*) FROM {last_logged(ORDERROW)} HAVING count(*) > 0)
"""
