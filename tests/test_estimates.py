"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from snapstrata.jobs import estimates
from snapstrata.jobs.common_sql import (
    non_null_key_rows_sql,
    latest_rows_sql,
    column_list,
)
from snapstrata.retail import ORDER, ORDERROW, PRODUCT
from tests.support import query_duckdb


def test_approx_distinct_customers_is_within_tolerance(spark, any_dir):
    exact = query_duckdb(
        any_dir,
        f"""SELECT store_key, period, count(*), count(DISTINCT customer_key)
        FROM (
            SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
            FROM {latest_rows_sql(ORDER)} WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_customers(spark, any_dir).collect()
    }
    assert len(estimated) == len(exact)
    for store, period, order_count, customer_count in exact:
        assert estimated[store, period] == (
            order_count,
            pytest.approx(customer_count, rel=0.03, abs=1),
        )


def test_approx_price_quantiles_are_within_rank_tolerance(spark, any_dir):
    category_prices = query_duckdb(
        any_dir,
        f"""SELECT category_key, list(net_price ORDER BY net_price)
        FROM {latest_rows_sql(ORDERROW)} LEFT JOIN {latest_rows_sql(PRODUCT)} USING (product_key)
        WHERE isfinite(net_price) GROUP BY ALL""",
    )
    estimated = estimates.approx_price_quantiles(spark, any_dir).collect()
    assert len(estimated) == 5 * len(category_prices)
    for category, percentile, count, price in estimated:
        sorted_prices = dict(category_prices)[category]
        min_rank = bisect_left(sorted_prices, price) + 1
        max_rank = bisect_right(sorted_prices, price)
        tolerance = 0.002 * count + 1
        assert count == len(sorted_prices)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_hot_keys_match_exact_counts(spark, any_dir):
    exact = [
        row
        for entity, column in (
            ("order", "customer_key"),
            ("order", "store_key"),
            ("orderrow", "product_key"),
        )
        for row in query_duckdb(
            any_dir,
            f"""SELECT '{entity}.{column}', {column}, count(*) AS n, sum(count(*)) OVER () AS total
            FROM {entity}_snapshots WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY n >= 0.015 * total""",
        )
    ]
    assert sorted(
        map(tuple, estimates.approx_hot_keys(spark, any_dir).collect())
    ) == sorted(exact)


def test_approx_new_row_filter_is_compact_and_has_no_false_negatives(
    spark, any_dir, lake
):
    exact = query_duckdb(
        any_dir,
        f"""SELECT row_id, min(load_ts) OVER same < load_ts, min(row_id) OVER same FROM {non_null_key_rows_sql(ORDERROW)}
        WINDOW same AS (PARTITION BY {column_list(ORDERROW.columns)})
        QUALIFY load_ts = (SELECT max(load_ts) FROM orderrow_snapshots)""",
    )
    result_df = estimates.approx_new_row_filter(spark, any_dir, lake.root)
    maybe_seen = dict(result_df.select("row_id", "maybe_seen").collect())
    assert len(maybe_seen) == len(exact)
    assert all(maybe_seen[row_id] for row_id, seen, _ in exact if seen)
    new_record_results = {
        (record_id, maybe_seen[row_id]) for row_id, seen, record_id in exact if not seen
    }
    assert len(new_record_results) == len(
        {record_id for record_id, _ in new_record_results}
    )
    assert sum(is_false_positive for _, is_false_positive in new_record_results) <= max(
        5, 0.01 * len(new_record_results)
    )
    stored_bytes = sum(
        path.stat().st_size for path in Path(lake.root).rglob("*.parquet")
    )
    assert stored_bytes < 10_000 + 3 * len(exact)
