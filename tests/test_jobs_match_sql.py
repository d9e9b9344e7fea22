"""Compare each job that has a SQL equivalent against its reference query, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapstrata.jobs import (
    bronze,
    bronze_sql,
    corrections,
    corrections_sql,
    customers,
    customers_sql,
    daily_revenue,
    daily_revenue_sql,
    dates_and_rates,
    dates_and_rates_sql,
    histories,
    histories_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    raw_files,
    raw_files_sql,
    sales,
    sales_sql,
    serving,
    serving_sql,
    upserts,
    upserts_sql,
)
from snapstrata.streaming import final_tables_sql, ingest, silver, speed_layer, views
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [
    (loads.full_build_all_entities, loads_sql.LAYER_ROW_COUNTS),
    (loads.delta_load_all_entities, loads_sql.LOAD_COUNTS),
    (loads.dq_layer_report, loads_sql.LAYER_CHECK_REPORT),
    (loads.resume_after_failure, loads_sql.CUSTOMER_VERSION_COUNTS),
    (loads.silver_rebuild_from_bronze, loads_sql.PRODUCT_HISTORY),
    (loads.bronze_orders_repartition, loads_sql.ORDER_LOG_BY_YEAR),
    (corrections.erase_expired_customers, corrections_sql.ERASED_CUSTOMER_HISTORY),
    (corrections.withdraw_faulty_load, corrections_sql.ALTERED_ORDER_LINES),
    (serving.customers_to_serving, serving_sql.SERVED_CUSTOMERS),
    (serving.products_to_serving, serving_sql.SERVED_PRODUCTS),
    (serving.stores_to_serving, serving_sql.SERVED_STORES),
    (serving.orders_to_serving, serving_sql.SERVED_ORDERS),
    (serving.orderrows_to_serving, serving_sql.SERVED_ORDER_LINES),
    (serving.calendar_to_serving, serving_sql.SERVED_CALENDAR),
    (serving.fx_rates_to_serving, serving_sql.SERVED_RATES),
    (serving.serving_views_across_sessions, serving_sql.SERVED_ROW_CHANGES),
    (serving.gold_orders_year_read, serving_sql.NEWEST_YEAR_ORDER_COUNTS),
    (serving.pii_mask_customers, serving_sql.MASKED_CUSTOMERS),
    (serving.serving_row_level_security, serving_sql.ORDERS_BY_READER_ROLE),
    (raw_files.landing_customers_csv, raw_files_sql.LANDED_CUSTOMERS),
    (raw_files.landing_orderrows_csv, raw_files_sql.LANDED_ORDER_LINES),
    (raw_files.landing_quarantine, raw_files_sql.REJECTED_LINES),
    (raw_files.landing_load_metadata, raw_files_sql.FILE_COUNTS),
    (raw_files.csv_orders_to_serving, raw_files_sql.SERVED_CSV_ORDERS),
    (raw_files.csv_customers_to_serving, raw_files_sql.SERVED_CSV_CUSTOMERS),
    (raw_files.csv_orderrows_to_serving, raw_files_sql.SERVED_CSV_ORDER_LINES),
    (raw_files.schema_evolution_append, raw_files_sql.ORDER_LOG_WITH_CHANNEL),
    (raw_files.schema_evolution_silver, raw_files_sql.SILVER_WITH_ADDED_COLUMNS),
    (raw_files.draft_contract_from_files, raw_files_sql.DRAFTED_COLUMNS),
    (raw_files.dq_contract_columns, raw_files_sql.HEADER_COMPARISON),
    (bronze.bronze_orders_append, bronze_sql.ORDER_LOG),
    (bronze.bronze_orderrows_append, bronze_sql.ORDER_LINE_LOG),
    (bronze.bronze_batch_duplicates, bronze_sql.DROPPED_DUPLICATES),
    (bronze.snapshot_change_feed, bronze_sql.ORDER_LINE_CHANGES),
    (bronze.customer_attribute_changes, bronze_sql.CUSTOMER_TEXT_CHANGES),
    (bronze.row_hash_customers, bronze_sql.CUSTOMER_ROW_HASHES),
    (upserts.scd1_orders_upsert, upserts_sql.UPSERTED_ORDERS),
    (upserts.scd1_orderrows_upsert, upserts_sql.UPSERTED_ORDER_LINES),
    (upserts.scd1_orders_with_reverts, upserts_sql.ORDERS_WITH_REVERTS),
    (upserts.scd1_orders_partition_merge, upserts_sql.YEAR_PARTITION_MOVEMENTS),
    (histories.scd2_customers_history, histories_sql.CUSTOMER_HISTORY),
    (histories.scd2_products_history, histories_sql.HASHED_PRODUCT_HISTORY),
    (histories.scd2_orderrows_composite_key, histories_sql.ORDER_LINE_HISTORY),
    (histories.scd2_reverts_and_deletes, histories_sql.MIRRORED_CUSTOMER_HISTORY),
    (histories.scd_mixed_customers, histories_sql.CUSTOMER_ADDRESS_HISTORY),
    (histories.customers_as_of, histories_sql.PAST_CUSTOMERS),
    (histories.scd2_late_snapshot, histories_sql.PRODUCT_PRICE_HISTORY),
    (histories.scd2_products_merge, histories_sql.MERGED_PRODUCT_VERSIONS),
    (histories.scd2_expire_superseded, histories_sql.EXPIRED_PRODUCT_VERSIONS),
    (histories.scd2_repair_history, histories_sql.REPAIRED_PRODUCT_VERSIONS),
    (quality.dq_not_null, quality_sql.NULL_KEY_COUNTS),
    (quality.dq_unique_keys, quality_sql.REPEATED_KEYS),
    (quality.dq_unique_current, quality_sql.SEVERAL_CURRENT_VERSIONS),
    (quality.dq_scd2_no_gaps, quality_sql.BROKEN_VERSION_LINKS),
    (quality.dq_scd2_no_overlap, quality_sql.OVERLAPPING_VERSIONS),
    (quality.dq_report, quality_sql.SOURCE_CHECK_REPORT),
    (quality.dq_orphan_keys, quality_sql.ORPHAN_KEYS),
    (quality.reconcile_gold_with_source, quality_sql.GOLD_DISAGREEMENTS),
    (quality.late_arriving_orders, quality_sql.LATE_ORDERS),
    (quality.column_profile, quality_sql.ORDER_LINE_PROFILE),
    (quality.price_outliers, quality_sql.PRICE_OUTLIERS),
    (dates_and_rates.calendar_extend, dates_and_rates_sql.NEXT_CALENDAR_DAYS),
    (dates_and_rates.fx_roll_forward, dates_and_rates_sql.NEXT_DAY_RATES),
    (dates_and_rates.fx_fill_gaps, dates_and_rates_sql.DAILY_RATES),
    (sales.sales_flat, sales_sql.FLAT_SALES),
    (sales.sales_point_in_time, sales_sql.SALES_WITH_PAST_ATTRIBUTES),
    (sales.star_schema_facts, sales_sql.SALES_FACTS),
    (sales.sales_metrics_all_levels, sales_sql.SALES_CUBE),
    (sales.store_revenue_year_over_year, sales_sql.STORE_MONTHS),
    (sales.top_products_by_category, sales_sql.TOP_PRODUCTS),
    (sales.revenue_restatement, sales_sql.RESTATED_REVENUE),
    (sales.delivery_working_days, sales_sql.DELIVERY_WORKING_DAYS),
    (daily_revenue.incremental_daily_revenue, daily_revenue_sql.DAILY_REVENUE),
    (customers.customer_value, customers_sql.CUSTOMER_VALUE),
    (customers.customer_cohort_retention, customers_sql.COHORT_RETENTION),
    (customers.customer_identity_clusters, customers_sql.IDENTITY_CLUSTERS),
    (customers.frequent_product_sets, customers_sql.FREQUENT_PRODUCT_SETS),
    (ingest.stream_csv_files_ingest, final_tables_sql.INGESTED_ORDERS),
    (ingest.stream_bronze_dedup, final_tables_sql.DISTINCT_ORDER_LINES),
    (silver.stream_scd1_orders, final_tables_sql.LATEST_ORDERS),
    (silver.stream_scd2_customers, final_tables_sql.CUSTOMER_HISTORY),
    (views.stream_weekly_orders, final_tables_sql.WEEKLY_ORDERS),
    (views.stream_orders_lines_join, final_tables_sql.LINES_WITH_ORDERS),
    (views.stream_load_monitor, final_tables_sql.LOAD_WINDOWS),
    (speed_layer.stream_batch_speed_view, final_tables_sql.LINES_FROM_BOTH_LAYERS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently in one Spark session, since jobs on small tables are mostly idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(job, sql, tables):
        assert_matches_sql(job(spark, data_dirs[tables]), sql, data_dirs[tables])

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    ("job", "sql"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)
def test_job_matches_sql(request, comparisons, job, sql, tables):
    comparisons[request.node.name].result()
