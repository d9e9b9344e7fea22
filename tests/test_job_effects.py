"""Test the side effects of the built-in jobs on the lake, and that the jobs can be rerun on an existing lake."""

from datetime import date
from pathlib import Path

import pytest

from snapstrata.errors import CheckFailedError
from snapstrata.jobs import (
    dates_and_rates,
    dates_and_rates_sql,
    histories,
    histories_sql,
    loads,
    loads_sql,
    quality,
    raw_files,
    sales,
    sales_sql,
    serving,
    upserts,
)
from snapstrata.jobs.common_sql import last_logged, column_list
from snapstrata.jobs.daily_revenue import DailyRevenue
from snapstrata.operators.checks import count_key_violations
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.progress import completed_loads
from snapstrata.retail import CALENDAR, FX, ORDER, ORDERROW, STORE
from snapstrata.sources.snapshots import read_delivery, read_latest
from tests.odd_tables import LOAD_TIMESTAMPS
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    make_delivery,
    final_plan,
    settings,
    values,
)


def test_row_level_security_filters_orders_by_role(spark, sample_dir, lake):
    all_orders_df = serving.serving_row_level_security(spark, sample_dir, lake.root)

    def get_visible_orders(role):
        return values(
            spark.sql("SELECT * FROM serving_orders_for(:role)", {"role": role})
        )

    assert (
        get_visible_orders("DE")
        == values(all_orders_df.filter("reader_role = 'DE'"))
        != []
    )
    assert (
        get_visible_orders("de")
        == get_visible_orders("' OR true --")
        == get_visible_orders(None)
        == []
    )


@pytest.mark.parametrize(
    ("job", "sql", "entity"),
    [
        (
            dates_and_rates.calendar_extend,
            dates_and_rates_sql.NEXT_CALENDAR_DAYS,
            CALENDAR,
        ),
        (dates_and_rates.fx_roll_forward, dates_and_rates_sql.NEXT_DAY_RATES, FX),
    ],
    ids=["calendar", "rates"],
)
def test_rerun_does_not_duplicate_derived_days_in_serving(
    spark, sample_dir, lake, job, sql, entity
):
    added_count = job(spark, sample_dir, lake.root).count()
    assert_matches_sql(job(spark, sample_dir, lake.root), sql, sample_dir)
    serving_df = spark.newSession().table(f"serving.{entity.name}")
    assert (
        serving_df.count()
        == read_latest(spark, sample_dir, entity).count() + added_count
    )
    assert not any(count_key_violations(serving_df, entity.key).values())


def test_scd2_merge_expire_and_repair_run_in_sequence_on_existing_history(
    spark, odd_dir, lake
):
    for _ in range(2):
        merged_df = histories.scd2_products_merge(spark, odd_dir, lake.root)
        assert_matches_sql(merged_df, histories_sql.MERGED_PRODUCT_VERSIONS, odd_dir)
    assert lake.table("audit", "product_versions_checks").note("passed") is False
    assert (
        histories.scd2_expire_superseded(spark, odd_dir, lake.root)
        .filter("was_expired")
        .isEmpty()
    )
    repaired_df = histories.scd2_repair_history(spark, odd_dir, lake.root)
    assert repaired_df.groupBy().sum("merged_rows").first()[0] == merged_df.count()


def test_reported_partition_row_counts_match_stored_table_after_each_load(
    spark, odd_dir, lake
):
    report = upserts.scd1_orders_partition_merge(spark, odd_dir, lake.root).collect()
    flow, row_counts = EntityFlow(lake, ORDER), {}
    for version_number in range(1, flow.silver.current().number + 1):
        version = flow.silver.version(version_number)
        load_ts = completed_loads(flow.bronze.version(version.notes["source_version"]))[
            -1
        ]
        row_counts[load_ts] = dict(
            flow.silver.read(version).groupBy("order_year").count().collect()
        )
    assert any(row.moved_out for row in report)
    assert [row.rows_after for row in report] == [
        row_counts[row.load_ts].get(row.order_year, 0) for row in report
    ]


def test_surrogate_keys_are_sequential_with_unknown_member_at_zero(
    spark, odd_dir, lake
):
    sales.star_schema_facts(spark, odd_dir, lake.root)
    for name in ("customer", "product", "store"):
        members = values(
            lake.table("gold", f"dim_{name}").read(), f"{name}_key", f"{name}_sk"
        )
        assert members[0] == (None, 0)
        assert [surrogate_key for _, surrogate_key in members] == list(
            range(len(members))
        )


def test_null_key_rows_are_written_to_audit_table(spark, odd_dir, lake):
    null_counts_df = quality.dq_not_null(spark, odd_dir, lake.root).filter(
        "entity = 'order'"
    )
    records = values(
        lake.table("audit", "null_key_rows").read().filter("entity = 'order'"), "record"
    )
    assert len(records) == null_counts_df.groupBy().sum("null_rows").first()[0] > 0
    assert all(record.startswith('{"order_key":null') for (record,) in records)


def test_checks_on_missing_table_fail_without_blocking_other_checks(
    spark, empty_dir, tmp_path
):
    assert quality.check_sources(spark, empty_dir).passed
    for table_path in Path(empty_dir).iterdir():
        if table_path.stem != "store_snapshots":
            (tmp_path / table_path.name).write_bytes(table_path.read_bytes())
    report = quality.check_sources(spark, str(tmp_path))
    assert not report.passed
    with pytest.raises(CheckFailedError):
        quality.dq_report(spark, str(tmp_path), must_pass=True)
    assert report.rows.filter("passed").count() == 15
    assert (
        values(report.rows.filter("NOT passed"), "table_name", "violations")
        == [("store_snapshots", None)] * 2
    )


def test_daily_revenue_recomputes_only_affected_groups(spark, lake):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    friday = date(2024, 1, 5)

    def make_order(order_key, store_key, order_date):
        return order_key, 1, store_key, order_date, None, "USD"

    def make_line(order_key, quantity):
        return order_key, 0, 1, quantity, 1.0, 1.0, 1.0

    unchanged = [make_order(1, 7, monday), make_order(3, 7, friday)]
    orders = make_delivery(
        spark,
        ORDER,
        {
            1: [*unchanged, make_order(2, None, monday)],
            2: [*unchanged, make_order(2, 7, tuesday)],
        },
    )
    lines = make_delivery(
        spark,
        ORDERROW,
        {
            1: [make_line(1, 1), make_line(2, 2), make_line(3, 3)],
            2: [make_line(1, 1), make_line(2, 2), make_line(3, 30)],
        },
    )
    revenue = DailyRevenue(lake)
    revenue.apply(orders.backlog(), lines.backlog())
    revenue.apply(orders, lines)
    assert values(revenue.affected_groups(1, 1).select("_group.*")) == [
        (monday, None),
        (tuesday, 7),
        (friday, 7),
    ]
    assert values(revenue.table.read(), "order_date", "units") == [
        (monday, 1),
        (tuesday, 2),
        (friday, 30),
    ]
    published_version = revenue.table.current()
    revenue.apply(orders, lines)
    assert revenue.table.current() == published_version


@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (upserts.scd1_orders_upsert, ORDER),
        (upserts.scd1_orderrows_upsert, ORDERROW),
        (lambda *args: loads.delta_load_all_entities(*args, entities=[ORDER]), ORDER),
    ],
    ids=["orders", "lines", "delta"],
)
def test_silver_table_matches_sql_after_each_load(spark, odd_dir, lake, job, entity):
    job(spark, odd_dir, lake.root)
    flow = EntityFlow(lake, entity)
    versions = [
        flow.silver.version(number)
        for number in range(1, flow.silver.current().number + 1)
    ]
    for load_number, load_ts in enumerate(LOAD_TIMESTAMPS, 1):
        assert (
            completed_loads(flow.bronze.version(load_number))
            == LOAD_TIMESTAMPS[:load_number]
        )
        silver_version = [
            version
            for version in versions
            if version.notes["source_version"] <= load_number
        ][-1]
        as_of_sql = last_logged(
            entity, f"(FROM {entity.name}_snapshots WHERE load_ts <= '{load_ts}')"
        )
        sql = f"SELECT {column_list(entity.columns)} FROM {as_of_sql}"
        assert_matches_sql(
            flow.silver.read(silver_version).select(*entity.columns), sql, odd_dir
        )
    if flow.gold.exists:
        report = lake.table("audit", "order_checks")
        assert (
            report.current().number,
            report.note("passed"),
            report.read().count(),
        ) == (len(LOAD_TIMESTAMPS), True, 6)


def test_each_csv_load_is_appended_as_a_separate_version(spark, sample_dir, lake):
    raw_files.schema_evolution_append(spark, sample_dir, lake.root)
    bronze_table = lake.table("bronze", "csv_order")
    versions = [
        bronze_table.version(number)
        for number in range(1, bronze_table.current().number + 1)
    ]
    assert [len(completed_loads(version)) for version in versions] == [1, 2, 3]
    assert ["sales_channel" in version.columns for version in versions] == [
        False,
        False,
        True,
    ]
    assert spark.table("serving.csv_order").columns == [*ORDER.columns, "order_year"]


def test_layer_report_detects_violations_without_applying_pending_load(
    spark, sample_dir, lake
):
    flow = EntityFlow(lake, STORE)
    flow.run(read_delivery(spark, sample_dir, STORE).backlog())
    flow.silver.append(flow.read("silver").filter("_is_current").limit(3))
    versions_before = flow.version_numbers()
    failed_checks_df = (
        loads.dq_layer_report(spark, sample_dir, lake.root, [STORE])
        .filter("NOT passed")
        .drop("passed")
    )
    assert values(failed_checks_df) == [
        ("silver_store", "no_overlap", 3),
        ("silver_store", "unique_current", 3),
    ]
    assert flow.version_numbers() == versions_before


def test_reconciliation_detects_modified_gold_row(spark, sample_dir, lake):
    known_mismatches_df = quality.reconcile_gold_with_source(
        spark, sample_dir, lake.root
    )
    gold = EntityFlow(lake, ORDER).gold
    target_df = (
        gold.read()
        .join(known_mismatches_df, "order_key", "left_anti")
        .orderBy("order_key")
        .limit(1)
    )
    gold.publish(
        gold.draft_upsert(
            target_df.selectExpr("* EXCEPT (currency_code)", "'???' AS currency_code")
        )
    )
    new_mismatches_df = quality.reconcile_gold_with_source(
        spark, sample_dir, lake.root
    ).subtract(known_mismatches_df)
    assert values(new_mismatches_df.drop("gold_ingested_at")) == [
        (target_df.first().order_key, "stale", "currency_code")
    ]


def test_fact_partitions_have_one_file_regardless_of_input_partitioning(
    spark, odd_dir, empty_dir
):
    layout_df = loads.silver_gold_file_layout(spark, odd_dir)
    assert_matches_sql(
        layout_df.select(layout_df.columns[:4]), loads_sql.FACT_ROWS_BY_YEAR, odd_dir
    )
    assert layout_df.filter(
        "file_count != 1 OR total_bytes != largest_file_bytes OR total_bytes = 0"
    ).isEmpty()
    assert loads.silver_gold_file_layout(spark, empty_dir).isEmpty()


def test_reports_read_from_lake_and_shuffle_each_fact_table_once(spark, odd_dir, lake):
    assert_matches_sql(
        sales.top_products_by_category(spark, odd_dir, lake.root),
        sales_sql.TOP_PRODUCTS,
        odd_dir,
    )
    with settings(spark, NO_BROADCAST_CONF):
        sales_df = sales.read_sales(spark, odd_dir, lake.root)
        assert final_plan(sales_df).count("Exchange hashpartitioning") == 2
    assert all(lake.root in path for path in sales_df.inputFiles())
