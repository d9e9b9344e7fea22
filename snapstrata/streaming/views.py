"""Incrementally maintain aggregates and joined tables from out-of-order streams.

Corrections and arbitrarily late rows rule out watermarks, so the latest row per key is
persisted in a table rather than in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, window

from snapstrata.contract import Contract
from snapstrata.functions.calendar import week_start
from snapstrata.functions.columns import any_null, is_finite, sum_columns
from snapstrata.names import AUDIT, GOLD, LOAD_TS, ROW_ID, SILVER, LOAD_METADATA_COLUMNS
from snapstrata.operators.dedup import latest_rows, superseding_rows
from snapstrata.operators.joins import lookup_join
from snapstrata.plans.contracts import landing_contract
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER, ORDERROW
from snapstrata.session import materialize
from snapstrata.sources.table import Table
from snapstrata.streaming.batches import MicroBatch, run_available_now, stream_snapshots

WEEKLY_ORDERS_CONTRACT = Contract(
    {
        "week_start": "date",
        "store_key": "bigint",
        "order_count": "bigint",
        "undelivered_count": "bigint",
    }
)
LOAD_WINDOWS_CONTRACT = Contract(
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "row_count": "bigint",
        "null_key_rows": "bigint",
        "missing_price_rows": "bigint",
        "nonpositive_quantity_rows": "bigint",
        "passed": "boolean",
    }
)
_LINE_COLUMNS = (
    ORDERROW.types((*ORDERROW.key, "product_key", "quantity", "net_price"))
    | LOAD_METADATA_COLUMNS
)
_ORDER_COLUMNS = ORDER.types(("customer_key", "store_key", "order_date"))
CURRENT_SALES_CONTRACT = Contract(
    {**_LINE_COLUMNS, "has_order": "boolean", **_ORDER_COLUMNS}, ORDERROW.key
)


def count_weekly_orders(lake: Lake, orders_stream: DataFrame) -> Table:
    """Maintain order counts per week and store. A correction retracts the order's old counts and adds its new ones."""
    state_table = lake.keyed_table(
        SILVER, "weekly_orders_counted", landing_contract(ORDER), ORDER.key
    )
    weekly_table = lake.table(GOLD, "weekly_orders", WEEKLY_ORDERS_CONTRACT)

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        undelivered_delta = when(isnull("delivery_date"), sign).otherwise(0)
        return df.dropna(subset="order_date").select(
            week_start("order_date"), "store_key", lit(sign), undelivered_delta
        )

    def process_batch(batch: MicroBatch) -> None:
        # Publish the state table last, so a replayed batch computes the same deltas.
        if not batch.is_new_to(state_table):
            return
        existing_df = state_table.read_matching(batch.rows)
        updates_df = materialize(
            superseding_rows(batch.rows, existing_df, ORDER.key), "winners"
        )
        if batch.is_new_to(weekly_table):
            superseded_df = state_table.read().join(
                updates_df, "order_key", "left_semi"
            )
            combined_df = (
                weekly_table.read()
                .union(compute_deltas(updates_df, 1))
                .union(compute_deltas(superseded_df, -1))
            )
            totals_df = combined_df.groupBy("week_start", "store_key").agg(
                *sum_columns("order_count", "undelivered_count")
            )
            weekly_table.overwrite(
                totals_df.filter("order_count > 0"), batch=batch.mark
            )
        state_table.publish(state_table.draft_merge(updates_df), batch=batch.mark)

    run_available_now(lake, "weekly_orders", orders_stream, process_batch)
    return weekly_table


def join_orders_and_lines(
    lake: Lake, orders_stream: DataFrame, lines_stream: DataFrame
) -> Table:
    """Maintain a left join of lines to orders. Lines are updated when their order arrives or is corrected."""
    orders_table = lake.keyed_table(
        SILVER, "current_sales_orders", landing_contract(ORDER), ORDER.key
    )
    sales_table = lake.keyed_table(
        GOLD, "current_sales", CURRENT_SALES_CONTRACT, ORDERROW.key
    )

    def merge_and_enrich_lines(
        existing_df: DataFrame, line_updates_df: DataFrame
    ) -> DataFrame:
        latest_df = latest_rows(
            existing_df.select(*_LINE_COLUMNS).unionByName(line_updates_df),
            ORDERROW.key,
        )
        orders_df = (
            orders_table.read_matching(line_updates_df)
            if sales_table.exists
            else orders_table.read()
        )
        lookup_df = orders_df.selectExpr(
            "order_key", "true AS has_order", *_ORDER_COLUMNS
        )
        return lookup_join(latest_df, lookup_df, "order_key").fillna(False, "has_order")

    def process_batch(batch: MicroBatch) -> None:
        new_orders_df, new_lines_df = (
            batch.rows.dropna(subset=side).select(f"{side}.*")
            for side in ("header", "line")
        )
        if batch.is_new_to(orders_table):
            order_updates_df = superseding_rows(
                new_orders_df, orders_table.read_matching(new_orders_df), ORDER.key
            )
            orders_table.publish(
                orders_table.draft_upsert(order_updates_df), batch=batch.mark
            )
        if batch.is_new_to(sales_table):
            affected_df = lookup_join(
                sales_table.read(),
                new_orders_df.select("order_key").distinct(),
                "order_key",
                "left_semi",
            )
            line_updates_df = latest_rows(
                new_lines_df.select(*_LINE_COLUMNS).union(
                    affected_df.select(*_LINE_COLUMNS)
                ),
                ORDERROW.key,
            )
            sales_table.publish(
                sales_table.draft_upsert(line_updates_df, merge_and_enrich_lines),
                batch=batch.mark,
            )

    header_structs = orders_stream.selectExpr("struct(*) AS header")
    line_structs = lines_stream.selectExpr("struct(*) AS line")
    run_available_now(
        lake,
        "current_sales",
        header_structs.unionByName(line_structs, allowMissingColumns=True),
        process_batch,
    )
    return sales_table


def monitor_loads(
    lake: Lake, lines_stream: DataFrame, window_duration: str = "6 hours"
) -> Table:
    """Maintain row counts and data quality metrics for order lines per tumbling window of load time.

    The state is only a few counters per window, so no watermark is needed and late rows are always counted.
    """
    counts_df = lines_stream.groupBy(window(LOAD_TS, window_duration)).agg(
        count("*").alias("row_count"),
        count_if(any_null(ORDERROW.key)).alias("null_key_rows"),
        (count("*") - count_if(is_finite("net_price"))).alias("missing_price_rows"),
        count_if(col("quantity") <= 0).alias("nonpositive_quantity_rows"),
    )
    report_df = counts_df.selectExpr(
        "*",
        "window.start AS window_start",
        "window.end AS window_end",
        "null_key_rows = 0 AS passed",
    )
    table = lake.table(AUDIT, "orderrow_load_windows", LOAD_WINDOWS_CONTRACT)
    run_available_now(
        lake,
        "load_monitor",
        report_df.drop("window"),
        lambda batch: table.overwrite(batch.rows),
        "complete",
    )
    return table


def stream_weekly_orders(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute weekly order counts per store from a stream with duplicates, late orders and corrections."""
    orders_stream = stream_snapshots(spark, data_dir, ORDER, files_per_batch)
    return count_weekly_orders(Lake.open(spark, lake_dir), orders_stream).read()


def stream_orders_lines_join(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build the current sales table by joining the order header and order line streams."""
    orders_stream, lines_stream = (
        stream_snapshots(spark, data_dir, entity, files_per_batch)
        for entity in (ORDER, ORDERROW)
    )
    return (
        join_orders_and_lines(Lake.open(spark, lake_dir), orders_stream, lines_stream)
        .read()
        .drop(LOAD_TS, ROW_ID)
    )


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute row counts and data quality metrics for incoming order lines per six-hour load window."""
    lines_stream = stream_snapshots(spark, data_dir, ORDERROW, files_per_batch)
    return monitor_loads(Lake.open(spark, lake_dir), lines_stream).read()
