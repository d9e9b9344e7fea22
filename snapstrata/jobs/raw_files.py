"""Jobs that ingest and validate the raw CSV feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from snapstrata.functions.columns import normalized_name
from snapstrata.names import (
    AUDIT,
    BRONZE,
    INGESTED_AT,
    IS_CURRENT,
    LOAD_TS,
    REASON,
    ROW_ID,
    SERVING,
    SILVER,
)
from snapstrata.operators.contract_draft import (
    FEED_FILE,
    infer_column_types,
    split_records,
)
from snapstrata.operators.stacking import union_all, union_labelled
from snapstrata.plans.csv_landing import CsvLanding
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.retail import CSV_FEEDS, ORDER
from snapstrata.session import run_all
from snapstrata.sources.csv_lines import compare_headers, read_feed
from snapstrata.sources.snapshots import read_table


def landing_customers_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the latest customer files, preserving spaces, backslashes and leading zeros in string columns."""
    return _land_latest_snapshot(
        spark, data_dir, lake_dir, "customer"
    ).withColumnRenamed("state_code", "state")


def landing_orderrows_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the latest order line files, overwriting the landing table."""
    return _land_latest_snapshot(spark, data_dir, lake_dir, "orderrows")


def landing_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land all files and return the quarantined records with their rejection reasons."""
    landings = _land_all(spark, data_dir, lake_dir)
    rejected_df = union_labelled(
        "entity",
        {feed: landing.quarantine.read() for feed, landing in landings.items()},
    )
    return rejected_df.select(
        ROW_ID, LOAD_TS, "entity", "file_name", "line_no", "line_text", REASON
    )


def landing_load_metadata(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land all files and return per-file counts of landed records, rejected records and empty lines."""
    landings = _land_all(spark, data_dir, lake_dir)
    return union_labelled(
        "entity", {feed: landing.file_log.read() for feed, landing in landings.items()}
    )


def csv_orders_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process the raw order files through landing, bronze, silver and gold, and return the serving view."""
    return _run_feed_pipeline(spark, data_dir, lake_dir, "orders").read(SERVING)


def csv_customers_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process the raw customer files through landing, bronze and an SCD2 history, and return the serving view."""
    return _run_feed_pipeline(spark, data_dir, lake_dir, "customer").read(SERVING)


def csv_orderrows_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process the order line files into the serving view. Later files backfill columns missing from earlier ones."""
    return _run_feed_pipeline(spark, data_dir, lake_dir, "orderrows").read(SERVING)


def schema_evolution_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the bronze order change log with ``sales_channel``, an undeclared column found only in later files.

    New columns are merged into the bronze schema automatically. Existing rows stay null in those
    columns and are not appended again, and the serving view keeps its declared schema.
    """
    bronze_df = _load_with_schema_evolution(
        Lake.open(spark, lake_dir), data_dir, "orders"
    ).read(BRONZE)
    return bronze_df.select(
        *ORDER.columns, INGESTED_AT, _resolve_added_column(bronze_df, "sales_channel")
    )


def schema_evolution_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return silver customers and orders with the undeclared columns found only in later files.

    An added column alone never triggers a new version or a row update, and the serving views exclude it.
    """
    lake = Lake.open(spark, lake_dir)

    def load_silver(feed: str) -> DataFrame:
        silver_df = _load_with_schema_evolution(lake, data_dir, feed).read(SILVER)
        is_current = (
            col(IS_CURRENT)
            if IS_CURRENT in silver_df.columns
            else lit(True).alias(IS_CURRENT)
        )
        added_columns = (
            _resolve_added_column(silver_df, name)
            for name in ("loyalty_tier", "sales_channel")
        )
        business_key = col(*CSV_FEEDS[feed].key).alias("business_key")
        return silver_df.select(
            lit(feed).alias("entity"),
            business_key,
            INGESTED_AT,
            is_current,
            *added_columns,
        )

    return union_all(
        run_all(spark, partial(load_silver, "customer"), partial(load_silver, "orders"))
    )


def draft_contract_from_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Infer a draft data contract from each feed's files; write the drafts and skipped record counts to audit tables."""
    lake = Lake.open(spark, lake_dir)
    records = split_records(read_table(spark, data_dir, "csv_lines"))
    skipped_counts = (
        records.dropna(subset=REASON)
        .groupBy(*FEED_FILE, REASON)
        .agg(expr("count_if(line_no <> 1) AS records"))
    )
    draft_contracts, _ = run_all(
        spark,
        partial(lake.store, AUDIT, "draft_contracts", infer_column_types(records)),
        partial(lake.store, AUDIT, "draft_contracts_skipped", skipped_counts),
    )
    return draft_contracts


def dq_contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the header of every order and order line file with the declared columns, in PascalCase."""
    expected_headers = {
        feed: [name.title().replace("_", "") for name in CSV_FEEDS[feed].columns]
        for feed in ("orders", "orderrows")
    }
    return compare_headers(read_table(spark, data_dir, "csv_lines"), expected_headers)


def _land_latest_snapshot(
    spark: SparkSession, data_dir: str, lake_dir: str | None, feed: str
) -> DataFrame:
    landing = CsvLanding(Lake.open(spark, lake_dir), CSV_FEEDS[feed])
    landing.land(read_feed(spark, data_dir, feed).newest())
    return landing.read()


def _land_all(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> dict[str, CsvLanding]:
    lake = Lake.open(spark, lake_dir)
    landings = {feed: CsvLanding(lake, entity) for feed, entity in CSV_FEEDS.items()}

    def land_feed(feed: str) -> None:
        landings[feed].land(read_feed(spark, data_dir, feed))

    run_all(spark, *(partial(land_feed, feed) for feed in landings))
    return landings


def _load_with_schema_evolution(lake: Lake, data_dir: str, feed: str) -> EntityFlow:
    """Process each load through all layers in a separate run, keeping undeclared columns, and return the flow."""
    landing = CsvLanding(lake, CSV_FEEDS[feed], keep_new_columns=True)
    flow = EntityFlow(lake, CSV_FEEDS[feed])
    for load in read_feed(lake.spark, data_dir, feed).each():
        landing.land(load)
        flow.run()
    return flow


def _resolve_added_column(df: DataFrame, name: str) -> Column:
    """Resolve an undeclared column by normalized name and cast it to string, defaulting to null if it is missing."""
    matching_columns = (
        col(column)
        for column in df.columns
        if normalized_name(column) == normalized_name(name)
    )
    return next(matching_columns, lit(None)).cast("string").alias(name)


def _run_feed_pipeline(
    spark: SparkSession, data_dir: str, lake_dir: str | None, feed: str
) -> EntityFlow:
    lake = Lake.open(spark, lake_dir)
    entity = CSV_FEEDS[feed]
    landing = CsvLanding(lake, entity)
    flow = EntityFlow(lake, entity)
    delivery = read_feed(spark, data_dir, feed)
    landing.land(delivery.backlog())
    flow.run(steps=(BRONZE, SILVER))
    landing.land(delivery.newest())
    flow.run()
    return flow
