"""Jobs that upsert fact tables (SCD Type 1), keeping one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapstrata.entity import Detect
from snapstrata.jobs.common import TO_SILVER, run_pending_loads, loaded_one_by_one
from snapstrata.names import (
    BRONZE,
    CHANGE_COUNT,
    INGESTED_AT,
    LOADED_AT,
    SCD1_HASH,
    SILVER,
    UPDATED_AT,
)
from snapstrata.operators.upsert import count_partition_changes
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER, ORDERROW

ORDER_WITH_REVERTS = ORDER.variant("order_with_reverts", detect=Detect.CHANGES)


def scd1_orders_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert orders into silver and return them with first-loaded and last-updated timestamps."""
    silver_df = loaded_one_by_one(
        Lake.open(spark, lake_dir), data_dir, ORDER, TO_SILVER
    ).read(SILVER)
    return silver_df.select(
        *ORDER.columns, INGESTED_AT, SCD1_HASH, LOADED_AT, UPDATED_AT, "order_year"
    )


def scd1_orderrows_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert order lines into silver and return them with first-loaded and last-updated timestamps."""
    silver_df = loaded_one_by_one(
        Lake.open(spark, lake_dir), data_dir, ORDERROW, TO_SILVER
    ).read(SILVER)
    return silver_df.select(*ORDERROW.columns, INGESTED_AT, LOADED_AT, UPDATED_AT)


def scd1_orders_with_reverts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert orders into silver, including reverts to earlier values, and return them with their change counts."""
    silver_df = run_pending_loads(
        spark, data_dir, lake_dir, ORDER_WITH_REVERTS, TO_SILVER
    ).read(SILVER)
    return silver_df.select(
        *ORDER.columns,
        LOADED_AT,
        UPDATED_AT,
        silver_df[CHANGE_COUNT].alias("change_count"),
    )


def scd1_orders_partition_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge order loads into silver sequentially and return change counts per load and year partition."""
    flow = loaded_one_by_one(Lake.open(spark, lake_dir), data_dir, ORDER, TO_SILVER)
    return count_partition_changes(flow.read(BRONZE), ORDER.key, "order_year")
