"""Jobs for full and incremental loads, failure recovery and layer rebuilds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, max_by

from snapstrata.entity import Entity
from snapstrata.jobs.common import TO_BRONZE, TO_GOLD, TO_SILVER, loaded_one_by_one
from snapstrata.names import (
    BRONZE,
    GOLD,
    INGESTED_AT,
    IS_CURRENT,
    SILVER,
    VALID_FROM,
    VALIDITY_COLUMNS,
)
from snapstrata.operators.stacking import union_all, union_labelled
from snapstrata.plans.build import (
    apply_each_load,
    build,
    check_layers,
    layer_row_counts,
)
from snapstrata.plans.drills import simulate_restarts
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.plans.load_log import LoadLog
from snapstrata.retail import CUSTOMER, ENTITIES, ORDER, ORDERROW, PRODUCT
from snapstrata.session import run_all
from snapstrata.sources.snapshots import read_delivery


def full_build_all_entities(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Build the given entities from landing to serving and return the row count of each layer.

    If an entity fails, the remaining entities still run to completion before the errors are raised.
    """
    lake = Lake.open(spark, lake_dir)
    build(lake, entities, partial(read_delivery, spark, data_dir)).raise_failures()
    return layer_row_counts(lake, entities)


def delta_load_all_entities(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Load new snapshots incrementally, one per run, and report the rows each load inserted and updated.

    The layers are validated after every load. A failing entity stops at the failed load, and errors
    are raised once the other entities finish.
    """
    lake = Lake.open(spark, lake_dir)
    apply_each_load(
        lake, entities, partial(read_delivery, spark, data_dir)
    ).raise_failures()
    return union_all(
        LoadLog(EntityFlow(lake, entity)).read() for entity in entities
    ).drop("deleted_rows")


def dq_layer_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Run all data quality checks on the stored layers and return a combined report.

    Existing layers are checked as is, even if loads are pending. Only entities with no tables in
    the lake are built first.
    """
    lake = Lake.open(spark, lake_dir)
    missing_entities = [
        entity
        for entity in entities
        if not any(EntityFlow(lake, entity).version_numbers().values())
    ]
    build(
        lake, missing_entities, partial(read_delivery, spark, data_dir), TO_GOLD
    ).raise_failures()
    return check_layers(lake, entities).rows


def resume_after_failure(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Interrupt and restart the latest customer load twice, then count bronze rows and silver versions per customer."""
    flow = EntityFlow(Lake.open(spark, lake_dir), CUSTOMER)
    delivery = read_delivery(spark, data_dir, CUSTOMER)
    flow.run(delivery.backlog(), TO_SILVER)
    simulate_restarts(flow, delivery.newest())
    bronze = flow.read(BRONZE)
    silver = flow.read(SILVER)
    bronze_counts = bronze.groupBy("customer_key").agg(count("*").alias("bronze_rows"))
    version_stats = silver.groupBy("customer_key").agg(
        count("*").alias("version_count"),
        count_if(IS_CURRENT).alias("current_versions"),
        F.min(VALID_FROM).alias("first_valid_from"),
        F.max(VALID_FROM).alias("current_valid_from"),
        max_by("city", VALID_FROM).alias("city"),
        max_by("company", VALID_FROM).alias("company"),
    )
    return bronze_counts.join(version_stats, "customer_key", "full")


def silver_rebuild_from_bronze(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver product history and the downstream gold table from the full bronze log."""
    flow = EntityFlow(Lake.open(spark, lake_dir), PRODUCT)
    flow.run(read_delivery(spark, data_dir, PRODUCT), TO_BRONZE)
    flow.full_refresh(SILVER)
    return flow.read(SILVER).select(*PRODUCT.columns, *VALIDITY_COLUMNS)


def bronze_orders_repartition(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Migrate an unpartitioned bronze order table to year partitions and summarize it by year and load.

    If the table does not exist, it is first created unpartitioned. The latest load is appended after
    the migration, using the new partition layout.
    """
    lake = Lake.open(spark, lake_dir)
    flow = EntityFlow(lake, ORDER)
    delivery = read_delivery(spark, data_dir, ORDER)
    if not flow.bronze.exists:
        EntityFlow(lake, replace(ORDER, partition=None)).run(
            delivery.backlog(), TO_BRONZE
        )
    flow.repartition_bronze()
    flow.run(delivery, TO_BRONZE)
    bronze = flow.read(BRONZE)
    return bronze.groupBy("order_year", INGESTED_AT).agg(
        count("*").alias("row_count"),
        F.min("order_key").alias("min_order_key"),
        F.max("order_key").alias("max_order_key"),
    )


def silver_gold_file_layout(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the fact loads one at a time and report silver and gold row counts, file counts and sizes per year."""
    lake = Lake.open(spark, lake_dir)
    flows = run_all(
        spark,
        *(
            partial(loaded_one_by_one, lake, data_dir, fact, TO_GOLD)
            for fact in (ORDER, ORDERROW)
        ),
    )
    file_stats_by_entity = {
        flow.entity.name: union_labelled(
            "layer",
            {layer: _get_file_stats(flow.read(layer)) for layer in (SILVER, GOLD)},
        )
        for flow in flows
    }
    return (
        union_labelled("entity", file_stats_by_entity)
        .groupBy("entity", "layer", "order_year")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_file_bytes"),
        )
    )


def _get_file_stats(df: DataFrame) -> DataFrame:
    """Return the order year, path, size in bytes and row count of each input file of ``df``."""
    year = "order_year" if "order_year" in df.columns else "int(NULL)"
    path, size = (
        ("_metadata.file_path", "_metadata.file_size")
        if df.inputFiles()
        else ("''", "0L")
    )
    return (
        df.selectExpr(f"{year} AS order_year", f"{path} AS path", f"{size} AS bytes")
        .groupBy(1, 2, 3)
        .count()
    )
