"""Jobs that publish data for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, month, struct

from snapstrata.entity import Entity
from snapstrata.jobs.common import run_pending_loads
from snapstrata.names import BRONZE, GOLD, SERVING, SILVER
from snapstrata.operators.cleanse import PRODUCTION, mask_pii
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.stacking import union_labelled
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.retail import (
    CALENDAR,
    CUSTOMER,
    ENTITIES,
    FX,
    ORDER,
    ORDERROW,
    PRODUCT,
    STORE,
)
from snapstrata.session import run_all
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_delivery, read_latest


def customers_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load customers through landing, bronze, SCD2 silver and gold, and return the current records."""
    return run_pending_loads(spark, data_dir, lake_dir, CUSTOMER).read(SERVING)


def products_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load products through landing, bronze, SCD2 silver and gold, and return the current records."""
    return run_pending_loads(spark, data_dir, lake_dir, PRODUCT).read(SERVING)


def stores_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load stores through landing, bronze, SCD2 silver and gold; return current records, including closed stores."""
    return run_pending_loads(spark, data_dir, lake_dir, STORE).read(SERVING)


def orders_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load and return orders with corrections applied. Bronze, silver and gold are partitioned by ``order_year``."""
    return run_pending_loads(spark, data_dir, lake_dir, ORDER).read(SERVING)


def orderrows_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load and return order lines with corrections applied, one row per order and line number."""
    return run_pending_loads(spark, data_dir, lake_dir, ORDERROW).read(SERVING)


def calendar_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the calendar and return the latest ingested record for each day."""
    return run_pending_loads(spark, data_dir, lake_dir, CALENDAR).read(SERVING)


def fx_rates_to_serving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load exchange rates and return the latest ingested rate for each day and currency pair."""
    return run_pending_loads(spark, data_dir, lake_dir, FX).read(SERVING)


def serving_views_across_sessions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Query each serving view by name from a separate session and count row changes caused by the latest load."""
    lake = Lake.open(spark, lake_dir)
    reader_session = spark.newSession()
    layers = (BRONZE, SILVER, GOLD, SERVING)

    def count_row_changes(entity: Entity) -> tuple:
        flow = EntityFlow(lake, entity)
        delivery = read_delivery(spark, data_dir, entity)
        snapshots = []
        for label, loads in (
            ("earlier", delivery.backlog()),
            ("later", delivery.newest()),
        ):
            flow.run(loads, layers)
            serving_df = reader_session.table(lake.catalog_name(SERVING, entity.name))
            snapshots.append(
                serving_df.select(*entity.key, struct(*entity.published).alias(label))
            )
        joined_df = snapshots[0].join(snapshots[1], list(entity.key), "full")
        count_exprs = (
            "count(earlier)",
            "count(later)",
            "count_if(earlier IS NULL)",
            "count_if(earlier <> later)",
        )
        return entity.name, *joined_df.selectExpr(*count_exprs).first()

    schema = "entity string, rows_before bigint, rows_after bigint, added_rows bigint, changed_rows bigint"
    return literal_rows(
        spark,
        run_all(spark, *(partial(count_row_changes, entity) for entity in entities)),
        schema,
    )


def gold_orders_year_read(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Count orders by month and currency for ``year``, which defaults to the latest year.

    The latest year is determined from the gold partition directories. Partition pruning limits the
    serving view query to that year's files.
    """
    flow = EntityFlow(Lake.open(spark, lake_dir), ORDER)
    flow.run(read_delivery(spark, data_dir, ORDER), (BRONZE, SILVER, GOLD, SERVING))
    if year is None:
        year = max(flow.gold.current().partitions().keys() - {None}, default=None)
    return (
        flow.read(SERVING)
        .filter(col("order_year") == lit(year))
        .groupBy(
            "order_year", month("order_date").alias("month_number"), "currency_code"
        )
        .agg(
            count("*").alias("order_count"),
            count_if(isnull("delivery_date")).alias("undelivered_count"),
        )
    )


def pii_mask_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    environments: Sequence[str] = (PRODUCTION, "dev"),
    salt: str = "",
) -> DataFrame:
    """Publish the latest customers once per environment, with PII hashed outside production."""
    lake = Lake.open(spark, lake_dir)
    latest_df = read_latest(spark, data_dir, CUSTOMER)
    published_by_env = {}
    for environment in environments:
        masked_df = mask_pii(
            published_by_env.get(PRODUCTION, latest_df),
            CUSTOMER.personal,
            environment,
            salt,
        )
        published_by_env[environment] = lake.store(
            GOLD, f"customer_{environment}", masked_df
        )
    return union_labelled("environment", published_by_env)


def serving_row_level_security(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a view that restricts each country's readers to orders from that country's stores.

    Readers query ``serving_orders_for('DE')``. The result contains the rows visible to each role.
    """
    stores_df = (
        read_latest(spark, data_dir, STORE)
        .selectExpr("store_key", "country_code AS reader_role")
        .dropna()
    )
    orders_df = lookup_join(
        read_latest(spark, data_dir, ORDER), stores_df, "store_key", "inner"
    )
    role_orders_df = orders_df.select("reader_role", *ORDER.columns)
    return Lake.open(spark, lake_dir).publish_role_view(
        "orders_for", role_orders_df, "reader_role"
    )
