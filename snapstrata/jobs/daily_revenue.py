"""Daily revenue per store, updated incrementally as orders and order lines are added or corrected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from snapstrata.contract import Contract
from snapstrata.functions.columns import sum_columns
from snapstrata.jobs.sales import order_sales
from snapstrata.names import GOLD
from snapstrata.operators.joins import lookup_join
from snapstrata.plans.lake import Lake
from snapstrata.plans.latest_table import LatestTable
from snapstrata.retail import ORDER, ORDERROW
from snapstrata.session import materialize, run_all
from snapstrata.sources.snapshots import Delivery, read_delivery

DAILY_REVENUE = Contract(
    {
        "order_date": "date",
        "store_key": "bigint",
        "line_count": "bigint",
        "order_count": "bigint",
        "units": "bigint",
        "revenue": "double",
    },
    required=("order_date",),
)
_GROUP_COLUMNS = ("order_date", "store_key")


class DailyRevenue:
    """Maintains the daily revenue table and its source tables of latest orders and order lines."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.orders = LatestTable(lake, ORDER)
        self.lines = LatestTable(lake, ORDERROW)
        self.table = lake.table(GOLD, "daily_revenue", DAILY_REVENUE)

    def apply(self, orders: Delivery, lines: Delivery) -> None:
        """Ingest new loads and recompute only the affected groups. Reapplying a load is a no-op."""
        with self.lake.exclusive("daily_revenue"):
            run_all(
                self.lake.spark,
                partial(self.orders.apply, orders),
                partial(self.lines.apply, lines),
            )
            source_versions = [
                self.orders.table.current().number,
                self.lines.table.current().number,
            ]
            processed_versions = self.table.note("source_versions")
            if processed_versions == source_versions:
                return
            if processed_versions is None:
                totals = _aggregate_revenue(
                    self.orders.table.read(), self.lines.table.read()
                )
            else:
                totals = self._refreshed(
                    materialize(self.affected_groups(*processed_versions), "groups")
                )
            self.table.overwrite(totals, source_versions=source_versions)

    def affected_groups(self, orders_version: int, lines_version: int) -> DataFrame:
        """Return the old and new group keys of orders whose header or lines changed since the given versions."""
        changed_keys = self.orders.changed_since(orders_version).select("order_key")
        changed_keys = changed_keys.union(
            self.lines.changed_since(lines_version).select("order_key")
        ).distinct()
        orders_table = self.orders.table
        order_versions = orders_table.read(orders_table.version(orders_version)).union(
            orders_table.read()
        )
        return (
            _with_group_key(order_versions.join(changed_keys, "order_key", "left_semi"))
            .select("_group")
            .distinct()
        )

    def _refreshed(self, group_keys: DataFrame) -> DataFrame:
        orders = _with_group_key(self.orders.table.read()).join(
            group_keys, "_group", "left_semi"
        )
        lines = lookup_join(
            self.lines.table.read(),
            orders.select("order_key"),
            "order_key",
            "left_semi",
        )
        unaffected_totals = (
            _with_group_key(self.table.read())
            .join(group_keys, "_group", "left_anti")
            .drop("_group")
        )
        return unaffected_totals.unionByName(_aggregate_revenue(orders, lines))


def incremental_daily_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the daily revenue table by applying the backlog and then the latest load."""
    revenue = DailyRevenue(Lake.open(spark, lake_dir))
    orders = read_delivery(spark, data_dir, ORDER)
    lines = read_delivery(spark, data_dir, ORDERROW)
    revenue.apply(orders.backlog(), lines.backlog())
    revenue.apply(orders.newest(), lines.newest())
    return revenue.table.read()


def _with_group_key(df: DataFrame) -> DataFrame:
    """Add the grouping columns as a struct join key, so that joins are null-safe on ``store_key``."""
    return df.withColumn("_group", struct(*_GROUP_COLUMNS))


def _aggregate_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        order_sales(orders, lines)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("order_count"),
            *sum_columns("line_count", "units", "revenue"),
        )
    )
