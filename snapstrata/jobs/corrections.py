"""Jobs that correct previously loaded data: PII erasure and load rollback."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from snapstrata.names import GOLD, SILVER, VALIDITY_COLUMNS
from snapstrata.plans.corrections import erase_personal_data, withdraw_load
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.retail import CUSTOMER, ORDERROW
from snapstrata.sources.snapshots import read_delivery


def erase_expired_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    expired_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Erase the PII of expired accounts, then apply the latest load and return the customer history."""
    flow = EntityFlow(Lake.open(spark, lake_dir), CUSTOMER)
    delivery = read_delivery(spark, data_dir, CUSTOMER)
    flow.run(delivery.backlog())
    erase_personal_data(flow, flow.read(GOLD).filter(col("end_dt") < expired_before))
    flow.run(delivery.newest())
    return flow.erased.flag(
        flow.read(SILVER).select(*CUSTOMER.columns, *VALIDITY_COLUMNS), "erased"
    )


def withdraw_faulty_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    faulty: datetime | None = None,
) -> DataFrame:
    """Roll back the order line load ``faulty`` (default: the second latest) and return the affected gold rows.

    Rows marked ``removed`` have their old values; rows marked ``corrected`` have their new values.
    """
    flow = EntityFlow(Lake.open(spark, lake_dir), ORDERROW)
    delivery = read_delivery(spark, data_dir, ORDERROW)
    flow.run(delivery)
    key = list(ORDERROW.key)
    values = struct(*ORDERROW.tracked)
    before_df = flow.read(GOLD).select(*key, values.alias("old"))
    for load_ts in [faulty] if faulty else delivery.loads[-2:-1]:
        withdraw_load(flow, load_ts)
    diff_df = before_df.join(
        flow.read(GOLD).select(*key, values.alias("new")), key, "left"
    ).filter("NOT old <=> new")
    effect_expr = "IF(new IS NULL, 'removed', 'corrected') AS effect"
    return diff_df.withColumn("shown", coalesce("new", "old")).selectExpr(
        *key, effect_expr, "shown.*"
    )
