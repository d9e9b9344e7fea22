"""Jobs that extend the calendar and exchange rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from snapstrata.entity import Entity
from snapstrata.functions.calendar import calendar_attributes
from snapstrata.functions.columns import is_positive
from snapstrata.jobs.common import TO_BRONZE
from snapstrata.operators.series import QUOTED_DATE, forward_fill
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.retail import CALENDAR, FX
from snapstrata.sources.snapshots import read_delivery, read_latest, read_snapshots


def calendar_extend(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, days: int = 31
) -> DataFrame:
    """Extend the source calendar by ``days`` days, serving the derived rows until source rows replace them."""
    max_date = (
        read_snapshots(spark, data_dir, CALENDAR).agg(F.max("calendar_date")).scalar()
    )
    next_dates = (
        spark.range(1, days + 1)
        .select(date_add(max_date, col("id").cast("int")).alias("day"))
        .dropna()
    )
    return _served(
        next_dates.select(*calendar_attributes(col("day"))),
        data_dir,
        lake_dir,
        CALENDAR,
    )


def fx_roll_forward(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Roll the rates of the latest source date forward one day, serving them until the actual rates arrive."""
    max_date = (
        read_snapshots(spark, data_dir, FX)
        .dropna(subset=list(FX.key))
        .agg(F.max("rate_date"))
        .scalar()
    )
    latest_rates = read_latest(spark, data_dir, FX).filter(col("rate_date") == max_date)
    return _served(
        latest_rates.withColumn("rate_date", date_add("rate_date", 1)),
        data_dir,
        lake_dir,
        FX,
    )


def fx_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rates for each currency pair, forward-filling gaps with the last valid rate."""
    rates = filter_valid_rates(read_latest(spark, data_dir, FX))
    daily_rates = forward_fill(rates, ("from_currency", "to_currency"), "rate_date")
    return daily_rates.withColumn("is_filled", col(QUOTED_DATE) < col("rate_date"))


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Keep only finite, positive exchange rates."""
    return rates.filter(is_positive("exchange_rate"))


def _served(
    derived_df: DataFrame, data_dir: str, lake_dir: str | None, entity: Entity
) -> DataFrame:
    flow = EntityFlow(Lake.open(derived_df.sparkSession, lake_dir), entity)
    flow.run(read_delivery(derived_df.sparkSession, data_dir, entity), TO_BRONZE)
    flow.add_derived(derived_df)
    return derived_df
