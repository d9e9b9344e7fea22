"""Forecast daily demand per product category.

Demand is modelled as a category's level multiplied by month and weekday factors. The seasonal
factors are shared by all categories, which keeps them stable for low-volume categories.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, posexplode, when

from snapstrata.models.records import report_quality
from snapstrata.names import GOLD
from snapstrata.operators.joins import lookup_join
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER, ORDERROW, PRODUCT
from snapstrata.session import materialize
from snapstrata.sources.snapshots import read_latest

_YEAR = timedelta(days=365)
# Fraction of the historical yearly growth that is carried into the forecast.
_DAMPING = 0.5
_FIT_ITERATIONS = 20


@dataclass(frozen=True)
class Seasonality:
    """Multiplicative month and weekday factors for demand.

    Attributes:
        scale: Converts the product of the two factors to a day's share of the past year's units, including growth.
    """

    months: Mapping[int, float]
    weekdays: Mapping[int, float]
    scale: float = 1.0

    def share(self, day: date) -> float:
        """Return the expected demand on ``day`` per unit sold in the year before the forecast."""
        return float(
            self.scale
            * self.months.get(day.month, 1.0)
            * self.weekdays.get(day.weekday(), 1.0)
        )

    @classmethod
    def fit(cls, history_df: DataFrame, start: date) -> Seasonality:
        """Fit seasonality on all days before ``start``. Only daily totals are collected to the driver.

        Factors for the month, the weekday and each whole year back from ``start`` are fitted jointly,
        so that growth is not mistaken for seasonality. A trend is fitted to the yearly factors,
        weighted by units sold, and extrapolated with damping.
        """
        daily_totals = dict(history_df.groupBy("day").sum("units").collect())
        days = _date_range(min(daily_totals, default=start), start - timedelta(days=1))
        units = np.array([daily_totals.get(day, 0) for day in days], dtype=float)
        years_back = np.arange(len(days))[::-1] // _YEAR.days
        if not units[years_back == 0].any():
            return cls({}, {}, 0.0)
        months = np.array([day.month for day in days])
        weekdays = np.array([day.weekday() for day in days])
        levels, month_factors, weekday_factors = _fit_seasonal_factors(
            units, years_back, months, weekdays
        )

        yearly_units = np.bincount(years_back, units)
        years = np.flatnonzero(yearly_units)
        trend = (
            np.polyfit(-years, np.log(levels[years]), 1, w=yearly_units[years])[0]
            if len(years) > 1
            else 0.0
        )
        unscaled = cls(
            {month: month_factors[month] for month in months},
            {day: weekday_factors[day] for day in weekdays},
        )
        past_year_total = sum(map(unscaled.share, days[-_YEAR.days :]))
        return cls(
            unscaled.months,
            unscaled.weekdays,
            np.exp(_DAMPING * trend) / past_year_total,
        )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    start: date = date(2025, 10, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Forecast each category's daily units from ``start`` through ``end`` using earlier demand.

    Reports the absolute error alongside a baseline that predicts the mean of the preceding period of equal length.
    """
    lake = Lake.open(spark, lake_dir)
    horizon = _date_range(start, end)
    demand_df = materialize(read_daily_demand(spark, data_dir), "demand")
    history_df = demand_df.filter(col("day") < start)
    seasonality = Seasonality.fit(history_df, start)

    def sum_units_since(first_day: date) -> Column:
        return F.sum(when(col("day") >= first_day, col("units")).otherwise(0))

    shares = expr(
        f"array({', '.join(f'{seasonality.share(day)!r}D' for day in horizon)})"
    )
    forecast_df = (
        history_df.groupBy("category_key")
        .agg(
            sum_units_since(start - _YEAR).alias("past_year"),
            sum_units_since(start - timedelta(days=len(horizon))).alias("past_period"),
        )
        .select("*", posexplode(shares).alias("days_ahead", "share"))
        .withColumn("day", date_add(lit(start), "days_ahead"))
        .join(demand_df, ["category_key", "day"], "left")
        .selectExpr(
            "category_key",
            "day AS forecast_date",
            "zeroifnull(units) AS actual_units",
            "past_year * share AS forecast_units",
            f"past_period / {len(horizon)} AS baseline_units",
        )
    )
    stored_df = lake.store(GOLD, "category_demand_forecast", forecast_df)
    metrics_df = stored_df.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS absolute_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_absolute_error",
    )
    report_quality(lake, "category_demand", metrics_df.first().asDict())
    return stored_df.drop("baseline_units")


def read_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ``units`` ordered per ``category_key`` and ``day``, excluding returns."""
    lines_df = read_latest(spark, data_dir, ORDERROW).filter("quantity > 0")
    lines_df = lookup_join(
        lines_df,
        read_latest(spark, data_dir, PRODUCT).dropna(subset="category_key"),
        "product_key",
        "inner",
    )
    lines_df = lookup_join(
        lines_df,
        read_latest(spark, data_dir, ORDER).dropna(subset="order_date"),
        "order_key",
        "inner",
    )
    return lines_df.groupBy("category_key", col("order_date").alias("day")).agg(
        F.sum("quantity").alias("units")
    )


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _fit_seasonal_factors(
    units: np.ndarray, *groupings: np.ndarray
) -> list[np.ndarray]:
    """Fit multiplicative factors to the totals of ``units`` in each grouping by iterative proportional fitting."""
    factors = [np.ones(labels.max() + 1) for labels in groupings]
    fitted = np.ones(len(units))
    for _ in range(_FIT_ITERATIONS):
        for labels, factor in zip(groupings, factors, strict=True):
            expected = np.bincount(labels, fitted)
            correction = np.divide(
                np.bincount(labels, units),
                expected,
                out=np.ones(len(factor)),
                where=expected > 0,
            )
            factor *= correction
            fitted *= correction[labels]
    return factors
