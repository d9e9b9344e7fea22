"""Forward fill, as-of joins and day counts for daily time series with gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from snapstrata.operators.joins import lookup_join
from snapstrata.operators.ordered import explode_range, running_total

QUOTED_DATE = "quoted_date"


def forward_fill(quotes: DataFrame, key: Sequence[str], date_col: str) -> DataFrame:
    """Forward-fill each key's quotes to one row per day, through the latest date across all keys.

    ``quotes`` has at most one row per key and date, so the date range bounds each key's window. Long gaps
    are distributed across tasks before they are filled. ``quoted_date`` is the date of the source quote.
    """
    next_date = lead(date_col).over(Window.partitionBy(*key).orderBy(date_col))
    spans = quotes.withColumn(
        "_last_day", quotes.agg(F.max(date_col)).scalar()
    ).withColumn("_through", coalesce(date_sub(next_date, 1), "_last_day"))
    filled = explode_range(
        spans, unix_date(date_col), unix_date("_through"), "_day"
    ).withColumnRenamed(date_col, QUOTED_DATE)
    return filled.withColumn(date_col, date_from_unix_date("_day")).select(
        *quotes.columns, QUOTED_DATE
    )


def join_last_quote(
    df: DataFrame, quotes: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to its key's latest quote at or before ``time_col``. Unmatched rows get nulls.

    The distinct lookup times are unioned with the quotes, sorted and resolved once each. This turns
    the as-of join into an equi-join, regardless of key skew or the gaps between quotes. A quote with
    a null time sorts before all others.
    """
    join_keys = [*key, time_col]
    quote_structs = quotes.select(
        *join_keys, struct(*quotes.drop(*join_keys).columns).alias("_quote")
    )
    timeline = quote_structs.unionByName(
        df.select(join_keys).dropna().distinct(), allowMissingColumns=True
    )
    time_window = Window.partitionBy(*key).orderBy(time_col, isnull("_quote"))
    as_of_quotes = timeline.withColumn(
        "_answer", last("_quote", ignorenulls=True).over(time_window)
    ).filter("_quote IS NULL")
    return lookup_join(df, as_of_quotes.select(*join_keys, "_answer.*"), join_keys)


def count_days_between(
    df: DataFrame, dates: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Add the number of distinct ``dates`` in the interval ``(start, end]`` as ``output_col``.

    ``dates`` has a single date column. Each row looks up two cumulative counts, so its cost does not
    depend on the length of its interval.
    """
    epoch_days = (
        dates.select(unix_date(*dates.columns).alias("_day"), lit(1).alias("_counts"))
        .dropna()
        .distinct()
    )
    lower_bound, upper_bound = epoch_days.agg(
        zeroifnull(F.min("_day")) - 1, zeroifnull(F.max("_day"))
    ).first()
    date_spine = (
        df.sparkSession.range(lower_bound, upper_bound + 1)
        .toDF("_day")
        .join(epoch_days, "_day", "left")
    )
    cumulative_counts = running_total(
        date_spine, ["_day"], zeroifnull("_counts"), "_so_far"
    ).select("_day", "_so_far")
    for count_col, endpoint in (("_at_start", start), ("_at_end", end)):
        clipped = when(
            endpoint.isNotNull(),
            greatest(lit(lower_bound), least(unix_date(endpoint), lit(upper_bound))),
        )
        df = lookup_join(
            df.withColumn("_day", clipped),
            cumulative_counts.toDF("_day", count_col),
            "_day",
        ).drop("_day")
    return df.withColumn(output_col, col("_at_end") - col("_at_start")).drop(
        "_at_start", "_at_end"
    )
