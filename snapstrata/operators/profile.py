"""Compute exact statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    log2,
    struct,
    when,
)

from snapstrata.functions.columns import is_finite

_BANDS_PER_DOUBLING = 256


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row, missing, distinct and negative counts, minimum and maximum per ``group_col``.

    Null, NaN and infinite values count as missing. Distinct counts of integers use full 64-bit precision.
    """
    dtypes = dict(df.dtypes)
    value_structs = [
        _numeric_value_struct(position, name, dtypes[name])
        for position, name in enumerate(columns)
    ]
    value = coalesce("fraction", col("whole").cast("double"))
    return (
        df.select(group_col, inline(array(*value_structs)))
        .groupBy(group_col, "position", "whole", "fraction")
        .agg(count("*").alias("rows"))
        .groupBy(group_col, get(lit(list(columns)), "position").alias("column_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(value.isNull(), col("rows")).otherwise(0)).alias(
                "missing_count"
            ),
            count(value).alias("distinct_count"),
            F.sum(when(value < 0, col("rows")).otherwise(0)).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def _numeric_value_struct(position: int, name: str, data_type: str) -> Column:
    """Wrap a numeric column in a common struct schema, with integers in ``whole`` and floats in ``fraction``."""
    int_value, float_value = col(name), lit(None)
    if data_type in ("float", "double"):
        int_value = lit(None)
        float_value = when(is_finite(name), col(name))
    return struct(lit(position), int_value, float_value).cast(
        "struct<position: int, whole: bigint, fraction: double>"
    )


def lower_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's row count as ``size`` and its exact ``median``, the value at rank ceil(size / 2).

    ``value_col`` must be positive. Spark's exact percentile holds all of a key's values in one task.
    This instead aggregates duplicate values, locates the median's bin in a fine-grained logarithmic
    histogram, and sorts only the distinct values in that bin.
    """
    value_counts = df.groupBy(key, value_col).agg(count("*").alias("_rows"))
    value_counts = value_counts.withColumn(
        "_band", floor(log2(value_col) * _BANDS_PER_DOUBLING)
    )
    key_window = Window.partitionBy(key)
    median_bins = (
        value_counts.groupBy(key, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumn("size", F.sum("_band_rows").over(key_window))
        .withColumn(
            "_below",
            F.sum("_band_rows").over(key_window.orderBy("_band")) - col("_band_rows"),
        )
        .withColumn("_position", expr("(size + 1) DIV 2 - _below"))
        .filter("_position BETWEEN 1 AND _band_rows")
    )
    return (
        value_counts.join(median_bins, [key, "_band"])
        .withColumn(
            "_through",
            F.sum("_rows").over(Window.partitionBy(key, "_band").orderBy(value_col)),
        )
        .filter("_position BETWEEN _through - _rows + 1 AND _through")
        .select(key, "size", col(value_col).alias("median"))
    )
