"""Compute global running totals and row numbers without a single-partition window.

Rows are range-partitioned into roughly equal partitions and materialized, so a task retry cannot
move a row to another partition. Each partition is then processed independently and offset by the
total of the preceding ones. Only one value per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from snapstrata.session import materialize

HOT_KEY_ROWS = 100_000
_RANGE_CHUNK = 10_000
# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_IDS_PER_PARTITION = 1 << 33


def has_hot_key(
    df: DataFrame, key: Sequence[str], max_rows: int = HOT_KEY_ROWS
) -> bool:
    """Check whether any key exceeds ``max_rows``, the row limit for one window partition."""
    return not df.groupBy(*key).count().filter(col("count") > max_rows).isEmpty()


def running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer ``weight`` as ``output_col``. ``order_by`` must be unique per row."""
    partitioned = _materialize_ranges(df, order_by)
    partition_window = Window.partitionBy("_range").orderBy("_index")
    total = _range_offset(partitioned, weight) + F.sum(weight).over(partition_window)
    return partitioned.withColumn(output_col, total).drop("_range", "_index")


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1 as ``output_col``. ``order_by`` must be unique per row."""
    partitioned = _materialize_ranges(df, order_by)
    row_number = _range_offset(partitioned, lit(1)) + col("_index") + 1
    return partitioned.withColumn(output_col, row_number).drop("_range", "_index")


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, stored in ``output_col``.

    Long ranges are split into chunks and repartitioned before they are expanded.
    """
    chunks = df.filter(start <= end).withColumn(
        "_chunk", explode(sequence(start, end, lit(_RANGE_CHUNK)))
    )
    chunk_end = least(col("_chunk") + (_RANGE_CHUNK - 1), end)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(num_partitions)
        .withColumn(output_col, explode(sequence("_chunk", chunk_end)))
        .drop("_chunk")
    )


def _materialize_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialize ``df``, adding a zero-based partition ID ``_range`` and row ``_index``."""
    row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_index": row_index}),
        "ranges",
    )


def _range_offset(partitioned: DataFrame, weight: Column) -> Column:
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
