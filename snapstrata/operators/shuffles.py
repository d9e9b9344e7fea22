"""Repartition by key in a single shuffle, keeping partition sizes bounded as the table grows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

TASK_ROWS = 500_000
HOT_KEY_ROWS = 100_000
_ROWS_PER_SAMPLE = 2_000


def shuffle_by_key(
    df: DataFrame,
    key: Sequence[str],
    pre_reduce: Callable[[DataFrame], DataFrame],
    num_ranges: int | None = None,
) -> DataFrame:
    """Repartition ``df`` by ``key`` for downstream windows, aggregations and joins. ``df`` is scanned more than once.

    By default, Spark sorts or aggregates each input split map-side, which needs memory for the whole split
    and saves little when most keys are rare. So only hot keys go through ``pre_reduce`` before the shuffle;
    it must not change the caller's final result. Hot keys and the partition count are estimated from a sample.
    Passing ``num_ranges`` produces that many range partitions, which suit windows and aggregations but not joins.
    """
    key_hash = xxhash64(*key)
    sample_counts = (
        df.select(*key)
        .sample(1 / _ROWS_PER_SAMPLE, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    size = col("count") * _ROWS_PER_SAMPLE
    total_rows, hot_hashes = sample_counts.agg(
        F.sum(size), collect_list(when(size >= HOT_KEY_ROWS, col("hash")))
    ).first()
    if hot_hashes:
        df = df.filter(~key_hash.isin(hot_hashes)).unionByName(
            pre_reduce(df.filter(key_hash.isin(hot_hashes)))
        )
    if num_ranges:
        return repartition_by_key_range(df, key, num_ranges)
    num_partitions = math.ceil((total_rows or 0) / TASK_ROWS)
    if num_partitions <= 1:
        return df.repartition(*key)
    return df.repartition(
        max(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        *key,
    )


def range_count(df: DataFrame) -> int | None:
    """Return the number of range partitions ``df`` needs, or None if it fits in one."""
    num_partitions = math.ceil(df.count() / TASK_ROWS)
    return num_partitions if num_partitions > 1 else None


def repartition_by_key_range(
    df: DataFrame, key: Sequence[str], num_ranges: int | None
) -> DataFrame:
    """Range-partition ``df`` by ``key`` if ``num_ranges`` is given, so a window by key needs no further shuffle."""
    return df.repartitionByRange(num_ranges, *key) if num_ranges else df
