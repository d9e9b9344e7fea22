"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from snapstrata.functions.columns import quoted

MAX_BROADCAST_ROWS = 200_000
TILE_ROWS = 512


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key.

    Spark broadcasts the lookup table if it estimates it to be small. Otherwise adaptive query execution
    (AQE) splits the skewed partitions of ``df``, but not if an upstream or downstream step shares the
    join's partitioning, such as deduplicating the lookup table by the same key. To avoid that, the join
    key is ``greatest(key, key)``, which equals the key but matches no other step's partitioning.
    """
    key = [on] if isinstance(on, str) else list(on)
    join_keys = {
        f"_on_{name}": expr(f"greatest({quoted(name)}, {quoted(name)})") for name in key
    }
    return (
        df.withColumns(join_keys)
        .join(lookup_df.withColumns(join_keys).drop(*key), list(join_keys), how)
        .drop(*join_keys)
    )


def tiled_self_join(
    df: DataFrame, key: Sequence[str], id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all row pairs per ``key`` as structs ``a`` and ``b`` of the non-key columns; ``a`` has the lower ``id_col``.

    Each key's rows are hashed into buckets of about ``tile_rows``. Every pair of buckets gets its own join
    key, which distributes a large group's pairs across tasks. ``df`` is scanned several times, so it
    should be backed by files.
    """
    key_counts = df.groupBy(*key).count().filter("count > 1")
    bucket_counts = key_counts.select(
        *key, ceil(col("count") / tile_rows).alias("_parts")
    )
    bucketed = lookup_join(df, bucket_counts, key, "inner").select(
        *key,
        pmod(xxhash64(id_col), "_parts"),
        explode(sequence(lit(0), col("_parts") - 1)),
        struct(*df.drop(*key).columns),
    )
    # Set the partition count explicitly so AQE does not coalesce partitions based on their small input size.
    join_keys = [*key, "_row", "_column"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = bucketed.toDF(*key, "_row", "_column", "a").repartition(
        num_partitions, *join_keys
    )
    right = bucketed.toDF(*key, "_column", "_row", "b").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right, join_keys)
        .filter(col("a")[id_col] < col("b")[id_col])
        .drop("_row", "_column")
    )


def salted_join(
    small_df: DataFrame,
    large_df: DataFrame,
    key: Sequence[str],
    id_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on a salted ``key``, for keys that are skewed on both sides.

    Each key's rows in ``large_df`` are salted into buckets of about ``tile_rows``, and its rows in ``small_df``
    are replicated to every bucket. ``large_df`` is scanned several times, so it should be backed by files.
    """
    bucket_counts = (
        large_df.groupBy(*key)
        .agg(ceil(count("*") / tile_rows).alias("_parts"))
        .filter("_parts > 1")
    )
    num_buckets = coalesce("_parts", lit(1))
    replicated = lookup_join(small_df, bucket_counts, key).withColumn(
        "_part", explode(sequence(lit(0), num_buckets - 1))
    )
    salted = lookup_join(large_df, bucket_counts, key).withColumn(
        "_part", pmod(xxhash64(id_col), num_buckets)
    )
    join_keys = [*key, "_part"]
    num_partitions = int(large_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.drop("_parts").repartition(num_partitions, *join_keys)
        for side in (replicated, salted)
    )
    return left.join(right, join_keys).drop("_part")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise return it unchanged.

    Intended for narrow DataFrames that are cheap to count and whose size Spark greatly overestimates.
    """
    return broadcast(df) if df.count() <= max_rows else df
