"""Deduplicate rows by key.

Deduplication filters on ``row_number() = 1``, which Spark also applies within each task before the
shuffle. Even a heavily skewed key therefore shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, desc, isnull, min_by, struct

from snapstrata.functions.columns import any_null
from snapstrata.names import LOAD_TS, ROW_ID
from snapstrata.operators.joins import lookup_join
from snapstrata.session import materialize


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_rows(snapshots: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's first row in the latest load that contains it. Rows with a null key column are dropped."""
    return first_row_per_group(
        snapshots.filter(~any_null(key)), key, desc(LOAD_TS), ROW_ID
    )


def recency_sort_key() -> Column:
    """Return a sort key that is greatest for the row that ``latest_rows`` selects."""
    return struct(LOAD_TS, bitwise_not(ROW_ID).alias("earliness_in_load"))


def superseding_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the latest ``incoming`` row per key, unless the key's single ``stored`` row is at least as recent."""
    stored_recency = stored.select(*key, recency_sort_key().alias("_rival"))
    is_newer = isnull("_rival") | (recency_sort_key() > col("_rival"))
    return (
        latest_rows(incoming, key)
        .join(stored_recency, list(key), "left")
        .filter(is_newer)
        .select(*incoming.columns)
    )


def deduplicate_snapshots(
    snapshots: DataFrame, key: Sequence[str], order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Keep the first row per key and load, ordered by ``order_by``. Rows with a null key column are dropped.

    Each key then has at most one row per load, which bounds the size of every downstream window
    partitioned by key.
    """
    return first_row_per_group(
        snapshots.filter(~any_null(key)), [*key, LOAD_TS], *order_by
    )


def find_dropped_duplicates(
    snapshots: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the duplicates that ``deduplicate_snapshots`` drops, with ``kept_row_id`` and a ``conflicting`` flag."""
    valid_rows = snapshots.filter(~any_null(key))
    group_cols = [*key, LOAD_TS]
    duplicate_groups = (
        valid_rows.groupBy(*group_cols)
        .agg(
            count("*").alias("_copies"),
            F.min(ROW_ID).alias("kept_row_id"),
            min_by(struct(*compare_cols), ROW_ID).alias("_kept"),
        )
        .filter("_copies > 1")
    )
    return (
        lookup_join(
            valid_rows,
            materialize(duplicate_groups, "repeated-keys"),
            group_cols,
            "inner",
        )
        .filter(col(ROW_ID) != col("kept_row_id"))
        .withColumn("conflicting", struct(*compare_cols) != col("_kept"))
        .drop("_copies", "_kept")
    )
