"""Upsert into slowly changing dimension (SCD) Type 1 tables, which hold one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    stack,
    when,
)

from snapstrata.names import (
    CHANGE_COUNT,
    CHANGE_TYPE,
    DELETE,
    INGESTED_AT,
    INSERT,
    LOAD_TS,
    LOADED_AT,
    UPDATED_AT,
)
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.shuffles import repartition_by_key_range


def latest_logged_rows(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key in a bronze change log, unless that row is a delete."""
    return _without_deletes(first_row_per_group(change_log, key, desc(INGESTED_AT)))


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    num_ranges: int | None = None,
) -> DataFrame:
    """Upsert the latest row per key from ``changes`` into ``stored``.

    ``_loaded_at`` keeps the key's first ingestion time, ``_updated_at`` is set to its latest, and
    ``_change_count`` counts the updates. Changes that are not newer than the stored row are ignored,
    so replaying all or part of a log is idempotent. A delete removes the row, and reinserting the key
    resets its audit columns. Keys without changes are left as they are. If ``num_ranges`` is given,
    the result is range-partitioned by key into that many partitions.
    """
    audit_defaults = {
        LOADED_AT: col(INGESTED_AT),
        UPDATED_AT: col(INGESTED_AT),
        CHANGE_COUNT: lit(0).cast("bigint"),
    }
    timeline = stored.withColumn("_stored_at", col(INGESTED_AT)).unionByName(
        changes.withColumns(audit_defaults), allowMissingColumns=True
    )
    time_window = Window.partitionBy(*key).orderBy(INGESTED_AT)
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_outdated = col("_stored_at").isNull() & (
        col(INGESTED_AT) <= F.max("_stored_at").over(full_window)
    )
    if CHANGE_TYPE in changes.columns:
        last_insert_ts = F.max(when(col(CHANGE_TYPE) == INSERT, col(INGESTED_AT))).over(
            full_window
        )
        is_outdated |= col(INGESTED_AT) < last_insert_ts
    merged = (
        repartition_by_key_range(timeline, key, num_ranges)
        .withColumns(
            {
                "_outdated": is_outdated,
                "_touched": F.max(isnull("_stored_at")).over(full_window),
            }
        )
        .filter("_outdated IS NOT TRUE")
        .withColumns(
            {
                LOADED_AT: F.min(LOADED_AT).over(full_window),
                CHANGE_COUNT: F.sum(CHANGE_COUNT).over(full_window)
                + count("*").over(full_window)
                - 1,
                "_overwritten_at": lead(INGESTED_AT).over(time_window),
            }
        )
        .filter("_overwritten_at IS NULL OR NOT _touched")
    )
    return _without_deletes(merged).drop(
        "_stored_at", "_outdated", "_touched", "_overwritten_at"
    )


def count_partition_changes(
    change_log: DataFrame, key: Sequence[str], partition_col: str
) -> DataFrame:
    """Count the keys inserted, updated, moved in and moved out per load and partition.

    ``change_log`` must not contain deletes. ``rows_after`` is the partition's row count after the load is applied.
    """
    time_window = Window.partitionBy(*key).orderBy(INGESTED_AT)
    changes = change_log.select(
        col(INGESTED_AT).alias(LOAD_TS),
        col(partition_col).alias("new"),
        lag(partition_col).over(time_window).alias("old"),
        lag(INGESTED_AT).over(time_window).isNull().alias("is_first"),
    )
    target_op = (
        when(col("is_first"), "inserted")
        .when(expr("old <=> new"), "updated")
        .otherwise("moved_in")
    )
    source_op = when(target_op == "moved_in", "moved_out")
    movements = changes.select(
        LOAD_TS,
        stack(lit(2), "new", target_op, "old", source_op).alias(
            partition_col, "movement"
        ),
    )
    operations = ("inserted", "updated", "moved_in", "moved_out")
    count_exprs = [count_if(col("movement") == op).alias(op) for op in operations]
    counts = (
        movements.dropna(subset="movement")
        .groupBy(LOAD_TS, partition_col)
        .agg(*count_exprs)
    )
    net_change = expr("inserted + moved_in - moved_out")
    return counts.withColumn(
        "rows_after",
        F.sum(net_change).over(Window.partitionBy(partition_col).orderBy(LOAD_TS)),
    )


def _without_deletes(df: DataFrame) -> DataFrame:
    if CHANGE_TYPE not in df.columns:
        return df
    return df.filter(~col(CHANGE_TYPE).eqNullSafe(DELETE)).drop(CHANGE_TYPE)
