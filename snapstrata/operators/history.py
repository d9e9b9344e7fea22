"""Build and query slowly changing dimension (SCD) Type 2 history tables.

Validity intervals include the start and exclude the end. Each load adds at most one version per
key, so windows partitioned by key stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from snapstrata.functions.columns import instant
from snapstrata.names import (
    CHANGE_TYPE,
    DELETE,
    END_REASON,
    INGESTED_AT,
    IS_CURRENT,
    LOAD_TS,
    OPEN_END,
    VALID_FROM,
    VALID_TO,
)
from snapstrata.operators.changes import drop_unchanged
from snapstrata.operators.series import join_last_quote
from snapstrata.operators.shuffles import repartition_by_key_range


def with_validity(df: DataFrame, key: Sequence[str], start_col: str) -> DataFrame:
    """Add validity columns so that each row is valid from ``start_col`` until the key's next row starts."""
    next_start = lead(start_col).over(Window.partitionBy(*key).orderBy(start_col))
    return df.withColumns(
        {
            VALID_FROM: col(start_col),
            VALID_TO: coalesce(next_start, instant(OPEN_END)),
            IS_CURRENT: next_start.isNull(),
        }
    )


def merge_versions(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    scd2_cols: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Merge ``changes`` into the ``stored`` history, opening a version per change and closing the previous one.

    If ``scd2_cols`` is given, only a change in those columns opens a version; any other change overwrites
    the version valid at its ingestion time. A delete closes a version without opening a new one. If the
    history has an ``_end_reason`` column, it records whether a change or a delete closed the version.
    Already applied changes have no effect, and keys without changes keep their versions. If
    ``num_ranges`` is given, the result is range-partitioned by key into that many partitions.
    """
    new_versions = changes.withColumns(
        {
            VALID_FROM: col(INGESTED_AT),
            VALID_TO: instant(OPEN_END),
            "_touched": lit(True),
        }
    )
    time_window = Window.partitionBy(*key).orderBy(INGESTED_AT, VALID_FROM, VALID_TO)
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = lag(INGESTED_AT).over(time_window).eqNullSafe(col(INGESTED_AT))
    timeline = (
        repartition_by_key_range(
            stored.unionByName(new_versions, allowMissingColumns=True), key, num_ranges
        )
        .withColumns(
            {
                "_repeated": is_duplicate,
                "_touched": count("_touched").over(full_window) > 0,
            }
        )
        .filter("NOT (_repeated AND _touched)")
        .drop("_repeated")
    )
    is_delete = (
        col(CHANGE_TYPE).eqNullSafe(DELETE)
        if CHANGE_TYPE in changes.columns
        else lit(False)
    )
    if scd2_cols:
        timeline = _collapse_overwrites(timeline, key, scd2_cols, is_delete)

    valid_to = least(
        VALID_TO, when(col("_touched"), lead(VALID_FROM).over(time_window))
    )
    validity_updates = {VALID_TO: valid_to, IS_CURRENT: valid_to == instant(OPEN_END)}
    if END_REASON in stored.columns:
        end_reason = when(lead(is_delete).over(time_window), "deleted").otherwise(
            "changed"
        )
        validity_updates[END_REASON] = when(
            valid_to < col(VALID_TO), end_reason
        ).otherwise(col(END_REASON))
    return (
        timeline.withColumns(validity_updates)
        .filter(~is_delete)
        .drop(CHANGE_TYPE, "_touched")
    )


def _collapse_overwrites(
    timeline: DataFrame, key: Sequence[str], scd2_cols: Sequence[str], is_delete: Column
) -> DataFrame:
    """Collapse each contiguous run of equal ``scd2_cols`` values into its last row, keeping the run's start time."""
    time_window = Window.partitionBy(*key).orderBy(INGESTED_AT)
    values = struct(*scd2_cols, is_delete.alias("_is_delete"))
    is_same_run = (lag(values).over(time_window) == values) & (
        lag(VALID_TO).over(time_window) >= col(VALID_FROM)
    )
    return (
        timeline.withColumn(
            "_run_start",
            when(is_same_run & col("_touched"), None).otherwise(col(VALID_FROM)),
        )
        .withColumns(
            {
                VALID_FROM: least(
                    VALID_FROM, last("_run_start", ignorenulls=True).over(time_window)
                ),
                "_ends_run": lead(col("_run_start").isNotNull(), 1, True).over(
                    time_window
                ),
            }
        )
        .filter("_ends_run")
        .drop("_run_start", "_ends_run")
    )


def find_conflicting_rows(
    history: DataFrame, late_rows: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Return late-arriving snapshot rows that differ from the version valid at their load time, or have no such version."""
    versions = history.select(
        *key, VALID_FROM, VALID_TO, struct(*tracked).alias("_known")
    ).alias("known")
    join_conditions = [
        *(col(f"late.{name}") == col(f"known.{name}") for name in key),
        struct(*tracked) == col("_known"),
        _is_valid_at(col(LOAD_TS)),
    ]
    return late_rows.alias("late").join(versions, join_conditions, "left_anti")


def refit_versions(
    stored: DataFrame, sightings: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Recompute validity intervals for keys whose history conflicts with a late-arriving snapshot.

    ``sightings`` holds those keys' deduplicated rows from the late load and all subsequent loads. The
    subsequent loads are needed because the history alone does not show when a superseded value reappeared.
    """
    version_starts = stored.withColumnRenamed(VALID_FROM, LOAD_TS).drop(
        VALID_TO, IS_CURRENT
    )
    timeline = version_starts.unionByName(sightings.select(*version_starts.columns))
    return with_validity(drop_unchanged(timeline, key, tracked), key, LOAD_TS).drop(
        LOAD_TS
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    return history.filter(_is_valid_at(instant(timestamp)))


def join_as_of(
    facts: DataFrame, history: DataFrame, key: Sequence[str], timestamp: Column
) -> DataFrame:
    """Join each fact to the version of its key that was valid at its non-null ``timestamp``.

    The history must have no gaps. Facts that predate it get the key's first version, and facts
    with an unknown key get nulls. ``_valid_from`` is the only validity column kept.
    """
    is_first = (
        lag(VALID_FROM).over(Window.partitionBy(*key).orderBy(VALID_FROM)).isNull()
    )
    versions = history.withColumn("_moment", when(~is_first, col(VALID_FROM))).drop(
        VALID_TO, IS_CURRENT
    )
    return join_last_quote(
        facts.withColumn("_moment", timestamp), versions, key, "_moment"
    ).drop("_moment")


def _is_valid_at(timestamp: Column) -> Column:
    return (col(VALID_FROM) <= timestamp) & (timestamp < col(VALID_TO))
