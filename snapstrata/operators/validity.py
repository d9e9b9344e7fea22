"""Validate and repair the validity ranges of a stored SCD2 history, including corrupt ones.

An externally written history may be heavily skewed towards one key. The ``spread`` argument controls
skew handling: if true, each key's rows are distributed across many tasks at the cost of a few extra
shuffles; if false, a window partitioned by key is used; by default, row counts per key decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, stack, struct, when

from snapstrata.functions.columns import instant, quoted
from snapstrata.names import IS_CURRENT, OPEN_END, VALID_FROM, VALID_TO
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.ordered import (
    explode_range,
    has_hot_key,
    number_rows,
    running_total,
)

NEXT_START = "next_valid_from"


class ValidityColumns(NamedTuple):
    """Names of the key, validity range and current flag columns of a history table."""

    key: Sequence[str]
    start: str = VALID_FROM
    end: str = VALID_TO
    current: str = IS_CURRENT


def with_next_start(
    history: DataFrame, validity: ValidityColumns, spread: bool | None = None
) -> DataFrame:
    """Add ``next_valid_from``: the earliest start for the same key that is strictly after the row's start."""
    key, start = validity.key, validity.start
    if not _should_split_hot_keys(history, key, spread):
        window_sql = (
            f"PARTITION BY {', '.join(map(quoted, key))} ORDER BY {quoted(start)} DESC "
            "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING"
        )
        return history.withColumn(
            NEXT_START, expr(f"min({quoted(start)}) OVER ({window_sql})")
        )
    starts_df = number_rows(
        history.select(*key, start).distinct(), [*key, start], "_number"
    )
    next_starts_df = starts_df.select(
        *key, col(start).alias(NEXT_START), (col("_number") - 1).alias("_number")
    )
    lookup_df = starts_df.join(next_starts_df, [*key, "_number"]).drop("_number")
    return lookup_join(history, lookup_df, [*key, start])


def expire_superseded(
    history: DataFrame, validity: ValidityColumns, spread: bool | None = None
) -> DataFrame:
    """Expire current rows that have a later version and flag them as ``was_expired``. Other rows are unchanged."""
    is_superseded = col(validity.current) & col(NEXT_START).isNotNull()
    updates = {
        validity.end: when(is_superseded, col(NEXT_START)).otherwise(col(validity.end)),
        validity.current: col(validity.current) & ~is_superseded,
        "was_expired": is_superseded,
    }
    return (
        with_next_start(history, validity, spread).withColumns(updates).drop(NEXT_START)
    )


def repair(
    history: DataFrame, validity: ValidityColumns, spread: bool | None = None
) -> DataFrame:
    """Deduplicate versions by key and start, and set each version's end to the next version's start.

    Among duplicates, the row with the latest end is kept, with ties broken by the lowest column
    values. ``merged_rows`` holds the number of rows in each group before deduplication.
    """
    key, start, end, current = validity
    value_columns = [
        name for name in history.columns if name not in (*key, start, end, current)
    ]
    sort_key = struct(
        (instant(OPEN_END) - col(end)).alias("_ends_early_by"), *value_columns
    )
    deduplicated_df = (
        history.groupBy(*key, start)
        .agg(F.min(sort_key).alias("_kept"), count("*").alias("merged_rows"))
        .select(*key, start, "_kept.*", "merged_rows")
    )
    return (
        with_next_start(
            deduplicated_df, validity, _should_split_hot_keys(history, key, spread)
        )
        .withColumns(
            {
                end: coalesce(NEXT_START, instant(OPEN_END)),
                current: col(NEXT_START).isNull(),
            }
        )
        .select(*history.columns, "merged_rows")
    )


def find_duplicate_current_keys(
    history: DataFrame, validity: ValidityColumns
) -> DataFrame:
    """Return the keys with more than one current row."""
    return (
        history.filter(col(validity.current))
        .groupBy(*validity.key)
        .agg(
            count("*").alias("current_rows"),
            F.min(validity.start).alias("first_valid_from"),
            F.max(validity.start).alias("last_valid_from"),
        )
        .filter("current_rows > 1")
    )


def broken_links(
    history: DataFrame, validity: ValidityColumns, spread: bool | None = None
) -> DataFrame:
    """Return the ranges that have a gap or an overlap with the next version of the same key."""
    ranges_df = history.select(*validity.key, validity.start, validity.end)
    return with_next_start(ranges_df, validity, spread).filter(
        col(validity.end) != col(NEXT_START)
    )


def count_overlaps(
    history: DataFrame, validity: ValidityColumns, spread: bool | None = None
) -> int:
    """Count the rows that ``overlapping_pairs`` would return, without generating the pairs."""
    ranges_df = _numbered_ranges(history, validity, spread).filter(
        "_last_inside >= _first_inside"
    )
    return (
        ranges_df.selectExpr(
            "sum(_copies * (_last_inside - _first_inside + 1))"
        ).first()[0]
        or 0
    )


def overlapping_pairs(
    history: DataFrame, validity: ValidityColumns, spread: bool | None = None
) -> DataFrame:
    """Return all pairs of rows (a, b) with the same key where b starts strictly inside a's range.

    Rows that start inside a range have consecutive row numbers, so they can be matched with an
    equi-join. The cost scales with the number of pairs rather than quadratically with rows per key.
    """
    key, start, end, _ = validity
    ranges_df = _numbered_ranges(history, validity, spread)

    def build_join_side(
        prefix: str, df: DataFrame, first: Column, last: Column
    ) -> DataFrame:
        numbered_df = explode_range(df, first, last, "_number").select(
            *key, "_number", start, end
        )
        return numbered_df.withColumnsRenamed(
            {start: f"{prefix}_valid_from", end: f"{prefix}_valid_to"}
        )

    overlaps_df = explode_range(
        ranges_df.filter("_last_inside >= _first_inside"),
        lit(1),
        col("_copies"),
        "_copy",
    )
    left_df = build_join_side(
        "a", overlaps_df, col("_first_inside"), col("_last_inside")
    )
    right_df = build_join_side(
        "b", ranges_df, expr("_own_last - _copies + 1"), col("_own_last")
    )
    return left_df.join(right_df, [*key, "_number"]).drop("_number")


def _numbered_ranges(
    history: DataFrame, validity: ValidityColumns, spread: bool | None
) -> DataFrame:
    """Return the distinct ranges, with each key's rows numbered consecutively by start.

    Each range represents ``_copies`` rows, the last of which has row number ``_own_last``. Rows that
    start strictly inside it are numbered ``_first_inside`` through ``_last_inside``. A sweep-line pass
    keeps a running count of starts and samples it three times per range: at its start, after all
    ranges with the same start, and before the ranges that start at its end.
    """
    key, start, end, _ = validity
    at_end, at_start, after_start = 0, 1, 2
    events = stack(
        lit(3), end, lit(at_end), start, lit(at_start), start, lit(after_start)
    )
    events_df = (
        history.groupBy(*key, start, end)
        .agg(count("*").alias("_copies"))
        .select("*", events.alias("_time", "_phase"))
    )
    order_by = ["_time", "_phase", start, end]
    start_count = when(col("_phase") == at_start, col("_copies")).otherwise(0)
    if _should_split_hot_keys(history, key, spread):
        events_df = running_total(events_df, [*key, *order_by], start_count, "_started")
    else:
        window = (
            Window.partitionBy(*key)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        events_df = events_df.withColumn("_started", F.sum(start_count).over(window))
    totals_by_phase = [
        F.max(when(col("_phase") == phase, col("_started"))) for phase in range(3)
    ]
    return events_df.groupBy(*key, start, end, "_copies").agg(
        totals_by_phase[at_start].alias("_own_last"),
        (totals_by_phase[after_start] + 1).alias("_first_inside"),
        totals_by_phase[at_end].alias("_last_inside"),
    )


def _should_split_hot_keys(
    history: DataFrame, key: Sequence[str], spread: bool | None
) -> bool:
    return has_hot_key(history, key) if spread is None else spread
