"""Change data capture (CDC) from full snapshots.

Inputs must be deduplicated to at most one row per key and load. Rows are compared by value, where
null equals null and NaN equals NaN, so no hash collision can hide a change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from snapstrata.functions.columns import instant, quoted, shift_timestamp
from snapstrata.names import CHANGE_TYPE, DELETE, INSERT, LOAD_TS, UPDATE
from snapstrata.operators.dedup import first_row_per_group


def get_first_occurrences(
    df: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Return the earliest row for every distinct state of each key.

    Repartitions by key only, so a downstream window or join on the key needs no extra shuffle.
    """
    return first_row_per_group(df.repartition(*key), [*key, *tracked], LOAD_TS)


def drop_logged_states(
    df: DataFrame, log: DataFrame, key: Sequence[str], state_columns: Sequence[str]
) -> DataFrame:
    """Drop rows whose state is already in the log. Intended for logs with few rows per key.

    ``least`` over booleans acts as an AND that Spark does not turn into additional join keys. The join
    is partitioned by key only, so rows that were just deduplicated by key are not shuffled again.
    """
    return _anti_join(
        df,
        log,
        f"{' AND '.join(_column_comparisons(key, '='))} AND least(true, {', '.join(_column_comparisons(state_columns, '<=>'))})",
    )


def drop_known_states(
    df: DataFrame, known: DataFrame, state_columns: Sequence[str]
) -> DataFrame:
    """Drop rows whose state is in ``known``. Shuffles on all state columns, so a key may have any number of states."""
    return _anti_join(
        df, known, " AND ".join(_column_comparisons(state_columns, "<=>"))
    )


def drop_unchanged(
    df: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    time_column: str = LOAD_TS,
) -> DataFrame:
    """Keep each key's first row and every row that differs from the key's previous one."""
    state = struct(*key, *tracked)
    previous_state = lag(state).over(Window.partitionBy(*key).orderBy(time_column))
    return (
        df.withColumn("_changed", ~state.eqNullSafe(previous_state))
        .filter("_changed")
        .drop("_changed")
    )


def build_change_feed(
    df: DataFrame,
    initial_state: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    load_times: Sequence[datetime],
    *,
    deletes: bool,
) -> DataFrame:
    """Derive the inserts, updates and optionally deletes for each load, starting from ``initial_state``.

    Args:
        df: The deduplicated rows of the loads in ``load_times``.
        initial_state: One row for each key that existed before the first load.
        load_times: All load timestamps in ascending order, including loads with no rows in ``df``.
        deletes: Whether to emit a delete when a key is missing from a load. A delete carries the key's
            last values, and a key that reappears is inserted again.
    """
    timeline = df.withColumn(
        "_next_load", shift_timestamp(LOAD_TS, load_times, 1)
    ).unionByName(
        initial_state.withColumn("_next_load", instant(load_times[0])),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*key).orderBy(asc_nulls_first(LOAD_TS))
    state = struct(*key, *tracked)
    expected_load_ts = lag("_next_load").over(window)
    is_new = (
        ~expected_load_ts.eqNullSafe(col(LOAD_TS))
        if deletes
        else expected_load_ts.isNull()
    )
    is_deleted = (
        ~lead(LOAD_TS).over(window).eqNullSafe(col("_next_load"))
        if deletes
        else lit(False)
    )
    classified = timeline.withColumns(
        {
            "_own_change": when(is_new, INSERT).when(
                state != lag(state).over(window), UPDATE
            ),
            "_next_change": when(is_deleted, DELETE),
        }
    )
    events = stack(lit(2), LOAD_TS, "_own_change", "_next_load", "_next_change").alias(
        LOAD_TS, CHANGE_TYPE
    )
    passthrough_columns = [name for name in df.columns if name != LOAD_TS]
    return classified.select(*passthrough_columns, events).dropna(
        subset=[LOAD_TS, CHANGE_TYPE]
    )


def attribute_changes(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, load and column whose value, cast to string, differs from the key's previous row."""
    current_values = expr(
        "array("
        + ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
        + ")"
    )
    changed = (
        df.select(*key, LOAD_TS, current_values.alias("new_value"))
        .withColumn(
            "old_value",
            lag("new_value").over(Window.partitionBy(*key).orderBy(LOAD_TS)),
        )
        .filter("old_value <> new_value")
        .withColumn("column_name", lit(list(columns)))
    )
    unpivoted = inline(arrays_zip("column_name", "old_value", "new_value"))
    return changed.select(*key, LOAD_TS, unpivoted).filter(
        "NOT old_value <=> new_value"
    )


def _column_comparisons(columns: Sequence[str], operator: str) -> list[str]:
    return [f"incoming.{name} {operator} known.{name}" for name in map(quoted, columns)]


def _anti_join(incoming: DataFrame, known: DataFrame, condition: str) -> DataFrame:
    return incoming.alias("incoming").join(
        known.alias("known"), expr(condition), "left_anti"
    )
