"""Copy-on-write merges that rewrite only the partitions containing changed keys."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from snapstrata.functions.columns import INTEGER_TYPES, any_null, quoted
from snapstrata.operators.joins import MAX_BROADCAST_ROWS
from snapstrata.operators.stacking import union_all
from snapstrata.session import materialize
from snapstrata.sources.table import KEY_RANGE, Table, Version

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
ApplyFn = Callable[[DataFrame, DataFrame, int | None], DataFrame]

FILE_ROWS = 500_000
# A copy without the row hashes needs this many rows per file to reach several megabytes.
COPIED_FILE_ROWS = 2_000_000
_MIN_KEY = -(1 << 63)


class KeyedTable(Table):
    """A table that supports upserts on a non-null ``key``.

    If no partition column is given and the first key column is an integer, the table is range-partitioned
    on that column. Each range is identified by its lower bound and is split into ranges of ``range_rows``
    rows once it reaches twice that size, so sparse keys and table growth need no tuning.
    """

    def __init__(
        self, *args: Any, key: Sequence[str], range_rows: int, **kwargs: Any
    ) -> None:
        super().__init__(*args, **kwargs)
        self.key, self.range_rows = list(key), range_rows
        if not self.partition_by and self.contract.columns[key[0]] in INTEGER_TYPES:
            self.partition_by = KEY_RANGE

    def read_matching(self, incoming_df: DataFrame) -> DataFrame:
        """Call the module-level ``read_matching`` with this table's key."""
        return read_matching(self, incoming_df, self.key)

    def read_sized(self, version: Version) -> DataFrame:
        """Read a version so that each task writes one target-size file of an identically partitioned copy."""

        def read_coalesced(paths: Sequence[str]) -> DataFrame:
            df = self.read(version.part(paths))
            num_files = (
                math.ceil(df.count() / COPIED_FILE_ROWS)
                if len(df.inputFiles()) > 2
                else 0
            )
            # Spark runs a union of single-task inputs as one task, so never coalesce below two.
            return df.coalesce(max(num_files, 2))

        return (
            union_all(map(read_coalesced, version.partitions().values()))
            if version.paths
            else self.read(version)
        )

    def draft_rebuild(self, df: DataFrame, sizing_df: DataFrame) -> Version:
        """Stage a full overwrite with ``df``. Key ranges come from ``sizing_df``, which should be cheap to read."""
        return self.draft_overwrite(self._in_ranges(df, self._cuts(sizing_df)))

    def draft_partitions(
        self,
        df: DataFrame,
        lower_bounds: Iterable[int],
        kept: Collection[int | None],
        sized: bool = False,
    ) -> Version:
        """Stage an overwrite of all but the ``kept`` partitions, with key ranges starting at ``lower_bounds``."""
        return self.draft_overwrite(
            self._in_ranges(df, lower_bounds),
            self.current().only(kept) if kept else None,
            sized,
        )

    def draft_merge(
        self, changes_df: DataFrame, combine_fn: CombineFn | None = None
    ) -> Version:
        """Stage a merge that replaces the keys in ``changes_df`` with ``combine_fn(matched_df, changes_df)``.

        Without ``combine_fn``, the changes replace the matched rows directly. Unaffected partitions
        are not rewritten, and partitions left empty are dropped. ``changes_df`` is scanned several
        times, so it should be backed by files. If the stored partitioning differs from the declared
        partitioning, the table is rewritten first.
        """
        if self.current().paths and self.current().partition_by != self.partition_by:
            self.publish(self.draft_rebuild(self.read(), self.read()))
        # Spark infers this filter for the semi join. Applying it to the anti join too lets both reuse one shuffle.
        has_key = ~any_null(self.key)
        keys_df = changes_df.select(self.key).filter(has_key)
        affected = self._touched_partitions(changes_df)
        target_df = self.read(self.current().only(affected)).filter(has_key)
        merged_df = (
            combine_fn(target_df.join(keys_df, self.key, "left_semi"), changes_df)
            if combine_fn
            else changes_df
        )
        df = target_df.join(keys_df, self.key, "left_anti").unionByName(
            merged_df, allowMissingColumns=True
        )
        partitions = self.current().partitions().keys()
        split_points = self._cuts(target_df.select(self.key).union(keys_df), partitions)
        return self.draft_partitions(
            df.drop(*self.computed),
            [*affected, *split_points],
            kept=partitions - affected,
        )

    def draft_applied(
        self, changes_df: DataFrame, apply_fn: ApplyFn, anew: bool = False
    ) -> Version:
        """Stage an overwrite of the affected partitions with ``apply_fn(target_df, changes_df, num_files)``.

        Unlike ``draft_merge``, this needs no join because ``apply_fn`` also returns the unchanged keys. It
        range-partitions its output into ``num_files`` partitions, which are written without another shuffle.
        If the table has its own partition column, ``num_files`` is None and the rows are rebalanced afterwards.
        If ``anew`` is set, existing rows are ignored; otherwise they must use the declared partitioning.
        """
        current, affected = (
            (Version(), set())
            if anew
            else (self.current(), self._touched_partitions(changes_df))
        )
        target_df = self.read(current.only(affected))
        partitions = current.partitions().keys()
        keys_df = target_df.select(self.key).union(changes_df.select(self.key))
        num_files = (
            keys_df.count() // FILE_ROWS + 1
            if self.partition_by in (KEY_RANGE, None)
            else None
        )
        df = apply_fn(target_df, changes_df, num_files).drop(*self.computed)
        split_points = self._cuts(keys_df, partitions)
        return self.draft_partitions(
            df,
            [*affected, *split_points],
            kept=partitions - affected,
            sized=bool(num_files),
        )

    def draft_upsert(
        self, changes_df: DataFrame, combine_fn: CombineFn | None = None
    ) -> Version:
        """Materialize ``changes_df``, then call ``draft_merge``. Use when the changes are expensive to compute."""
        return self.draft_merge(materialize(changes_df, "changes"), combine_fn)

    def _draft(self, rows: DataFrame, kept: Version, sized: bool = False) -> Version:
        ranged_df = (
            rows
            if KEY_RANGE in rows.columns
            else self._in_ranges(rows, self.current().partitions())
        )
        return super()._draft(ranged_df, kept, sized)

    def _touched_partitions(self, changes_df: DataFrame) -> set[int | None]:
        """Return the partitions that contain or will receive a changed key, or ``{None}`` if unpartitioned."""
        if not self.partition_by:
            return {None}
        if self.partition_by == KEY_RANGE:
            bounds = {_MIN_KEY, *self.current().partitions()}
            return (
                bounds
                if len(bounds) == 1
                else self._partitions_of(self._in_ranges(changes_df, bounds))
            )
        incoming = self._partitions_of(changes_df)
        current = self.current()
        if remaining := current.partitions().keys() - incoming:
            return incoming | self._partitions_of(
                self.read(current.only(remaining)).join(
                    changes_df, self.key, "left_semi"
                )
            )
        return incoming

    def _partitions_of(self, df: DataFrame) -> set[int | None]:
        return {value for (value,) in df.select(self.partition_by).distinct().collect()}

    def _cuts(
        self, keys_df: DataFrame, lower_bounds: Collection[int] = ()
    ) -> list[int]:
        """Compute split points that divide oversized key ranges into equal parts of at least ``range_rows`` rows."""
        if self.partition_by != KEY_RANGE:
            return []
        ranged_df = self._in_ranges(keys_df, lower_bounds)
        oversized = dict(
            ranged_df.groupBy(KEY_RANGE)
            .count()
            .filter(col("count") >= 2 * self.range_rows)
            .collect()
        )
        if not oversized:
            return []
        ranks, total = [], 0
        for _, row_count in sorted(oversized.items()):
            num_parts = row_count // self.range_rows
            ranks += [
                total + row_count * part / num_parts for part in range(1, num_parts)
            ]
            total += row_count
        oversized_df = ranged_df.filter(col(KEY_RANGE).isin(list(oversized)))
        quantiles = oversized_df.approxQuantile(
            self.key[0],
            [rank / total for rank in ranks],
            0.05 * self.range_rows / total,
        )
        # Quantiles are doubles, so precision loss can push a very large key out of its range.
        bounds = sorted({_MIN_KEY, *lower_bounds, -_MIN_KEY})
        return [
            int(quantile)
            for quantile in quantiles
            if bounds[bisect_right(bounds, quantile) - 1] in oversized
        ]

    def _in_ranges(self, df: DataFrame, lower_bounds: Iterable[int]) -> DataFrame:
        if self.partition_by != KEY_RANGE:
            return df
        return df.withColumn(
            KEY_RANGE,
            _floor_to_boundary(self.key[0], sorted({_MIN_KEY, *lower_bounds} - {None})),
        )


def read_matching(
    table: Table, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read a superset of the rows whose key appears in ``incoming_df``, which must be cheap to count.

    Spark cannot broadcast the left side of a left or anti join, so comparing a small batch with a
    large table would shuffle the whole table. If the incoming row count is within the broadcast limit,
    the keys are broadcast to filter the table during the scan.
    """
    keys_df = incoming_df.select(*key)
    if not table.exists or keys_df.count() > MAX_BROADCAST_ROWS:
        return table.read()
    return table.read().join(broadcast(keys_df), list(key), "left_semi")


def _floor_to_boundary(column_name: str, sorted_bounds: Sequence[int]) -> Column:
    """Build a binary search expression for the greatest bound that does not exceed the column value."""
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in sorted_bounds)})"
    steps_sql = f"array({', '.join(str(1 << bit) for bit in reversed(range(len(sorted_bounds).bit_length())))})"
    reducer_sql = f"(_at, _step) -> IF(get({bounds_sql}, _at + _step) <= {quoted(column_name)}, _at + _step, _at)"
    return expr(f"{bounds_sql}[reduce({steps_sql}, 0, {reducer_sql})]")
