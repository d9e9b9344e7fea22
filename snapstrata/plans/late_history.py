"""An SCD Type 2 history that supports late-arriving and out-of-order snapshots."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from snapstrata.entity import Entity
from snapstrata.names import LOAD_TS, SILVER
from snapstrata.operators.checks import history_violations, require_no_violations
from snapstrata.operators.dedup import deduplicate_snapshots
from snapstrata.operators.history import find_conflicting_rows, refit_versions
from snapstrata.operators.validity import ValidityColumns
from snapstrata.plans.contracts import versions_contract
from snapstrata.plans.lake import Lake
from snapstrata.plans.progress import applied_loads, build_loads_note
from snapstrata.plans.quarantine import Quarantine
from snapstrata.session import materialize, run_all
from snapstrata.sources.snapshots import Delivery
from snapstrata.sources.table import Version


class LateArrivalHistory:
    """SCD Type 2 history of an entity's tracked columns. Every change opens a version, including a revert.

    A late snapshot can split a version in two or backdate its start. Neither the history nor a
    change log records when the interrupted value was next observed, so this history is maintained
    from the ``archive`` of full snapshots. The result is independent of arrival order.
    """

    def __init__(self, lake: Lake, entity: Entity, archive: Delivery) -> None:
        self.lake = lake
        self.entity = entity
        self.archive = archive
        self.quarantine = Quarantine(lake, entity)
        self.table = lake.keyed_table(
            SILVER, entity.name, versions_contract(entity), entity.key
        )

    def apply(self, loads: Collection[datetime]) -> None:
        """Merge the given archived loads into the history. Keys whose history already matches are left unchanged."""
        with self.lake.exclusive(self.entity.name):
            pending = self.archive.only(loads).without(applied_loads(self.table))
            if not pending.loads:
                return
            _, draft = run_all(
                self.lake.spark,
                partial(self.quarantine.take_loads, pending),
                partial(self._draft, pending),
            )
            rewritten_df = self.table.read(draft.added_since(self.table.current()))
            require_no_violations(
                self.table.path,
                history_violations(
                    rewritten_df, ValidityColumns(self.entity.key), spread=False
                ),
            )
            self.table.publish(draft, loads=build_loads_note(self.table, pending.loads))

    def _draft(self, pending: Delivery) -> Version:
        key = list(self.entity.key)
        tracked = self.entity.tracked
        merge_fn = partial(refit_versions, key=key, tracked=tracked)
        if not self.table.exists:
            return self.table.draft_rebuild(
                merge_fn(self.table.read(), self._counting(pending.rows)), pending.rows
            )
        affected_keys_df = find_conflicting_rows(
            self.table.read(), self._counting(pending.rows), key, tracked
        ).select(*key)
        replay_loads = [
            load
            for load in (*applied_loads(self.table), *pending.loads)
            if load >= pending.loads[0]
        ]
        replay_df = self._counting(
            self.archive.only(replay_loads).rows.join(
                affected_keys_df, key, "left_semi"
            )
        )
        return self.table.draft_merge(materialize(replay_df, "sightings"), merge_fn)

    def _counting(self, df: DataFrame) -> DataFrame:
        return deduplicate_snapshots(
            df, self.entity.key, self.entity.precedence
        ).select(*self.entity.columns, LOAD_TS)
