"""Import and maintain an externally written SCD2 history that may be inconsistent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snapstrata.entity import Entity
from snapstrata.functions.columns import instant
from snapstrata.names import LOAD_TS, OPEN_END, SILVER
from snapstrata.operators.changes import drop_known_states, get_first_occurrences
from snapstrata.operators.checks import (
    HISTORY_CHECKS,
    history_violations,
    require_no_violations,
)
from snapstrata.operators.dedup import deduplicate_snapshots
from snapstrata.operators.ordered import has_hot_key
from snapstrata.operators.validity import ValidityColumns, expire_superseded, repair
from snapstrata.plans.check_report import CheckReport, CheckGroup, run_checks
from snapstrata.plans.lake import Lake
from snapstrata.plans.progress import applied_loads, build_loads_note
from snapstrata.plans.quarantine import Quarantine
from snapstrata.session import materialize, run_all
from snapstrata.sources.snapshots import Delivery


class SeededHistory:
    """A silver history seeded from a DataFrame instead of a bronze log. Each change is published immediately."""

    def __init__(
        self, lake: Lake, entity: Entity, validity: ValidityColumns, seed_df: DataFrame
    ) -> None:
        """Write ``seed_df`` unchanged, unless the table already exists."""
        self.lake = lake
        self.entity = entity
        self.validity = validity
        self.table = lake.table(SILVER, entity.name)
        self._columns = seed_df.columns
        with lake.exclusive(entity.name):
            if not self.table.exists:
                self.table.overwrite(seed_df)

    def read(self) -> DataFrame:
        """Read the history, selecting only the columns of the seed DataFrame."""
        return self.table.read().select(*self._columns)

    def merge(self, delivery: Delivery) -> None:
        """Insert previously unseen states as new versions and expire the versions they supersede."""
        entity, validity = self.entity, self.validity
        with self.lake.exclusive(entity.name):
            pending = delivery.after(applied_loads(self.table))
            target_df = self.read()
            if not pending.loads and self.table.note("loads") is not None:
                return
            source_df = get_first_occurrences(
                deduplicate_snapshots(pending.rows, entity.key, entity.precedence),
                entity.key,
                entity.tracked,
            )
            new_df = drop_known_states(
                source_df, target_df.select(*entity.state).distinct(), entity.state
            ).withColumns(
                {
                    validity.start: col(LOAD_TS),
                    validity.end: instant(OPEN_END),
                    validity.current: lit(True),
                }
            )
            combined_df = target_df.unionByName(
                materialize(new_df.select(*self._columns), "new-versions")
            )
            merged_df = expire_superseded(
                combined_df, validity, has_hot_key(target_df, entity.key)
            )
            _, draft = run_all(
                self.lake.spark,
                lambda: Quarantine(self.lake, entity).take_loads(pending),
                lambda: self.table.draft_overwrite(merged_df),
            )
            self.table.publish(draft, loads=build_loads_note(self.table, pending.loads))

    def expire(self) -> DataFrame:
        """Expire current rows that have a later version, and return all rows with a ``was_expired`` flag."""
        with self.lake.exclusive(self.entity.name):
            return self.table.read(
                self.table.overwrite(expire_superseded(self.read(), self.validity))
            )

    def repair(self) -> DataFrame:
        """Repair the validity ranges, publish them if the checks pass, and return the rows with ``merged_rows``."""
        with self.lake.exclusive(self.entity.name):
            is_skewed = has_hot_key(self.read(), self.entity.key)
            draft = self.table.draft_overwrite(
                repair(self.read(), self.validity, is_skewed)
            )
            require_no_violations(
                self.table.path,
                history_violations(self.table.read(draft), self.validity, is_skewed),
            )
            return self.table.read(self.table.publish(draft))

    def report_damage(self) -> CheckReport:
        """Count the remaining gaps, overlaps and incorrect current flags, and store the report."""
        checks = CheckGroup(
            self.entity.name,
            HISTORY_CHECKS,
            partial(history_violations, self.read(), self.validity),
        )
        return run_checks(self.lake, f"{self.entity.name}_checks", [checks])
