"""A table of the latest row per key, with incremental reads of the changes since an earlier version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapstrata.contract import Contract
from snapstrata.entity import Entity
from snapstrata.functions.columns import instant
from snapstrata.names import LOAD_TS, SILVER, UPDATED_AT
from snapstrata.operators.changes import drop_logged_states
from snapstrata.operators.dedup import latest_rows
from snapstrata.plans.lake import Lake
from snapstrata.plans.progress import applied_loads, build_loads_note, completed_loads
from snapstrata.sources.snapshots import Delivery


class LatestTable:
    """Stores the latest delivered values for each key of an entity, and when they last changed."""

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.lake = lake
        self.entity = entity
        self._name = f"{entity.name}_latest"
        contract = Contract({**entity.columns, UPDATED_AT: "timestamp_ntz"}, entity.key)
        self.table = lake.keyed_table(SILVER, self._name, contract, entity.key)

    def apply(self, delivery: Delivery) -> None:
        """Upsert the new and changed rows from a delivery's pending loads."""
        if not delivery.after(applied_loads(self.table)).loads:
            return
        with self.lake.exclusive(self._name):
            entity = self.entity
            pending = delivery.after(applied_loads(self.table))
            latest_df = latest_rows(pending.rows, entity.key).select(
                *entity.columns, col(LOAD_TS).alias(UPDATED_AT)
            )
            changed_df = drop_logged_states(
                latest_df, self.table.read(), entity.key, entity.state
            )
            self.table.publish(
                self.table.draft_upsert(changed_df),
                loads=build_loads_note(self.table, pending.loads),
            )

    def changed_since(self, version_number: int) -> DataFrame:
        """Return the current rows that were inserted or updated after the given table version."""
        df = self.table.read()
        version_loads = completed_loads(self.table.version(version_number))
        return (
            df.filter(col(UPDATED_AT) > instant(version_loads[-1]))
            if version_loads
            else df
        )
