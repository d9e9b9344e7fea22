"""The landing table, which exposes only the latest snapshot."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, when

from snapstrata.entity import Entity
from snapstrata.functions.columns import timestamp_array
from snapstrata.names import LANDING, LOAD_TS
from snapstrata.plans.contracts import landing_contract
from snapstrata.plans.lake import Lake
from snapstrata.plans.layers import is_loadable
from snapstrata.plans.progress import applied_loads, build_loads_note, completed_loads
from snapstrata.sources.snapshots import Delivery
from snapstrata.sources.table import Version

_SNAPSHOT_INDEX = "_turn"


class Landing:
    """Writes an entity's snapshots to its landing table.

    A delivery of several snapshots is written to separate partitions in a single pass, and the
    snapshots are then published in order. Each load therefore gets its own table version, so a
    downstream layer can read just the loads it has not yet processed.
    """

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.entity = entity
        self.table = lake.table(
            LANDING,
            entity.name,
            landing_contract(entity),
            partition_by=_SNAPSHOT_INDEX,
            right_size=False,
        )

    @property
    def loads(self) -> list[datetime]:
        """All loads landed so far, oldest first."""
        return applied_loads(self.table)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.table.read()

    def land(self, delivery: Delivery) -> None:
        """Overwrite the table with each new snapshot in the delivery."""
        pending = delivery.after(self.loads)
        if pending.loads:
            self.publish(self.draft(pending, lit(True)), pending.loads)

    def draft(self, delivery: Delivery, is_accepted: Column) -> Version:
        """Write a delivery without publishing it. Rows that fail ``is_accepted`` exist only in the draft.

        Rows that bronze will reject go to separate files under the negated snapshot index, so the
        quarantine can skip all other files using their null count statistics.
        """
        snapshot_index = when(
            is_accepted, array_position(timestamp_array(delivery.loads), col(LOAD_TS))
        )
        partition_value = when(is_loadable(self.entity), snapshot_index).otherwise(
            -snapshot_index
        )
        return self.table.draft_overwrite(
            delivery.rows.withColumn(_SNAPSHOT_INDEX, partition_value)
        )

    def draft_newest(self, df: DataFrame) -> Version:
        """Write ``df`` as a corrected copy of the latest snapshot, without publishing it."""
        return _snapshot_version(
            self.draft(Delivery(df, self.loads[-1:]), lit(True)), 1
        )

    def publish(
        self, draft: Version, loads: Sequence[datetime], hidden: Collection[str] = ()
    ) -> None:
        """Publish the snapshots of a draft in order, excluding the ``hidden`` columns."""
        for snapshot_index, load in enumerate(loads, 1):
            self.table.publish(
                _snapshot_version(draft, snapshot_index, hidden),
                loads=build_loads_note(self.table, [load]),
            )

    def since(self, applied: Collection[datetime]) -> Delivery:
        """Return the landed snapshots whose loads are not in ``applied``."""
        pending, snapshots = set(self.loads).difference(applied), {}
        version_number = self.table.current().number
        while len(snapshots) < len(pending):
            version = self.table.version(version_number)
            version_number = version_number - 1
            if (load := completed_loads(version)[-1]) in pending:
                snapshots = {load: version, **snapshots}
        columns = {
            name: data_type
            for snapshot in snapshots.values()
            for name, data_type in snapshot.columns.items()
        }
        paths = [path for snapshot in snapshots.values() for path in snapshot.paths]
        return Delivery(
            self.table.read(Version(columns=columns, paths=paths)), sorted(pending)
        )


def _snapshot_version(
    draft: Version, snapshot_index: int, hidden: Collection[str] = ()
) -> Version:
    columns = {
        name: data_type
        for name, data_type in draft.columns.items()
        if name not in (_SNAPSHOT_INDEX, *hidden)
    }
    return Version(
        draft.number + snapshot_index - 1,
        columns,
        paths=draft.only((snapshot_index, -snapshot_index)).paths,
        notes=draft.notes,
    )
