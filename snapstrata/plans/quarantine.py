"""Append-only quarantine tables that store rejected input rows with a rejection reason."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from snapstrata.entity import Entity
from snapstrata.functions.columns import any_null
from snapstrata.names import NULL_KEY, QUARANTINE, REASON
from snapstrata.plans.contracts import quarantine_contract
from snapstrata.plans.lake import Lake
from snapstrata.plans.layers import is_loadable
from snapstrata.plans.progress import applied_loads, build_loads_note
from snapstrata.sources.snapshots import Delivery
from snapstrata.sources.table import Table

logger = logging.getLogger(__name__)


def quarantine_rows(table: Table, rejected_df: DataFrame, **notes: Any) -> int:
    """Append rejected rows to a quarantine table, log a warning if there are any, and return the row count."""
    count = table.append(rejected_df, **notes).written_rows
    if count:
        logger.warning("%d rejected rows went to %s", count, table.path)
    return count


class Quarantine:
    """Stores an entity's typed rows that have a null in a key or required column."""

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.entity = entity
        self.table = lake.table(
            QUARANTINE, entity.name, quarantine_contract(entity), append_only=True
        )

    def take_loads(self, delivery: Delivery) -> None:
        """Quarantine the invalid rows of a delivery, skipping loads that were already processed."""
        pending = delivery.without(applied_loads(self.table))
        if pending.loads:
            self.take(pending.rows, loads=build_loads_note(self.table, pending.loads))

    def take(self, df: DataFrame, **notes: Any) -> None:
        """Append the invalid rows of ``df`` to the quarantine table."""
        reason = when(any_null(self.entity.key), NULL_KEY).otherwise("null_value")
        quarantine_rows(
            self.table,
            df.filter(~is_loadable(self.entity)).withColumn(REASON, reason),
            **notes,
        )
