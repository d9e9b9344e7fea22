"""Correct an entity's historical data by rolling back a bad load or erasing personal data.

Both operations record the correction before updating the layers, which makes them resumable and
idempotent: a retry completes an interrupted operation, and repeating a completed one is a no-op.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapstrata.entity import Detect
from snapstrata.errors import DeclarationError, LakeError
from snapstrata.functions.columns import instant
from snapstrata.names import BRONZE, GOLD, INGESTED_AT, LANDING, SERVING, SILVER
from snapstrata.plans import layers
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.progress import applied_loads, withdrawn_loads
from snapstrata.sources.table import Version

logger = logging.getLogger(__name__)


def withdraw_load(flow: EntityFlow, load_ts: datetime) -> None:
    """Roll back the load at ``load_ts``, updating silver, gold and serving as if it had never been delivered.

    Bronze retains the load's rows and marks the load as withdrawn. Later loads are replayed from landing,
    because rows that were skipped as duplicates of the withdrawn load must now be ingested.
    """
    entity, bronze = flow.entity, flow.bronze
    if entity.detect is not Detect.UNSEEN_STATES:
        raise DeclarationError(
            f"{entity.name} logs changes, which depend on every load before them"
        )
    with flow.lake.exclusive(entity.name):
        applied = applied_loads(bronze)
        withdrawn = withdrawn_loads(bronze.current())
        if load_ts not in withdrawn:
            later_loads = {ts for ts in applied if ts > load_ts}.difference(withdrawn)
            if load_ts not in applied or not later_loads.issubset(flow.landing.loads):
                raise LakeError(
                    f"{entity.name}: load {load_ts} was not applied, or the loads after it were not landed"
                )
            to_replay = flow.landing.since(set(flow.landing.loads) - later_loads)
            valid_df = flow.valid_log().filter(col(INGESTED_AT) != instant(load_ts))
            withdrawn_iso = sorted(ts.isoformat() for ts in (*withdrawn, load_ts))
            bronze.append(
                layers.build_bronze_rows(entity, to_replay, valid_df).drop(
                    *bronze.computed
                ),
                withdrawn=withdrawn_iso,
            )
    flow.run(steps=(SILVER, GOLD, SERVING))


def erase_personal_data(flow: EntityFlow, keys_df: DataFrame) -> list[str]:
    """Null out the PII columns for the keys in ``keys_df`` in all layers and future loads, without deleting rows.

    Row hashes are recomputed, since the old ones could confirm a guessed value. Superseded directories
    written by this run are deleted. The library does not delete those from earlier runs: their paths are
    returned, and the erasure is only complete once the lake's retention job has removed them.
    """
    entity = flow.entity
    if non_nullable := set(entity.personal).intersection(
        (*entity.key, *entity.required)
    ):
        raise DeclarationError(
            f"{', '.join(sorted(non_nullable))} of {entity.name} cannot be null"
        )
    flow.run()
    with flow.lake.exclusive(entity.name):
        flow.erased.add(keys_df)
        erasure_version = flow.erased.table.current().number
        for layer, table in flow.tables().items():
            if (
                layer != GOLD
                and table.exists
                and (table.note("erased") or 0) != erasure_version
            ):
                table.publish(
                    _draft_redacted_version(flow, layer), erased=erasure_version
                )
    flow.run(steps=(GOLD, SERVING))
    with flow.lake.exclusive(entity.name):
        remaining_paths = [
            path
            for table in flow.tables().values()
            for path in table.discard_superseded()
        ]
    if remaining_paths:
        logger.warning(
            "%d superseded folders of %s may still hold erased values",
            len(remaining_paths),
            entity.name,
        )
    return remaining_paths


def _draft_redacted_version(flow: EntityFlow, layer: str) -> Version:
    table = flow.tables()[layer]
    redacted_df = flow.erased.blank(table.read())
    if layer == LANDING:
        return flow.landing.draft_newest(redacted_df)
    if layer == SILVER:
        return flow.silver.draft_rebuild(
            layers.with_silver_hash(flow.entity, redacted_df), table.read()
        )
    if layer == BRONZE:
        redacted_df = layers.with_bronze_metadata(
            flow.entity, layers.with_digest(flow.entity, redacted_df)
        )
    return table.draft_copy(redacted_df)
