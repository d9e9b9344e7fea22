"""Shared helpers for jobs that persist layer tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapstrata.entity import Entity
from snapstrata.names import BRONZE, GOLD, LAYERS, SILVER
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.plans.latest_table import LatestTable
from snapstrata.sources.snapshots import read_delivery, read_latest

TO_BRONZE = (BRONZE,)
TO_SILVER = (BRONZE, SILVER)
TO_GOLD = (BRONZE, SILVER, GOLD)


def run_pending_loads(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    entity: Entity,
    steps: Sequence[str] = LAYERS,
) -> EntityFlow:
    """Process the entity's pending snapshots in ``data_dir`` through ``steps`` and return its flow."""
    flow = EntityFlow(Lake.open(spark, lake_dir), entity)
    flow.catch_up(read_delivery(spark, data_dir, entity), steps)
    return flow


def loaded_one_by_one(
    lake: Lake, data_dir: str, entity: Entity, steps: Sequence[str] = LAYERS
) -> EntityFlow:
    """Process the entity's snapshots in ``data_dir`` through ``steps``, one run per snapshot, and return its flow."""
    flow = EntityFlow(lake, entity)
    flow.run_each(read_delivery(lake.spark, data_dir, entity), steps)
    return flow


def make_latest_reader(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> Callable[[Entity], DataFrame]:
    """Return a function that reads the latest source row per key of an entity.

    With ``lake_dir``, it reads from a persisted table that is updated incrementally with new loads.
    Otherwise, it scans the full snapshot history.
    """

    def refresh_and_read(entity: Entity) -> DataFrame:
        latest = LatestTable(Lake(spark, lake_dir), entity)
        latest.apply(read_delivery(spark, data_dir, entity))
        return latest.table.read().select(*entity.columns)

    return refresh_and_read if lake_dir else partial(read_latest, spark, data_dir)
