"""A Lambda architecture serving view over a batch table and the rows streamed since the last batch run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from snapstrata.entity import Entity
from snapstrata.functions.columns import instant
from snapstrata.names import LOAD_TS, SERVING, SILVER
from snapstrata.operators.dedup import superseding_rows
from snapstrata.plans.contracts import landing_contract
from snapstrata.plans.lake import Lake
from snapstrata.plans.latest_table import LatestTable
from snapstrata.plans.progress import applied_loads
from snapstrata.retail import ORDERROW
from snapstrata.sources.snapshots import read_delivery
from snapstrata.streaming.batches import MicroBatch, run_available_now, stream_snapshots


class SpeedView:
    """An entity's latest rows, split across a large ``batch`` layer and a small ``speed`` layer.

    The stream writes only to the speed layer. Rows are evicted once a batch run has applied their load.
    """

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.lake = lake
        self.entity = entity
        self.batch = LatestTable(lake, entity)
        self.speed = lake.keyed_table(
            SILVER, f"{entity.name}_speed", landing_contract(entity), entity.key
        )

    def consume(self, stream: DataFrame) -> None:
        """Upsert the latest row per key into the speed layer, for loads not yet in the batch layer."""
        speed_table = self.speed
        applied_load_count = len(applied_loads(self.batch.table))

        def process_batch(batch: MicroBatch) -> None:
            if (
                speed_table.exists
                and speed_table.note("covered_loads") != applied_load_count
            ):
                recent_df = speed_table.read().filter(self._is_recent())
                speed_table.publish(
                    speed_table.draft_rebuild(recent_df, recent_df),
                    covered_loads=applied_load_count,
                )
            if batch.is_new_to(speed_table):
                updates_df = superseding_rows(
                    batch.rows, speed_table.read_matching(batch.rows), self.entity.key
                )
                speed_table.publish(
                    speed_table.draft_upsert(updates_df),
                    batch=batch.mark,
                    covered_loads=applied_load_count,
                )

        run_available_now(
            self.lake,
            f"{self.entity.name}_speed",
            stream.filter(self._is_recent()),
            process_batch,
        )

    def publish(self) -> DataFrame:
        """Publish the view over both layers. ``served_from`` is ``speed`` for rows the stream inserted or updated."""
        key = list(self.entity.key)
        value_struct = struct(
            *(name for name in self.entity.columns if name not in key)
        )
        batch_df = self.batch.table.read().select(*key, value_struct.alias("batch"))
        speed_df = (
            self.speed.read()
            .filter(self._is_recent())
            .select(*key, value_struct.alias("speed"))
        )
        merged_df = batch_df.join(speed_df, key, "full").selectExpr(
            *key,
            "coalesce(speed, batch) AS served",
            "IF(speed IS NULL OR speed <=> batch, 'batch', 'speed') AS served_from",
        )
        return self.lake.session_view(
            SERVING, self.entity.name, merged_df.select(*key, "served.*", "served_from")
        )

    def _is_recent(self) -> Column:
        batch_loads = applied_loads(self.batch.table)
        return col(LOAD_TS) > instant(batch_loads[-1]) if batch_loads else lit(True)


def stream_batch_speed_view(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve order lines from a batch table of earlier loads, merged with the latest load from the stream."""
    view = SpeedView(Lake.open(spark, lake_dir), ORDERROW.variant("orderrow_live"))
    view.batch.apply(read_delivery(spark, data_dir, ORDERROW).backlog())
    view.consume(stream_snapshots(spark, data_dir, ORDERROW, files_per_batch))
    return view.publish()
