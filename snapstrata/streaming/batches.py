"""Streaming file sources and exactly-once micro-batch writes to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from snapstrata.entity import Entity
from snapstrata.plans.contracts import landing_contract
from snapstrata.plans.lake import Lake
from snapstrata.plans.layers import is_loadable
from snapstrata.plans.quarantine import Quarantine
from snapstrata.session import run_all
from snapstrata.sources.files import Folder
from snapstrata.sources.snapshots import snapshot_table_name
from snapstrata.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its idempotency key, ``mark``.

    Publishing a write with ``batch=batch.mark`` records the batch as committed to that table.
    After a restart, Spark replays the unfinished batch with the same rows and the same key.
    """

    rows: DataFrame
    mark: str

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has yet to be committed to ``table``."""
        return table.note("batch") != self.mark


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a stream reader for all new files. By default, Spark skips files over a week older than the latest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet file or directory ``<name>.parquet``. By default, each batch reads all new files."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    # The file source only accepts a single file if the path is a glob pattern.
    return (
        file_stream(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{data_dir}/{name}[.]parquet")
    )


def stream_snapshots(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an entity's raw snapshot rows using its declared schema."""
    return stream_table(
        spark,
        data_dir,
        snapshot_table_name(entity),
        landing_contract(entity).ddl,
        files_per_batch,
    )


def run_available_now(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Run ``batch_fn`` on each available micro-batch, then stop. ``name`` identifies the checkpoint and the lock."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_fn(MicroBatch(batch_df, f"{query_id}/{batch_id}"))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", lake.path("checkpoints", name)
    )
    with lake.exclusive(name):
        writer.foreachBatch(process_batch).trigger(
            availableNow=True
        ).start().awaitTermination()


def run_with_quarantine(
    lake: Lake,
    entity: Entity,
    stream_df: DataFrame,
    batch_fn: Callable[[MicroBatch], None],
) -> None:
    """Call ``run_available_now``, routing null-key rows to the entity's quarantine instead of ``batch_fn``."""
    quarantine = Quarantine(lake, entity)

    def route_batch(batch: MicroBatch) -> None:
        steps = [
            partial(
                batch_fn, MicroBatch(batch.rows.filter(is_loadable(entity)), batch.mark)
            )
        ]
        if batch.is_new_to(quarantine.table):
            steps.append(partial(quarantine.take, batch.rows, batch=batch.mark))
        run_all(lake.spark, *steps)

    run_available_now(lake, entity.name, stream_df, route_batch)
