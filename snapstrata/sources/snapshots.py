"""Readers for snapshot tables, in which each ``load_ts`` identifies one full snapshot."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from snapstrata.entity import Entity
from snapstrata.errors import ContractError, LateLoadError
from snapstrata.functions.columns import instant
from snapstrata.names import LOAD_TS, ROW_ID
from snapstrata.operators.dedup import deduplicate_snapshots, latest_rows


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def snapshot_table_name(entity: Entity) -> str:
    """Return the name of an entity's snapshot table."""
    return f"{entity.source or entity.name}_snapshots"


def read_snapshots(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read all raw snapshot rows for an entity, including ``row_id`` and ``load_ts``."""
    return read_table(spark, data_dir, snapshot_table_name(entity))


def read_deduplicated_snapshots(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Read snapshots deduplicated to one row per key and load, including ``load_ts``."""
    return deduplicate_snapshots(
        read_snapshots(spark, data_dir, entity), entity.key
    ).drop(ROW_ID)


def read_latest(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the latest record for each key, with source columns only."""
    return latest_rows(read_snapshots(spark, data_dir, entity), entity.key).drop(
        ROW_ID, LOAD_TS
    )


def read_delivery(spark: SparkSession, data_dir: str, entity: Entity) -> Delivery:
    """Read all of an entity's loads as a ``Delivery``."""
    return Delivery.of(read_snapshots(spark, data_dir, entity))


def normalize_load_time(timestamp: datetime) -> datetime:
    """Convert a timezone-aware timestamp to naive UTC. Naive timestamps are returned unchanged."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of complete loads to process in one run.

    Attributes:
        loads: Load timestamps in ascending order.
        id_ranges: The minimum and maximum ``row_id`` of each load, if known.
    """

    rows: DataFrame
    loads: Sequence[datetime]
    id_ranges: Mapping[datetime, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame) -> Delivery:
        """Build a delivery from the snapshots in ``df``, collecting only one summary row per load."""
        df = df.withColumn(LOAD_TS, col(LOAD_TS).cast("timestamp_ntz"))
        has_ids = ROW_ID in df.columns
        row_id = col(ROW_ID) if has_ids else lit(0)
        load_stats = (
            df.groupBy(LOAD_TS)
            .agg(count_if(row_id.isNull()), F.min(row_id), F.max(row_id))
            .collect()
        )
        if any(
            load_ts is None or null_id_count
            for load_ts, null_id_count, *_ in load_stats
        ):
            raise ContractError(f"some rows have no {LOAD_TS} or no {ROW_ID}")
        id_ranges = {load_ts: id_range for load_ts, _, *id_range in load_stats}
        return cls(df, sorted(id_ranges), id_ranges if has_ids else {})

    @classmethod
    def at(cls, df: DataFrame, load_ts: datetime) -> Delivery:
        """Build a delivery from a single snapshot, setting its load timestamp to ``load_ts``."""
        load_ts = normalize_load_time(load_ts)
        return cls(df.withColumn(LOAD_TS, instant(load_ts)), [load_ts])

    def only(self, loads: Collection[datetime]) -> Delivery:
        """Filter this delivery to the given loads.

        Spark can prune partitions on a ``timestamp_ntz``, but not Parquet row groups. The redundant
        ``row_id`` range filter enables row group skipping without changing the result.
        """
        selected_loads = sorted(set(loads).intersection(self.loads))
        if len(selected_loads) == len(self.loads):
            return self
        df = self.rows.filter(col(LOAD_TS).isin(*map(instant, selected_loads)))
        if id_bounds := [
            row_id
            for load_ts in selected_loads
            for row_id in self.id_ranges.get(load_ts, ())
        ]:
            df = df.filter(col(ROW_ID).between(min(id_bounds), max(id_bounds)))
        return replace(self, rows=df, loads=selected_loads)

    def each(self) -> list[Delivery]:
        """Split into one delivery per load, oldest first."""
        return [self.only([load_ts]) for load_ts in self.loads]

    def backlog(self) -> Delivery:
        """Return all loads except the latest."""
        return self.only(self.loads[:-1])

    def newest(self) -> Delivery:
        """Return only the latest load."""
        return self.only(self.loads[-1:])

    def without(self, applied_loads: Collection[datetime]) -> Delivery:
        """Return the loads that are not in ``applied_loads``."""
        return self.only(set(self.loads).difference(applied_loads))

    def after(self, applied_loads: Collection[datetime]) -> Delivery:
        """Return the pending loads. Raise ``LateLoadError`` if any predates the latest of ``applied_loads``."""
        pending = self.without(applied_loads)
        if pending.loads and applied_loads and pending.loads[0] < max(applied_loads):
            raise LateLoadError(
                f"load {pending.loads[0]} arrived after load {max(applied_loads)} was applied"
            )
        return pending
