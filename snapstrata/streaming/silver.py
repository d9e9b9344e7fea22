"""Streaming SCD Type 1 and Type 2 updates to silver tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from snapstrata.contract import Contract
from snapstrata.entity import Entity
from snapstrata.errors import LateLoadError
from snapstrata.functions.columns import instant
from snapstrata.names import (
    LOAD_TS,
    LOADED_AT,
    SILVER,
    LOAD_METADATA_COLUMNS,
    VALID_FROM,
)
from snapstrata.operators.changes import get_first_occurrences
from snapstrata.operators.dedup import recency_sort_key, superseding_rows
from snapstrata.operators.history import with_validity
from snapstrata.plans.contracts import gold_contract, versions_contract
from snapstrata.plans.lake import Lake
from snapstrata.plans.layers import with_partition
from snapstrata.retail import CUSTOMER, ORDER
from snapstrata.session import materialize
from snapstrata.sources.table import Table
from snapstrata.streaming.batches import (
    MicroBatch,
    run_with_quarantine,
    stream_snapshots,
)


def upsert_latest(lake: Lake, entity: Entity, stream: DataFrame) -> Table:
    """Upsert the latest row per key, with its ``load_ts`` and the key's earliest load time as ``_loaded_at``.

    Stored rows retain the load time and row id used to rank them, so rows may arrive out of order.
    """
    contract = Contract(
        {
            **gold_contract(entity).columns,
            **LOAD_METADATA_COLUMNS,
            LOADED_AT: "timestamp_ntz",
        },
        entity.key,
    )
    table = lake.keyed_table(
        SILVER, entity.name, contract, entity.key, entity.partition_column
    )
    value_struct = struct(
        *(name for name in entity.columns if name not in entity.key),
        *LOAD_METADATA_COLUMNS,
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = max_by(value_struct, recency_sort_key())
        latest_df = df.groupBy(*entity.key).agg(
            latest.alias("latest"), F.min(LOADED_AT).alias(LOADED_AT)
        )
        return with_partition(
            entity, latest_df.select(*entity.key, "latest.*", LOADED_AT)
        )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            updates_df = deduplicate(batch.rows.withColumn(LOADED_AT, col(LOAD_TS)))
            draft = table.draft_upsert(
                updates_df,
                lambda existing_df, new_df: deduplicate(
                    existing_df.unionByName(new_df)
                ),
            )
            table.publish(draft, batch=batch.mark)

    run_with_quarantine(lake, entity, stream, process_batch)
    return table


class StreamedHistory:
    """An SCD Type 2 history maintained from a stream that is ordered by load, but not within a load.

    While a load is still arriving, a row with a lower id can replace or retract the version created by
    another row of that load. The lowest row id per key is therefore also stored, for the open load only.
    """

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.lake = lake
        self.entity = entity
        self.history = lake.keyed_table(
            SILVER, entity.name, versions_contract(entity), entity.key
        )
        open_load_contract = Contract(entity.types(entity.key) | LOAD_METADATA_COLUMNS)
        self._open_load = lake.keyed_table(
            SILVER, f"{entity.name}_open_load", open_load_contract, entity.key
        )

    def consume(self, stream: DataFrame) -> None:
        """Merge all available micro-batches into the history, committing each one atomically."""
        run_with_quarantine(self.lake, self.entity, stream, self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        # Publish the open-load state last, so a replayed batch reads the same state and selects the same updates.
        key = self.entity.key
        state_table = self._open_load
        if not batch.is_new_to(state_table):
            return
        existing_df = state_table.read_matching(batch.rows)
        updates_df = materialize(
            superseding_rows(batch.rows, existing_df, (*key, LOAD_TS)), "winners"
        )
        min_load_ts, max_load_ts = updates_df.agg(
            F.min(LOAD_TS), F.max(LOAD_TS)
        ).first()
        if min_load_ts is None:
            return
        open_load_ts = (
            datetime.fromisoformat(state_table.note("load"))
            if state_table.exists
            else datetime.min
        )
        if min_load_ts < open_load_ts:
            raise LateLoadError(
                f"rows of load {min_load_ts} arrived after load {open_load_ts} had begun"
            )
        if batch.is_new_to(self.history):
            self.history.publish(
                self.history.draft_merge(updates_df, self._with_winners),
                batch=batch.mark,
            )
        ids_df = updates_df.filter(col(LOAD_TS) == instant(max_load_ts)).select(
            *key, *LOAD_METADATA_COLUMNS
        )
        draft = (
            state_table.draft_merge(ids_df)
            if max_load_ts == open_load_ts
            else state_table.draft_rebuild(ids_df, ids_df)
        )
        state_table.publish(draft, batch=batch.mark, load=max_load_ts.isoformat())

    def _with_winners(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        entity = self.entity
        history_df = existing_df.select(*entity.columns, col(VALID_FROM).alias(LOAD_TS))
        retained_df = history_df.join(updates_df, [*entity.key, LOAD_TS], "left_anti")
        versions_df = get_first_occurrences(
            retained_df.unionByName(updates_df.select(*history_df.columns)),
            entity.key,
            entity.tracked,
        )
        return with_validity(versions_df, entity.key, LOAD_TS).drop(LOAD_TS)


def stream_scd1_orders(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert streamed orders into silver (SCD Type 1). Late or duplicate rows never overwrite newer ones."""
    stream = stream_snapshots(spark, data_dir, ORDER, files_per_batch)
    orders_df = upsert_latest(
        Lake.open(spark, lake_dir), ORDER.variant("order_stream"), stream
    ).read()
    return orders_df.select(
        *ORDER.columns, LOADED_AT, col(LOAD_TS).alias("last_seen_at"), "order_year"
    )


def stream_scd2_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 customer history from a stream of snapshots."""
    customers = StreamedHistory(
        Lake.open(spark, lake_dir), CUSTOMER.variant("customer_stream")
    )
    customers.consume(stream_snapshots(spark, data_dir, CUSTOMER, files_per_batch))
    return customers.history.read()
