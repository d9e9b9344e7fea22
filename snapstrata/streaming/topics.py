"""Apply binary change data capture (CDC) messages from topics to silver tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, length, lit, when

from snapstrata.contract import Contract
from snapstrata.entity import Entity
from snapstrata.functions.columns import schema_ddl
from snapstrata.names import QUARANTINE, REASON, SILVER
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.stacking import union_all
from snapstrata.plans.contracts import gold_contract
from snapstrata.plans.lake import Lake
from snapstrata.plans.layers import with_partition
from snapstrata.plans.quarantine import quarantine_rows
from snapstrata.retail import CHANGE_MESSAGES, CHANGE_TOPICS
from snapstrata.session import materialize, run_all
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.messages import (
    IS_DELETED,
    SEQUENCE,
    decode_json,
    decode_protobuf,
)
from snapstrata.streaming.batches import MicroBatch, run_available_now, stream_table

Decoder = Callable[[DataFrame, Entity], DataFrame]


class TopicTable:
    """A silver table maintained from one entity's CDC messages.

    Changes are ordered by source sequence rather than topic offset, and deletes are retained as
    tombstones, so duplicate and out-of-order messages are safe.
    """

    def __init__(self, lake: Lake, entity: Entity, decoder: Decoder) -> None:
        self.entity = entity
        self._decode = decoder
        empty_changes_df = decoder(
            literal_rows(lake.spark, [], "value binary"), entity
        ).select("change.*")
        cdc_columns = dict(empty_changes_df.select(SEQUENCE, IS_DELETED).dtypes)
        contract = Contract(
            {**gold_contract(entity).columns, **cdc_columns},
            (*entity.key, *cdc_columns),
        )
        self.table = lake.keyed_table(
            SILVER, entity.name, contract, entity.key, entity.partition_column
        )

    def read(self) -> DataFrame:
        """Return non-deleted rows with the timestamp or sequence number of their latest change."""
        active_df = self.table.read().filter(~col(IS_DELETED))
        sequence_field = active_df.schema[SEQUENCE].dataType.names[0]
        return active_df.select(
            *gold_contract(self.entity).columns, f"{SEQUENCE}.{sequence_field}"
        )

    def apply(self, batch: MicroBatch) -> DataFrame:
        """Upsert a micro-batch of this entity's messages, and return rejected messages with the reason."""
        decoded_df = self._decode(batch.rows, self.entity)
        decoded_df = materialize(
            decoded_df.withColumn("value", when(isnotnull(REASON), col("value"))),
            "messages",
        )
        if batch.is_new_to(self.table):
            changes_df = with_partition(
                self.entity, decoded_df.filter(isnull(REASON)).select("change.*")
            )
            self.table.publish(
                self.table.draft_upsert(self._latest(changes_df), self._latest),
                batch=batch.mark,
            )
        return decoded_df.dropna(subset=REASON).drop("change")

    def _latest(self, *change_dfs: DataFrame) -> DataFrame:
        """Return the latest change per key. On a sequence tie, prefer deletes, then greater tracked values."""
        sort_order = map(desc, (SEQUENCE, IS_DELETED, *self.entity.tracked))
        return first_row_per_group(union_all(change_dfs), self.entity.key, *sort_order)


class TopicConsumer:
    """Routes each message to its topic's table or to the dead-letter table.

    Attributes:
        tables: The target table for each topic.
        dead_letters: Rejected messages, with all their columns and the rejection reason. They can be
            replayed once they are fixed or their topic is registered.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        entities: Mapping[str, Entity],
        decoder: Decoder = decode_json,
    ) -> None:
        self.lake = lake
        self.name = name
        self.tables = {
            topic: TopicTable(lake, entity, decoder)
            for topic, entity in entities.items()
        }
        self.dead_letters = lake.table(QUARANTINE, name, append_only=True)

    def consume(self, stream: DataFrame) -> None:
        """Apply all available messages in ``stream``, which must include ``topic`` and ``value`` columns."""
        run_available_now(self.lake, self.name, stream, self._route)
        if not self.dead_letters.exists:
            self.dead_letters.append(
                literal_rows(
                    self.lake.spark, [], f"{stream.schema.toDDL()}, {REASON} string"
                )
            )

    def _route(self, batch: MicroBatch) -> None:
        topic = col("topic")
        topic_batches = {
            table: MicroBatch(batch.rows.filter(topic == name), batch.mark)
            for name, table in self.tables.items()
        }
        rejected_dfs = run_all(
            self.lake.spark,
            *(
                partial(table.apply, topic_batch)
                for table, topic_batch in topic_batches.items()
            ),
        )
        if batch.is_new_to(self.dead_letters):
            unknown_topic_df = batch.rows.filter(
                topic.isNull() | ~topic.isin(*self.tables)
            )
            rejected_dfs.append(
                unknown_topic_df.withColumn(REASON, lit("unknown_topic"))
            )
            quarantine_rows(
                self.dead_letters, union_all(rejected_dfs), batch=batch.mark
            )


def stream_message_dead_letters(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the Protobuf CDC messages to their silver tables, and return the dead-lettered messages."""
    stream = stream_table(
        spark, data_dir, "change_messages", schema_ddl(CHANGE_MESSAGES), files_per_batch
    )
    consumer = TopicConsumer(
        Lake.open(spark, lake_dir), "change_messages", CHANGE_TOPICS, decode_protobuf
    )
    consumer.consume(stream.withColumnRenamed("payload", "value"))
    metadata_columns = [name for name in CHANGE_MESSAGES if name != "payload"]
    return consumer.dead_letters.read().select(
        *metadata_columns, length("value").alias("payload_bytes"), REASON
    )
