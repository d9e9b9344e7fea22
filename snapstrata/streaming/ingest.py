"""Append-only streaming ingestion: raw files to typed records, and snapshots to a deduplicated log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapstrata.contract import Contract
from snapstrata.entity import Entity
from snapstrata.functions.columns import schema_ddl
from snapstrata.names import (
    BRONZE,
    INGESTED_AT,
    LANDING,
    LOAD_TS,
    QUARANTINE,
    LOAD_METADATA_COLUMNS,
)
from snapstrata.operators.changes import drop_known_states
from snapstrata.plans.csv_landing import REJECTED_LINES_CONTRACT
from snapstrata.plans.lake import Lake
from snapstrata.plans.quarantine import quarantine_rows
from snapstrata.retail import CSV_FEEDS, ORDERROW
from snapstrata.session import materialize
from snapstrata.sources import csv_lines
from snapstrata.sources.csv_lines import ACCEPTED, LINE_COLUMNS, PARSE_STATUS
from snapstrata.sources.keyed_table import read_matching
from snapstrata.sources.table import Table
from snapstrata.streaming.batches import (
    MicroBatch,
    file_stream,
    run_available_now,
    run_with_quarantine,
    stream_snapshots,
    stream_table,
)


def ingest_csv_lines(
    lake: Lake,
    entity: Entity,
    stream: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> Table:
    """Parse a stream of CSV lines, append the typed records to a table, and quarantine rejected lines.

    All lines of a file must arrive in the same micro-batch. ``to_lines`` converts a micro-batch to
    numbered lines if it is not already in that format.
    """
    contract = Contract(
        {**LOAD_METADATA_COLUMNS, "file_name": "string", **entity.columns}, entity.key
    )
    landing_table = lake.table(
        LANDING, entity.name, contract, append_only=True, right_size=False
    )
    quarantine_table = lake.table(
        QUARANTINE, f"{entity.name}_lines", REJECTED_LINES_CONTRACT, append_only=True
    )

    def process_batch(batch: MicroBatch) -> None:
        lines_df = to_lines(batch.rows) if to_lines else batch.rows
        parsed_df = materialize(csv_lines.parse_lines(lines_df, entity), "records")
        if batch.is_new_to(quarantine_table):
            quarantine_rows(
                quarantine_table, csv_lines.rejected_lines(parsed_df), batch=batch.mark
            )
        if batch.is_new_to(landing_table):
            landing_table.append(
                parsed_df.filter(col(PARSE_STATUS) == ACCEPTED).select(
                    *contract.columns
                ),
                batch=batch.mark,
            )

    run_available_now(lake, entity.name, stream, process_batch)
    return landing_table


def ingest_csv_folder(
    lake: Lake, entity: Entity, input_dir: str, files_per_batch: int = 10_000
) -> Table:
    """Ingest each CSV file moved into ``input_dir`` exactly once.

    A file's ``load_ts`` is its modification time, and ``row_id`` numbers the lines within a micro-batch.
    """
    raw_stream = file_stream(lake.spark, files_per_batch).text(input_dir)
    timestamped_stream = raw_stream.withColumn(
        LOAD_TS, col("_metadata.file_modification_time").cast("timestamp_ntz")
    )
    return ingest_csv_lines(
        lake,
        entity,
        csv_lines.with_file_position(timestamped_stream),
        csv_lines.number_lines,
    )


def log_distinct_records(lake: Lake, entity: Entity, stream: DataFrame) -> Table:
    """Deduplicate a stream into an append-only bronze log, no matter how late duplicates arrive.

    Records are deduplicated against the log itself. Streaming deduplication without a watermark would
    keep a second copy of the log in the state store indefinitely.
    """
    contract = Contract(
        {**entity.columns, INGESTED_AT: "timestamp_ntz"}, (*entity.key, INGESTED_AT)
    )
    log_table = lake.table(BRONZE, entity.name, contract, append_only=True)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(log_table):
            distinct_df = batch.rows.groupBy(*entity.columns).agg(
                F.min(LOAD_TS).alias(INGESTED_AT)
            )
            new_df = drop_known_states(
                distinct_df,
                read_matching(log_table, batch.rows, entity.key),
                list(entity.columns),
            )
            log_table.append(new_df, batch=batch.mark)

    run_with_quarantine(lake, entity, stream, process_batch)
    return log_table


def stream_csv_files_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest raw order files as they arrive, and append their typed records to a table."""
    lines_stream = stream_table(
        spark, data_dir, "csv_lines", schema_ddl({"entity": "string", **LINE_COLUMNS})
    )
    entity = CSV_FEEDS["orders"].variant("csv_order_stream")
    return ingest_csv_lines(
        Lake.open(spark, lake_dir),
        entity,
        csv_lines.select_feed(lines_stream, "orders"),
    ).read()


def stream_bronze_dedup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the order line snapshots into a deduplicated bronze log."""
    stream = stream_snapshots(spark, data_dir, ORDERROW, files_per_batch)
    return log_distinct_records(
        Lake.open(spark, lake_dir), ORDERROW.variant("orderrow_stream"), stream
    ).read()
