"""Ingest raw CSV files, writing parsed records to the landing table and quarantining invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from snapstrata.contract import Contract
from snapstrata.entity import Entity
from snapstrata.functions.columns import normalized_name, normalize_column_name
from snapstrata.names import AUDIT, BRONZE, LOAD_TS, QUARANTINE, REASON, ROW_ID
from snapstrata.plans.contracts import bronze_contract
from snapstrata.plans.erased_keys import ErasedKeys
from snapstrata.plans.lake import Lake
from snapstrata.plans.landing import Landing
from snapstrata.plans.progress import applied_loads, build_loads_note
from snapstrata.plans.quarantine import quarantine_rows
from snapstrata.session import run_all
from snapstrata.sources import csv_lines
from snapstrata.sources.csv_lines import (
    ACCEPTED,
    EMPTY,
    FILE_KEY,
    LINE_COLUMNS,
    PARSE_STATUS,
)
from snapstrata.sources.snapshots import Delivery

REJECTED_LINES_CONTRACT = Contract({**LINE_COLUMNS, REASON: "string"})
FILE_LOG_CONTRACT = Contract(
    {
        LOAD_TS: "timestamp_ntz",
        "file_name": "string",
        "landed_rows": "bigint",
        "rejected_rows": "bigint",
        "empty_lines": "bigint",
    }
)


class CsvLanding:
    """Ingests an entity's CSV snapshots into landing, for an ``EntityFlow`` on the same lake to process.

    Attributes:
        quarantine: The raw rejected lines, each with its rejection reason.
        file_log: One row per source file, with counts of landed and rejected records.
    """

    def __init__(
        self, lake: Lake, entity: Entity, *, keep_new_columns: bool = False
    ) -> None:
        """If ``keep_new_columns`` is set, undeclared columns are ingested as untracked strings instead of ignored."""
        self.lake = lake
        self.entity = entity
        self.keep_new_columns = keep_new_columns
        self.landing = Landing(lake, entity)
        self.quarantine = lake.table(
            QUARANTINE,
            f"{entity.name}_lines",
            REJECTED_LINES_CONTRACT,
            append_only=True,
        )
        self.file_log = lake.table(
            AUDIT, f"{entity.name}_files", FILE_LOG_CONTRACT, append_only=True
        )

    def read(self) -> DataFrame:
        """Return the accepted records of the latest load, each with the ``row_id`` of its source line."""
        return self.landing.read().select(ROW_ID, *self.entity.columns)

    def land(self, raw_lines: Delivery) -> int:
        """Ingest pending loads and return the number of newly rejected records.

        The text is parsed once, into a draft of the landing table. The quarantine and the file log
        are populated from that draft before it is published, so neither can miss a load.
        """
        with self.lake.exclusive(self.entity.name):
            pending = raw_lines.after(self.landing.loads)
            if not pending.loads:
                return 0
            entity = (
                self._with_new_columns(pending.rows)
                if self.keep_new_columns
                else self.entity
            )
            parsed_df = ErasedKeys(self.lake, entity).blank(
                csv_lines.parse_lines(pending.rows, entity)
            )
            draft = self.landing.draft(
                Delivery(parsed_df, pending.loads), col(PARSE_STATUS) == ACCEPTED
            )
            staged = Delivery(self.landing.table.read(draft), pending.loads)
            num_rejected, _ = run_all(
                self.lake.spark,
                partial(self._reject, staged),
                partial(self._log_files, staged),
            )
            self.landing.publish(
                draft,
                pending.loads,
                hidden=("file_name", "line_no", "line_text", PARSE_STATUS),
            )
            return num_rejected

    def _reject(self, parsed: Delivery) -> int:
        pending = parsed.without(applied_loads(self.quarantine))
        rejected_df = csv_lines.rejected_lines(pending.rows)
        return quarantine_rows(
            self.quarantine,
            rejected_df,
            loads=build_loads_note(self.quarantine, pending.loads),
        )

    def _log_files(self, parsed: Delivery) -> None:
        pending = parsed.without(applied_loads(self.file_log))
        counts_df = pending.rows.groupBy(*FILE_KEY).agg(
            count_if(col(PARSE_STATUS) == ACCEPTED).alias("landed_rows"),
            count_if(csv_lines.is_rejected()).alias("rejected_rows"),
            count_if(col(PARSE_STATUS) == EMPTY).alias("empty_lines"),
        )
        self.file_log.append(
            counts_df, loads=build_loads_note(self.file_log, pending.loads)
        )

    def _with_new_columns(self, lines_df: DataFrame) -> Entity:
        """Return the entity with a string column for each undeclared header, reusing existing bronze column names."""
        entity = self.entity
        bronze_names = {
            normalized_name(name): name
            for name in self.lake.table(BRONZE, entity.name).current().columns
        }
        reserved_names = [
            *REJECTED_LINES_CONTRACT.columns,
            *bronze_contract(entity).columns,
        ]
        for alias, header in csv_lines.find_undeclared_columns(
            lines_df, entity
        ).items():
            name = normalize_column_name(header, reserved_names)
            entity = entity.with_untracked(
                bronze_names.get(normalized_name(name), name), "string", alias
            )
        return entity
