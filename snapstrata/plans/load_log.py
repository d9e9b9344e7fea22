"""The load audit log: row counts for each load of an entity, broken down by outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
)

from snapstrata.contract import Contract
from snapstrata.entity import Entity
from snapstrata.functions.columns import any_null
from snapstrata.names import (
    AUDIT,
    CHANGE_TYPE,
    DELETE,
    INGESTED_AT,
    INSERT,
    LOAD_TS,
    UPDATE,
)
from snapstrata.operators.checks import build_key_bitmaps
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.progress import applied_loads, build_loads_note

_COUNT_COLUMNS = (
    "landed_rows",
    "rejected_rows",
    "duplicate_rows",
    "new_rows",
    "changed_rows",
    "known_rows",
    "deleted_rows",
)
LOAD_LOG_CONTRACT = Contract(
    {
        "entity": "string",
        LOAD_TS: "timestamp_ntz",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    }
)


class LoadLog:
    """An audit table with one row per load that a flow has written to landing and bronze."""

    def __init__(self, flow: EntityFlow) -> None:
        self.flow = flow
        self.table = flow.lake.table(
            AUDIT, f"{flow.entity.name}_loads", LOAD_LOG_CONTRACT, append_only=True
        )

    def record(self) -> None:
        """Append row counts for the loads that are not yet in the audit log."""
        with self.flow.lake.exclusive(self.flow.entity.name):
            pending = self.flow.landing.since(applied_loads(self.table)).only(
                applied_loads(self.flow.bronze)
            )
            if pending.loads:
                counts_df = compute_load_counts(
                    self.flow.entity, pending.rows, self.flow.bronze.read()
                )
                self.table.append(
                    counts_df, loads=build_loads_note(self.table, pending.loads)
                )

    def read(self) -> DataFrame:
        """Return the audit log with ``gold_rows``, the number of active keys after each load."""
        cumulative_window = Window.partitionBy("entity").orderBy(LOAD_TS)
        return self.table.read().withColumn(
            "gold_rows", F.sum(expr("new_rows - deleted_rows")).over(cumulative_window)
        )


def compute_load_counts(
    entity: Entity, landed_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Count each load's landed rows by outcome: rejected, duplicate, new, changed or already known."""
    is_rejected = any_null(entity.key)
    landed_counts_df = (
        build_key_bitmaps(landed_df, (*entity.key, LOAD_TS))
        .groupBy(LOAD_TS)
        .agg(
            F.sum("_rows").alias("landed_rows"),
            F.sum(when(is_rejected, col("_rows"))).alias("rejected_rows"),
            F.sum(when(~is_rejected, col("_rows") - bit_count("_keys"))).alias(
                "duplicate_rows"
            ),
        )
    )
    logged_counts_df = _logged_counts(entity, log_df).withColumnRenamed(
        INGESTED_AT, LOAD_TS
    )
    known_count = expr(
        "landed_rows - rejected_rows - duplicate_rows - new_rows - changed_rows"
    )
    return (
        landed_counts_df.join(logged_counts_df, LOAD_TS, "left")
        .fillna(0)
        .withColumns({"entity": lit(entity.name), "known_rows": known_count})
    )


def _logged_counts(entity: Entity, log_df: DataFrame) -> DataFrame:
    """Count new, changed and deleted rows per load. Without a change type column, a key's first row counts as new."""
    if CHANGE_TYPE in log_df.columns:
        change_types = {
            "new_rows": INSERT,
            "changed_rows": UPDATE,
            "deleted_rows": DELETE,
        }
        count_exprs = (
            count_if(col(CHANGE_TYPE) == change_type).alias(name)
            for name, change_type in change_types.items()
        )
        return log_df.groupBy(INGESTED_AT).agg(*count_exprs)
    preceding_window = (
        Window.partitionBy(*entity.key)
        .orderBy(INGESTED_AT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unseen_keys_mask = bitwise_not(
        coalesce(bit_or("_keys").over(preceding_window), lit(0))
    )
    return (
        build_key_bitmaps(log_df, (*entity.key, INGESTED_AT))
        .withColumn("_new", bit_count(col("_keys").bitwiseAND(unseen_keys_mask)))
        .groupBy(INGESTED_AT)
        .agg(
            *map(
                expr,
                (
                    "sum(_new) AS new_rows",
                    "sum(_rows - _new) AS changed_rows",
                    "0L AS deleted_rows",
                ),
            )
        )
    )
