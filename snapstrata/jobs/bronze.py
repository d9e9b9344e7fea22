"""Bronze ingestion and change detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from snapstrata.entity import Detect
from snapstrata.functions.hashing import row_hash
from snapstrata.jobs.common import TO_BRONZE, run_pending_loads
from snapstrata.names import AUDIT, BRONZE, CHANGE_TYPE, INGESTED_AT, LOAD_TS, ROW_ID
from snapstrata.operators.changes import attribute_changes
from snapstrata.operators.dedup import find_dropped_duplicates
from snapstrata.operators.joins import lookup_join
from snapstrata.plans.lake import Lake
from snapstrata.retail import CUSTOMER, ORDER, ORDERROW
from snapstrata.session import materialize
from snapstrata.sources.snapshots import read_deduplicated_snapshots, read_snapshots

ORDERROW_CHANGES = ORDERROW.variant(
    "orderrow_changes", detect=Detect.CHANGES_AND_DELETES
)
_CUSTOMER_STRING_COLUMNS = [
    name for name, data_type in CUSTOMER.columns.items() if data_type == "string"
]


def bronze_orders_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the append-only log of distinct order states, with ingestion time, row hash and year partition."""
    return run_pending_loads(spark, data_dir, lake_dir, ORDER, TO_BRONZE).read(BRONZE)


def bronze_orderrows_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the append-only log of distinct order line states, with ingestion time and row hash."""
    return run_pending_loads(spark, data_dir, lake_dir, ORDERROW, TO_BRONZE).read(
        BRONZE
    )


def bronze_batch_duplicates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write an audit table of order lines dropped for duplicating an earlier key in the same load."""
    duplicates = find_dropped_duplicates(
        read_snapshots(spark, data_dir, ORDERROW), ORDERROW.key, ORDERROW.tracked
    )
    audit_df = duplicates.select(
        ROW_ID, LOAD_TS, *ORDERROW.key, "kept_row_id", "conflicting"
    )
    return Lake.open(spark, lake_dir).store(AUDIT, "orderrow_duplicates", audit_df)


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a persisted CDC feed of inserts, updates and deletes from consecutive order line snapshots."""
    change_feed = run_pending_loads(
        spark, data_dir, lake_dir, ORDERROW_CHANGES, TO_BRONZE
    ).read(BRONZE)
    return change_feed.select(
        col(INGESTED_AT).alias(LOAD_TS),
        col(CHANGE_TYPE).alias("change_type"),
        *ORDERROW.columns,
    )


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed string attributes for each customer and load, with their old and new values."""
    return attribute_changes(
        read_deduplicated_snapshots(spark, data_dir, CUSTOMER),
        CUSTOMER.key,
        _CUSTOMER_STRING_COLUMNS,
    )


def row_hash_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row hash of every customer row and flag hash collisions as ``ambiguous``.

    Rows with the same hash have the same concatenated string, so they differ exactly when their string
    column boundaries differ. Comparing a hash of the column lengths avoids shuffling the wide rows.
    """
    lengths_hash = xxhash64(
        *(coalesce(octet_length(name), lit(-1)) for name in _CUSTOMER_STRING_COLUMNS)
    )
    snapshots = read_snapshots(spark, data_dir, CUSTOMER)
    hashed = snapshots.select(
        ROW_ID,
        "customer_key",
        row_hash(CUSTOMER.columns).alias("row_hash"),
        lengths_hash.alias("cuts"),
    )
    hashed = materialize(hashed, "row-hashes")
    collisions = (
        hashed.groupBy("row_hash")
        .agg((F.min("cuts") != F.max("cuts")).alias("ambiguous"))
        .filter("ambiguous")
    )
    flagged = lookup_join(hashed, collisions, "row_hash").fillna(False, "ambiguous")
    return flagged.select(ROW_ID, "customer_key", "row_hash", "ambiguous")
