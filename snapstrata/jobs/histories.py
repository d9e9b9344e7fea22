"""Jobs that maintain, query and repair slowly changing dimension (SCD) histories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapstrata.entity import Detect, Entity, Kind
from snapstrata.jobs.common import TO_SILVER, run_pending_loads
from snapstrata.names import (
    END_REASON,
    INGESTED_AT,
    IS_CURRENT,
    LOAD_TS,
    SCD2_HASH,
    SILVER,
    UPDATED_AT,
    VALIDITY_COLUMNS,
)
from snapstrata.operators.changes import get_first_occurrences
from snapstrata.operators.history import as_of, with_validity
from snapstrata.operators.validity import ValidityColumns
from snapstrata.plans.adopted_history import SeededHistory
from snapstrata.plans.lake import Lake
from snapstrata.plans.late_history import LateArrivalHistory
from snapstrata.retail import CUSTOMER, ORDERROW, PRODUCT
from snapstrata.sources.snapshots import (
    read_deduplicated_snapshots,
    read_delivery,
    read_table,
)

ORDERROW_VERSIONS = ORDERROW.variant("orderrow_versions", kind=Kind.MASTER)
CUSTOMER_MIRROR = CUSTOMER.variant("customer_mirror", detect=Detect.CHANGES_AND_DELETES)
CUSTOMER_ADDRESSES = CUSTOMER.variant(
    "customer_addresses",
    versioned=("street_address", "city", "zip_code", "country"),
    overwritten=("occupation", "company", "vehicle"),
)
PRODUCT_PRICES = PRODUCT.variant(
    "product_prices", columns=PRODUCT.types(("product_key", "list_price", "list_cost"))
)

# The product history from a legacy system, and its validity column names.
PRODUCT_VERSIONS = PRODUCT.variant("product_versions")
PRODUCT_VALIDITY = ValidityColumns(PRODUCT.key, "valid_from", "valid_to", "is_current")


def read_versions(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Build an SCD2 history directly from the snapshots, matching what a flow would store for master data."""
    change_log = get_first_occurrences(
        read_deduplicated_snapshots(spark, data_dir, entity), entity.key, entity.tracked
    )
    return with_validity(change_log, entity.key, LOAD_TS).drop(LOAD_TS)


def scd2_customers_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the SCD2 customer history with contiguous validity ranges."""
    silver = run_pending_loads(spark, data_dir, lake_dir, CUSTOMER, TO_SILVER).read(
        SILVER
    )
    return silver.select(*CUSTOMER.columns, INGESTED_AT, *VALIDITY_COLUMNS)


def scd2_products_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the SCD2 product history, including the row hash that external tools use to identify a version."""
    silver = run_pending_loads(spark, data_dir, lake_dir, PRODUCT, TO_SILVER).read(
        SILVER
    )
    return silver.select(*PRODUCT.columns, INGESTED_AT, SCD2_HASH, *VALIDITY_COLUMNS)


def scd2_orderrows_composite_key(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the SCD2 order line history. Correcting one line never expires another line of the same order."""
    silver = run_pending_loads(
        spark, data_dir, lake_dir, ORDERROW_VERSIONS, TO_SILVER
    ).read(SILVER)
    return silver.select(*ORDERROW.columns, *VALIDITY_COLUMNS)


def scd2_reverts_and_deletes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build an SCD2 customer history that mirrors the source, including reverted values, deletes and reinserts."""
    silver = run_pending_loads(
        spark, data_dir, lake_dir, CUSTOMER_MIRROR, TO_SILVER
    ).read(SILVER)
    return silver.select(
        *CUSTOMER.columns, *VALIDITY_COLUMNS, silver[END_REASON].alias("end_reason")
    )


def scd_mixed_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Version customer addresses (SCD2) and overwrite occupation, company and vehicle on the current version (SCD1)."""
    silver = run_pending_loads(
        spark, data_dir, lake_dir, CUSTOMER_ADDRESSES, TO_SILVER
    ).read(SILVER)
    return silver.select(
        *CUSTOMER_ADDRESSES.published,
        silver[INGESTED_AT].alias(UPDATED_AT),
        *VALIDITY_COLUMNS,
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 1, 2, 6)
) -> DataFrame:
    """Return a point-in-time view of the customer table as of ``moment``."""
    return as_of(read_versions(spark, data_dir, CUSTOMER), moment).drop(IS_CURRENT)


def scd2_late_snapshot(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    late: datetime | None = None,
) -> DataFrame:
    """Build the product price history, applying the late-arriving load ``late`` (default: the second latest) last."""
    archive = read_delivery(spark, data_dir, PRODUCT_PRICES)
    history = LateArrivalHistory(Lake.open(spark, lake_dir), PRODUCT_PRICES, archive)
    late_loads = [late] if late else archive.loads[-2:-1]
    history.apply(archive.without(late_loads).loads)
    history.apply(late_loads)
    return history.table.read()


def scd2_products_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the snapshots into the legacy product history. Existing integrity violations are reported, not repaired."""
    history = _adopt_product_history(spark, data_dir, lake_dir)
    history.merge(read_delivery(spark, data_dir, PRODUCT))
    history.report_damage()
    return history.read()


def scd2_expire_superseded(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Expire the superseded legacy product versions that an interrupted run left open."""
    return _adopt_product_history(spark, data_dir, lake_dir).expire()


def scd2_repair_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the legacy product history without gaps, overlaps, duplicates or multiple current versions per key."""
    return _adopt_product_history(spark, data_dir, lake_dir).repair()


def _adopt_product_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> SeededHistory:
    legacy_versions = read_table(spark, data_dir, PRODUCT_VERSIONS.name)
    return SeededHistory(
        Lake.open(spark, lake_dir), PRODUCT_VERSIONS, PRODUCT_VALIDITY, legacy_versions
    )
