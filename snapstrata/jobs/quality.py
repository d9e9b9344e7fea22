"""Data quality and profiling jobs for the source data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    get,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
    to_json,
)

from snapstrata.entity import Entity
from snapstrata.errors import CheckFailedError
from snapstrata.functions.columns import any_null, timestamp_array, is_positive
from snapstrata.functions.hashing import SEPARATOR
from snapstrata.jobs.common import TO_GOLD
from snapstrata.jobs.histories import PRODUCT_VALIDITY, PRODUCT_VERSIONS
from snapstrata.names import AUDIT, GOLD, INGESTED_AT, LOAD_TS, ROW_ID
from snapstrata.operators import validity
from snapstrata.operators.checks import (
    KEY_CHECKS,
    find_source_mismatches,
    count_key_violations,
    find_orphan_keys,
    find_duplicate_keys,
)
from snapstrata.operators.dedup import first_row_per_group, latest_rows
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.profile import lower_median, profile_columns
from snapstrata.operators.stacking import union_labelled
from snapstrata.plans.check_report import CheckReport, CheckGroup, run_checks
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.retail import CUSTOMER, ENTITIES, ORDER, ORDERROW, PRODUCT, STORE
from snapstrata.session import materialize
from snapstrata.sources.snapshots import (
    read_delivery,
    read_latest,
    read_snapshots,
    read_table,
    snapshot_table_name,
)


def dq_not_null(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count nulls in each key column per entity and load, and write the failing rows to an audit table as JSON."""
    counts_by_entity, failures_by_entity = {}, {}
    for entity in ENTITIES:
        snapshots = read_snapshots(spark, data_dir, entity)
        record_json = to_json(struct(*entity.columns), {"ignoreNullFields": "false"})
        failures_by_entity[entity.name] = snapshots.filter(any_null(entity.key)).select(
            LOAD_TS, ROW_ID, record_json.alias("record")
        )
        null_counts = array(*(count_if(isnull(name)) for name in entity.key))
        null_count_map = map_from_arrays(lit(list(entity.key)), null_counts)
        counts_by_entity[entity.name] = snapshots.groupBy(LOAD_TS).agg(
            count("*").alias("checked_rows"), null_count_map.alias("nulls")
        )
    Lake.open(spark, lake_dir).store(
        AUDIT, "null_key_rows", union_labelled("entity", failures_by_entity)
    )
    return (
        union_labelled("entity", counts_by_entity)
        .select("*", explode("nulls").alias("column_name", "null_rows"))
        .selectExpr(
            "entity",
            LOAD_TS,
            "column_name",
            "checked_rows",
            "null_rows",
            "null_rows = 0 AS passed",
        )
    )


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business keys that are duplicated within a load, for every entity."""

    def find_duplicates(entity: Entity) -> DataFrame:
        duplicate_keys = find_duplicate_keys(
            read_snapshots(spark, data_dir, entity), [LOAD_TS, *entity.key]
        )
        business_key = concat_ws(
            SEPARATOR, *(col(name).cast("string") for name in entity.key)
        )
        return duplicate_keys.select(
            LOAD_TS, business_key.alias("business_key"), "row_count"
        )

    return union_labelled(
        "entity", {entity.name: find_duplicates(entity) for entity in ENTITIES}
    )


def dq_unique_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with more than one current version in the legacy SCD2 table."""
    return validity.find_duplicate_current_keys(
        _read_product_versions(spark, data_dir), PRODUCT_VALIDITY
    )


def dq_scd2_no_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy product versions whose ``valid_to`` differs from the next version's ``valid_from``."""
    return validity.broken_links(
        _read_product_versions(spark, data_dir), PRODUCT_VALIDITY
    )


def dq_scd2_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of legacy versions of a product with overlapping validity ranges. Adjacent ranges are allowed."""
    return validity.overlapping_pairs(
        _read_product_versions(spark, data_dir), PRODUCT_VALIDITY
    )


def check_sources(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> CheckReport:
    """Validate each latest snapshot's keys and the legacy SCD2 ranges, and report an overall pass/fail result."""

    def count_latest_key_violations(entity: Entity) -> dict[str, int]:
        return count_key_violations(
            read_delivery(spark, data_dir, entity).newest().rows, entity.key
        )

    def count_version_overlaps() -> int:
        return validity.count_overlaps(
            _read_product_versions(spark, data_dir), PRODUCT_VALIDITY
        )

    suite = [
        CheckGroup(
            snapshot_table_name(entity),
            KEY_CHECKS,
            partial(count_latest_key_violations, entity),
        )
        for entity in ENTITIES
    ]
    suite += [
        CheckGroup.single(
            PRODUCT_VERSIONS.name,
            "unique_current",
            lambda: dq_unique_current(spark, data_dir).count(),
        ),
        CheckGroup.single(
            PRODUCT_VERSIONS.name,
            "no_gaps",
            lambda: dq_scd2_no_gaps(spark, data_dir).count(),
        ),
        CheckGroup.single(PRODUCT_VERSIONS.name, "no_overlap", count_version_overlaps),
    ]
    return run_checks(Lake.open(spark, lake_dir), "source_checks", suite)


def dq_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Run ``check_sources`` and return the violation count for each table and check.

    If ``must_pass`` is set, a failed check raises ``CheckFailedError`` after the full report is written.
    """
    report = check_sources(spark, data_dir, lake_dir)
    if must_pass and not report.passed:
        raise CheckFailedError(f"the tables in {data_dir} failed their checks")
    return report.rows


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, store, order and product foreign keys in the latest facts with no parent row in any load."""
    orders = read_latest(spark, data_dir, ORDER)
    lines = read_latest(spark, data_dir, ORDERROW)
    relationships = {
        "order_customer": (orders, CUSTOMER),
        "order_store": (orders, STORE),
        "orderrow_order": (lines, ORDER),
        "orderrow_product": (lines, PRODUCT),
    }
    orphan_keys = {
        name: find_orphan_keys(
            child_df, read_snapshots(spark, data_dir, parent), *parent.key
        )
        for name, (child_df, parent) in relationships.items()
    }
    return union_labelled("relation", orphan_keys)


def reconcile_gold_with_source(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return orders where gold differs from the latest snapshot: unapplied deletes, missed reverts or corruption.

    The gold table is compared without a refresh and is built only if it does not exist. Ingestion
    timestamps come from the silver version that gold was built from.
    """
    flow = EntityFlow(Lake.open(spark, lake_dir), ORDER)
    delivery = read_delivery(spark, data_dir, ORDER)
    if not flow.gold.exists:
        flow.run(delivery, TO_GOLD)
    mismatches = find_source_mismatches(
        flow.read(GOLD),
        latest_rows(delivery.newest().rows, ORDER.key),
        ORDER.key,
        ORDER.tracked,
    )
    silver_df = flow.silver.read(flow.silver.version(flow.gold.note("source_version")))
    ingestion_times = silver_df.select(
        "order_key", col(INGESTED_AT).alias("gold_ingested_at")
    )
    return mismatches.select("order_key", "status", "differing_columns").join(
        ingestion_times, "order_key", "left"
    )


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that first appeared after their expected load, which is the first load after the order date."""
    delivery = read_delivery(spark, data_dir, ORDER)
    load_timestamps = timestamp_array(delivery.loads)
    loads_before_due = F.filter(
        load_timestamps, lambda load_ts: load_ts.cast("date") <= col("order_date")
    )
    due_load_ts = get(load_timestamps, "loads_before_due")
    return (
        first_row_per_group(
            delivery.rows.dropna(subset="order_key"), ORDER.key, LOAD_TS, ROW_ID
        )
        .dropna(subset="order_date")
        .withColumn("loads_before_due", size(loads_before_due))
        .select(
            "order_key",
            "order_date",
            due_load_ts.alias("due_load_ts"),
            col(LOAD_TS).alias("first_load_ts"),
            (
                array_position(load_timestamps, col(LOAD_TS))
                - 1
                - col("loads_before_due")
            ).alias("loads_missed"),
            datediff(LOAD_TS, due_load_ts).alias("days_late"),
        )
        .filter("loads_missed > 0")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every order line column per load to detect data drift before it reaches consumers."""
    return profile_columns(
        read_snapshots(spark, data_dir, ORDERROW), LOAD_TS, list(ORDERROW.columns)
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10.0, min_lines: int = 5
) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below their product's median price.

    Products with fewer than ``min_lines`` positively priced lines are skipped.
    """
    lines = read_latest(spark, data_dir, ORDERROW).filter(
        col("product_key").isNotNull() & is_positive("net_price")
    )
    lines = materialize(
        lines.select(*ORDERROW.key, "product_key", "net_price"), "priced-lines"
    )
    medians = lower_median(lines, "product_key", "net_price").filter(
        col("size") >= min_lines
    )
    price = col("net_price")
    median = col("median")
    return (
        lookup_join(lines, medians, "product_key", "inner")
        .filter((price > factor * median) | (median > factor * price))
        .select(*lines.columns, median.alias("median_price"))
    )


def _read_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_VERSIONS.name)
