"""Transformations between layers for any declared entity. This module performs no writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import year

from snapstrata.entity import Detect, Entity, Kind
from snapstrata.functions.columns import any_null
from snapstrata.functions.hashing import row_hash, state_digest
from snapstrata.names import (
    BRONZE,
    CHANGE_TYPE,
    DEDUP_HASH,
    INGESTED_AT,
    IS_CURRENT,
    LOAD_TS,
    ROW_ID,
    SCD1_HASH,
    SCD2_HASH,
    SILVER,
    STATE_DIGEST,
)
from snapstrata.operators.changes import build_change_feed, drop_logged_states
from snapstrata.operators.checks import (
    HISTORY_CHECKS,
    KEY_CHECKS,
    history_violations,
    count_key_violations,
)
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.history import merge_versions
from snapstrata.operators.shuffles import shuffle_by_key
from snapstrata.operators.upsert import latest_logged_rows, upsert
from snapstrata.operators.validity import ValidityColumns
from snapstrata.plans.contracts import bronze_contract, gold_contract, silver_contract
from snapstrata.sources.snapshots import Delivery


def is_loadable(entity: Entity) -> Column:
    """Return a predicate matching rows with no nulls in their key or required columns."""
    return ~any_null((*entity.key, *entity.required))


def with_partition(entity: Entity, df: DataFrame) -> DataFrame:
    """Add the entity's partition column, if it has one."""
    return (
        df.withColumn(entity.partition.name, year(entity.partition.of))
        if entity.partition
        else df
    )


def with_digest(entity: Entity, df: DataFrame) -> DataFrame:
    """Add the digest that bronze uses to identify each state of a key."""
    return df.withColumn(STATE_DIGEST, state_digest(entity.types(entity.state)))


def with_bronze_metadata(entity: Entity, df: DataFrame) -> DataFrame:
    """Add the bronze row hash and partition column."""
    return with_partition(
        entity, df.withColumn(DEDUP_HASH, row_hash(entity.types(entity.state)))
    )


def bronze_hashes(entity: Entity) -> dict[str, Column]:
    """Return the bronze row hash and digest expressions, keyed by column name."""
    state_types = entity.types(entity.state)
    return {DEDUP_HASH: row_hash(state_types), STATE_DIGEST: state_digest(state_types)}


def silver_hashes(entity: Entity) -> dict[str, Column]:
    """Return the silver row hash expression for facts or master data, keyed by column name."""
    if entity.kind is Kind.FACT:
        return {SCD1_HASH: row_hash(entity.types(entity.tracked))}
    hash_columns = (
        (*entity.key, *entity.versioned) if entity.versioned else entity.state
    )
    return {SCD2_HASH: row_hash(entity.types(hash_columns))}


def with_silver_hash(entity: Entity, df: DataFrame) -> DataFrame:
    """Add the silver row hash."""
    return df.withColumns(silver_hashes(entity))


def build_bronze_rows(
    entity: Entity, delivery: Delivery, log_df: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Return the rows to append to the bronze log for a delivery.

    New states are detected by reading only the log's keys and digests. If the log has no digest column,
    it is computed from the values. For an empty log, ``ranges`` sets the number of key range partitions.
    """
    key = entity.key

    def deduplicate(snapshots_df: DataFrame) -> DataFrame:
        return first_row_per_group(snapshots_df, (*key, LOAD_TS), *entity.precedence)

    # Shuffle by key only once; the partitioning is reused to compare snapshots with each other and with the log.
    df = deduplicate(
        shuffle_by_key(
            delivery.rows.filter(is_loadable(entity)), key, deduplicate, ranges
        )
    ).drop(ROW_ID)
    if entity.detect is Detect.UNSEEN_STATES:
        df = with_digest(entity, df)
        known_states_df = (
            log_df if STATE_DIGEST in log_df.columns else with_digest(entity, log_df)
        )
        first_seen_df = (
            df
            if len(delivery.loads) == 1
            else first_row_per_group(df, (*key, STATE_DIGEST), LOAD_TS)
        )
        new_df = drop_logged_states(first_seen_df, known_states_df, key, [STATE_DIGEST])
    else:
        previous_df = latest_logged_rows(log_df, key).select(*entity.columns)
        detect_deletes = entity.detect is Detect.CHANGES_AND_DELETES
        new_df = with_digest(
            entity,
            build_change_feed(
                df,
                previous_df,
                key,
                entity.tracked,
                delivery.loads,
                deletes=detect_deletes,
            ),
        )
    return with_bronze_metadata(entity, new_df.withColumnRenamed(LOAD_TS, INGESTED_AT))


def silver_rows(
    entity: Entity, stored: DataFrame, logged: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Merge newly ``logged`` rows into the ``stored`` silver rows of master data or facts.

    Undeclared columns are passed through. The row hash is as large as an entire fact row, so it is
    added after the shuffle. If ``ranges`` is given, the shuffle range-partitions the rows by key.
    """
    stored = stored.drop(SCD1_HASH, SCD2_HASH)
    logged = logged.drop(
        *(bronze_contract(entity).columns.keys() - {*stored.columns, CHANGE_TYPE})
    )
    if entity.kind is Kind.FACT:
        return with_silver_hash(entity, upsert(stored, logged, entity.key, ranges))
    return with_silver_hash(
        entity, merge_versions(stored, logged, entity.key, entity.versioned, ranges)
    )


def build_lookup_rows(entity: Entity, log_df: DataFrame) -> DataFrame:
    """Return the latest logged row per key, for the silver view of lookup data."""
    return silver_contract(entity).enforce(
        latest_logged_rows(log_df, entity.key).drop(DEDUP_HASH, STATE_DIGEST)
    )


def gold_rows(entity: Entity, silver_df: DataFrame) -> DataFrame:
    """Return the current rows without metadata columns."""
    current_df = (
        silver_df.filter(IS_CURRENT) if entity.kind is Kind.MASTER else silver_df
    )
    return current_df.select(*gold_contract(entity).columns)


def get_check_names(entity: Entity, layer: str) -> tuple[str, ...]:
    """Return the checks a layer must pass. If keys can be deleted, a history may have gaps or no current version."""
    if layer != SILVER or entity.kind is not Kind.MASTER:
        return KEY_CHECKS
    return (
        ("unique_current", "no_overlap")
        if entity.detect is Detect.CHANGES_AND_DELETES
        else HISTORY_CHECKS
    )


def violations(entity: Entity, layer: str, df: DataFrame) -> dict[str, int]:
    """Count the violations of each of the layer's checks in ``df``."""
    check_names = get_check_names(entity, layer)
    if check_names == KEY_CHECKS:
        return count_key_violations(
            df, (*entity.key, INGESTED_AT) if layer == BRONZE else entity.key
        )
    counts = history_violations(df, ValidityColumns(entity.key), spread=False)
    return {name: counts[name] for name in check_names}
