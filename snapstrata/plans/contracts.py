"""Schema contracts for each layer, derived from the entity definition."""

from __future__ import annotations

from snapstrata import names
from snapstrata.contract import Contract
from snapstrata.entity import Detect, Entity, Kind

_TIME = "timestamp_ntz"
_SILVER_COLUMNS = {
    Kind.MASTER: {names.SCD2_HASH: "string", **names.VALIDITY_COLUMNS},
    Kind.FACT: {
        names.SCD1_HASH: "string",
        names.LOADED_AT: _TIME,
        names.UPDATED_AT: _TIME,
        names.CHANGE_COUNT: "bigint",
    },
    Kind.LOOKUP: {},
}


def landing_contract(entity: Entity) -> Contract:
    """Return the landing contract: typed but unvalidated rows, with extra source columns allowed."""
    metadata_columns = (
        names.LOAD_METADATA_COLUMNS
        if names.ROW_ID in entity.precedence
        else {names.LOAD_TS: _TIME}
    )
    return Contract(
        {**metadata_columns, **entity.columns}, tuple(metadata_columns), extensible=True
    )


def quarantine_contract(entity: Entity) -> Contract:
    """Return the quarantine contract: the landing columns plus the rejection reason."""
    return Contract(
        {**landing_contract(entity).columns, names.REASON: "string"}, extensible=True
    )


def bronze_contract(entity: Entity) -> Contract:
    """Return the bronze log contract. Source columns added later are appended to the schema."""
    metadata = {
        names.INGESTED_AT: _TIME,
        names.DEDUP_HASH: "string",
        names.STATE_DIGEST: "binary",
    }
    if entity.detect is not Detect.UNSEEN_STATES:
        metadata[names.CHANGE_TYPE] = "string"
    return Contract(
        {**entity.columns, **metadata, **_partition_columns(entity)},
        (*entity.key, *metadata),
        extensible=True,
    )


def silver_contract(entity: Entity) -> Contract:
    """Return the silver contract: SCD2 for master data, SCD1 with audit timestamps for facts, else the latest row.

    Source columns added later are appended to the schema.
    """
    metadata = {names.INGESTED_AT: _TIME, **_SILVER_COLUMNS[entity.kind]}
    required = (*entity.key, *metadata)
    if entity.kind is Kind.MASTER and entity.detect is Detect.CHANGES_AND_DELETES:
        metadata[names.END_REASON] = "string"
    return Contract(
        {**entity.types(entity.published), **metadata, **_partition_columns(entity)},
        required,
        extensible=True,
    )


def versions_contract(entity: Entity) -> Contract:
    """Return the contract for a standalone history with no bronze log: source columns plus validity columns."""
    return Contract(
        {**entity.columns, **names.VALIDITY_COLUMNS},
        (*entity.key, *names.VALIDITY_COLUMNS),
    )


def gold_contract(entity: Entity) -> Contract:
    """Return the contract for gold and serving: current rows by business key, without metadata columns."""
    return Contract(
        {**entity.types(entity.published), **_partition_columns(entity)}, entity.key
    )


def _partition_columns(entity: Entity) -> dict[str, str]:
    return {entity.partition.name: "int"} if entity.partition else {}
