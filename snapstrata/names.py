"""Constants for layer names, metadata column names and their allowed values."""

from datetime import datetime

# Lake layers in pipeline order, followed by the two auxiliary zones.
LANDING, BRONZE, SILVER, GOLD, SERVING = LAYERS = (
    "landing",
    "bronze",
    "silver",
    "gold",
    "serving",
)
QUARANTINE, AUDIT = "quarantine", "audit"

# Added to every source row by the loader.
ROW_ID = "row_id"
LOAD_TS = "load_ts"
LOAD_METADATA_COLUMNS = {ROW_ID: "bigint", LOAD_TS: "timestamp_ntz"}

# Bronze log.
INGESTED_AT = "_ingested_at"
DEDUP_HASH = "_dedup_hash"
STATE_DIGEST = "_state_digest"
CHANGE_TYPE = "_change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Silver SCD Type 1 tables.
SCD1_HASH = "_scd1_hash"
LOADED_AT = "_loaded_at"
UPDATED_AT = "_updated_at"
CHANGE_COUNT = "_change_count"

# Silver SCD Type 2 tables. An open version ends at OPEN_END, never at null.
SCD2_HASH = "_scd_hash"
VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"
IS_CURRENT = "_is_current"
VALIDITY_COLUMNS = {
    VALID_FROM: "timestamp_ntz",
    VALID_TO: "timestamp_ntz",
    IS_CURRENT: "boolean",
}
END_REASON = "_end_reason"
OPEN_END = datetime(9999, 12, 31, 23, 59, 59)

# Quarantine tables.
REASON = "reason"
NULL_KEY = "null_key"
