"""Data quality checks. Each ``*_violations`` function returns a count per check, using one query if the data is valid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from snapstrata.errors import CheckFailedError
from snapstrata.functions.columns import INTEGER_TYPES, any_null, quoted, sum_columns
from snapstrata.functions.hashing import fingerprint
from snapstrata.operators.shuffles import (
    repartition_by_key_range,
    range_count,
    shuffle_by_key,
)
from snapstrata.operators.validity import NEXT_START, ValidityColumns, with_next_start

KEY_CHECKS = ("not_null", "unique")
HISTORY_CHECKS = ("unique_current", "has_current", "no_gaps", "no_overlap")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key).agg(*sum_columns("row_count"))

    unit_counts = df.filter(~any_null(key)).select(*key, expr("1L AS row_count"))
    return sum_counts(shuffle_by_key(unit_counts, key, sum_counts)).filter(
        "row_count > 1"
    )


def find_orphan_keys(df: DataFrame, parents: DataFrame, foreign_key: str) -> DataFrame:
    """Return non-null foreign key values absent from ``parents``, as ``missing_key`` with a ``referring_rows`` count."""
    reference_counts = (
        df.filter(col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(F.count("*").alias("referring_rows"))
    )
    orphans = reference_counts.join(
        parents.select(foreign_key).distinct(), foreign_key, "left_anti"
    )
    return orphans.withColumnRenamed(foreign_key, "missing_key")


def find_source_mismatches(
    df: DataFrame, source: DataFrame, key: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Return rows that are ``missing_in_source`` or ``stale``, listing the ``differing_columns`` of stale rows.

    Both inputs must have one row per key.
    """
    differing_columns = [
        when(~col(name).eqNullSafe(col(f"_source.{name}")), name)
        for name in compare_columns
    ]
    is_missing = col("_source").isNull()
    return (
        df.join(
            source.select(*key, struct(*compare_columns).alias("_source")),
            list(key),
            "left",
        )
        .filter(~struct(*compare_columns).eqNullSafe(col("_source")))
        .withColumn("status", when(is_missing, "missing_in_source").otherwise("stale"))
        .withColumn(
            "differing_columns", when(~is_missing, concat_ws(",", *differing_columns))
        )
        .drop("_source")
    )


def build_key_bitmaps(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row count (``_rows``) and key bitmap (``_keys``) of each key bucket. Nulls in the key stay null.

    A bucket covers 64 consecutive values of the first key column if it is an integer, otherwise a single key.
    This gives exact distinct counts while adjacent keys share one shuffle row.
    """
    first_column = quoted(key[0])
    is_integer = dict(df.dtypes).get(key[0]) in INTEGER_TYPES
    bucket, bit = (
        (f"shiftright({first_column}, 6)", f"shiftleft(1L, int({first_column} & 63))")
        if is_integer
        else (first_column, "1L")
    )
    buckets = df.groupBy(expr(bucket).alias(key[0]), *key[1:])
    return buckets.agg(F.count("*").alias("_rows"), bit_or(expr(bit)).alias("_keys"))


def count_key_violations(df: DataFrame, key: Sequence[str]) -> dict[str, int]:
    """Count rows with a null in the key (``not_null``) and duplicate non-null keys (``unique``)."""
    totals = build_key_bitmaps(df, key).agg(
        F.sum(when(any_null(key), col("_rows"))),
        bool_or(~any_null(key) & (col("_rows") > bit_count("_keys"))),
    )
    null_count, has_duplicates = totals.first()
    return {
        "not_null": null_count or 0,
        "unique": find_duplicate_keys(df, key).count() if has_duplicates else 0,
    }


def history_violations(
    history: DataFrame, validity: ValidityColumns, spread: bool | None = None
) -> dict[str, int]:
    """Count integrity violations in an SCD Type 2 history, where each key's versions must be contiguous.

    ``unique_current`` counts keys with multiple current rows, and ``has_current`` keys with none.
    ``no_gaps`` counts rows that end before the next version starts, and ``no_overlap`` those that
    end after it starts or have a duplicate start time.
    """
    key, valid_from, valid_to, is_current = validity
    versions = history.select(*key, valid_from, valid_to, is_current)
    if spread is False:
        # These columns compress so well that tasks sized by shuffled bytes would get millions of rows and spill.
        versions = repartition_by_key_range(versions, key, range_count(versions))
    versions_with_next = with_next_start(versions, validity, spread)
    counts_per_start = versions_with_next.groupBy(*key, valid_from).agg(
        count_if(is_current).alias("current"),
        count_if(col(valid_to) < col(NEXT_START)).alias("gaps"),
        greatest(count_if(col(valid_to) > col(NEXT_START)), F.count("*") - 1).alias(
            "overlaps"
        ),
    )
    counts_per_key = counts_per_start.groupBy(*key).agg(
        *sum_columns("current", "gaps", "overlaps")
    )
    totals = counts_per_key.agg(
        count_if(col("current") > 1).alias("unique_current"),
        count_if(col("current") == 0).alias("has_current"),
        F.sum("gaps").alias("no_gaps"),
        F.sum("overlaps").alias("no_overlap"),
    )
    return _counts(totals)


def count_copy_violations(source: DataFrame, target: DataFrame) -> dict[str, int]:
    """Compare row counts and an order-independent checksum of the source's columns, without shuffling the rows."""
    checksum = fingerprint(source.columns).cast("decimal(20,0)").alias("checksum")
    signed_checksums = source.select(checksum, lit(1).alias("sign")).union(
        target.select(checksum, lit(-1))
    )
    totals = signed_checksums.selectExpr(
        "abs(sum(sign)) AS same_row_count",
        "int(sum(sign * checksum) <> 0) AS same_values",
    )
    return _counts(totals)


def require_no_violations(dataset_name: str, violations: Mapping[str, int]) -> None:
    """Raise ``CheckFailedError`` unless every count is zero."""
    if failed := {check: count for check, count in violations.items() if count}:
        raise CheckFailedError(f"{dataset_name} failed its checks: {failed}")


def _counts(totals: DataFrame) -> dict[str, int]:
    return {check: count or 0 for check, count in totals.first().asDict().items()}
