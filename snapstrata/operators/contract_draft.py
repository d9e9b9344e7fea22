"""Infer draft column contracts for CSV feeds that have no declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    trim,
    when,
)

from snapstrata.functions import csv_text
from snapstrata.names import LOAD_TS, REASON, ROW_ID
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.joins import lookup_join

FEED_FILE = ["entity", LOAD_TS, "file_name"]
_CANDIDATE_TYPES = ("int", "bigint", "double", "date")


def split_records(raw_lines: DataFrame) -> DataFrame:
    """Parse headers and non-empty lines into ``fields``, adding the file's header ``names`` and any skip ``reason``."""
    fields = expr(
        f"transform({csv_text.split_fields('line_text')}, field -> {csv_text.unquote_field('field')})"
    )
    headers = first_row_per_group(
        raw_lines.filter("line_no = 1"), FEED_FILE, ROW_ID
    ).select(*FEED_FILE, fields.alias("names"))
    lines = lookup_join(
        raw_lines.filter("line_no = 1 OR line_text <> ''"), headers, FEED_FILE
    )
    skip_reason = (
        when(isnull("names"), "no_header")
        .when(isnull("fields"), "quoting")
        .when(size("fields") != size("names"), "field_count")
    )
    return lines.select(
        *FEED_FILE, "line_no", "names", fields.alias("fields")
    ).withColumn(REASON, skip_reason)


def infer_column_types(records: DataFrame, threshold_pct: int = 95) -> DataFrame:
    """Infer the narrowest type that parses at least ``threshold_pct`` percent of each feed column's non-empty values.

    ``records`` is the output of ``split_records``. A column is a ``key_candidate`` if its distinct
    non-empty values, counted per load, exceed ``threshold_pct`` percent of its record count. Duplicate
    values are aggregated before the shuffle, so each value is type-checked only once per load.
    """
    cells = records.filter(isnull(REASON)).select(
        "*", posexplode("names").alias("place", "column_name")
    )
    value_counts = (
        cells.filter(
            "column_name <> '' AND array_position(names, column_name) = place + 1"
        )
        .groupBy(
            "entity",
            "column_name",
            LOAD_TS,
            trim(col("fields")[col("place")]).alias("text"),
        )
        .agg(count_if(col("line_no") != 1).alias("records"))
    )
    is_filled = (col("text") != "") & (col("records") > 0)
    column_stats = value_counts.groupBy("entity", "column_name").agg(
        F.sum("records").alias("record_count"),
        _count_records_where(is_filled).alias("filled_count"),
        count_if(is_filled).alias("distinct_count"),
        *(
            _count_records_where(_is_parseable_as(data_type)).alias(data_type)
            for data_type in _CANDIDATE_TYPES
        ),
    )
    filled = col("filled_count")
    candidates = [
        when(
            (filled > 0) & (100 * col(name) >= threshold_pct * filled),
            _type_candidate(name, filled - col(name)),
        )
        for name in _CANDIDATE_TYPES
    ]
    return column_stats.withColumn(
        "choice", coalesce(*candidates, _type_candidate("string", lit(0)))
    ).select(
        "entity",
        "column_name",
        "choice.data_type",
        (filled < col("record_count")).alias("nullable"),
        (100 * col("distinct_count") > threshold_pct * col("record_count")).alias(
            "key_candidate"
        ),
        "record_count",
        "filled_count",
        "choice.misfit_count",
    )


def _is_parseable_as(data_type: str) -> Column:
    """Check whether ``text`` parses as ``data_type``. Numeric types reject leading zeros, which a cast would drop."""
    is_parseable = expr(csv_text.parse_value("text", data_type)).isNotNull()
    return (
        is_parseable
        if data_type == "date"
        else is_parseable & ~col("text").rlike(r"\A0\d")
    )


def _count_records_where(condition: Column) -> Column:
    return F.sum(when(condition, col("records")).otherwise(0))


def _type_candidate(data_type: str, invalid_count: Column) -> Column:
    return struct(
        lit(data_type).alias("data_type"),
        invalid_count.cast("bigint").alias("misfit_count"),
    )
