"""Bloom filters and frequent-item sketches for large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from snapstrata.operators.joins import lookup_join

# Allocating 16 bits per record and setting 6 gives a false positive rate of about 0.4%.
_RECORDS_PER_WORD = 4
_BITS_PER_RECORD = 6
_MIN_WORDS = 64


def bloom_word_count(df: DataFrame, fingerprint: Column) -> int:
    """Estimate the number of 64-bit words needed for a Bloom filter of the distinct fingerprints."""
    distinct_count = df.agg(approx_count_distinct(fingerprint)).first()[0]
    return max(distinct_count // _RECORDS_PER_WORD, _MIN_WORDS)


def build_bloom_filter(
    df: DataFrame, fingerprint: Column, word_count: int
) -> DataFrame:
    """Build a Bloom filter as a distributed ``(word, bits)`` table that need not fit on one machine.

    All of a record's bits fall in one word, so building takes one aggregation and probing takes one join.
    """
    word_index = pmod(fingerprint, word_count).alias("word")
    return df.groupBy(word_index).agg(bit_or(_bit_pattern(fingerprint)).alias("bits"))


def probe_bloom_filter(
    df: DataFrame,
    bloom_df: DataFrame,
    fingerprint: Column,
    word_count: int,
    output_col: str,
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only for rows that are definitely not in the filter."""
    probes = df.withColumns(
        {"word": pmod(fingerprint, word_count), "_pattern": _bit_pattern(fingerprint)}
    )
    return lookup_join(probes, bloom_df, "word").select(
        *df.columns, expr("(bits & _pattern) <=> _pattern").alias(output_col)
    )


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values that account for at least a ``min_support`` fraction of a column's non-null rows.

    The result has ``key_value``, ``row_count`` and ``total_rows``. A frequent-items sketch with
    ``1 / min_support`` counters finds the candidates, and a second scan counts only those. Neither
    pass shuffles the full set of distinct values, regardless of cardinality.
    """
    values = df.select(col(column).alias("key_value")).dropna()
    candidates = values.stat.freqItems(["key_value"], min_support).first()[0]
    counts = values.groupBy(
        when(col("key_value").isin(candidates), col("key_value")).alias("key_value")
    ).agg(count("*").alias("row_count"))
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("row_count")).scalar()
    )
    return counts_with_total.filter(
        col("key_value").isNotNull()
        & (col("row_count") >= min_support * col("total_rows"))
    )


def _bit_pattern(fingerprint: Column) -> Column:
    """Build a 64-bit mask, using consecutive 6-bit slices of a second hash as the bit positions."""
    second_hash = xxhash64(fingerprint)
    mask = lit(0).cast("bigint")
    for slice_index in range(_BITS_PER_RECORD):
        position = shiftright(second_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return mask
