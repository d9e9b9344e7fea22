"""Jobs that compute approximate results from sketches to avoid expensive shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from snapstrata.entity import Entity
from snapstrata.functions.columns import any_null, is_finite
from snapstrata.functions.hashing import fingerprint
from snapstrata.names import AUDIT, GOLD, ROW_ID
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.sketches import (
    build_bloom_filter,
    bloom_word_count,
    heavy_hitters,
    probe_bloom_filter,
)
from snapstrata.operators.stacking import union_labelled
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER, ORDERROW, PRODUCT
from snapstrata.session import run_all
from snapstrata.sources.snapshots import read_delivery, read_latest, read_snapshots

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate each store's distinct customers by month, by year and overall.

    One HyperLogLog sketch is stored per store and month. Longer periods merge those sketches
    without rescanning the orders.
    """
    orders = read_latest(spark, data_dir, ORDER).dropna(
        subset=["customer_key", "order_date"]
    )
    monthly_sketches = orders.groupBy(
        "store_key", trunc("order_date", "month").alias("order_month")
    ).agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customer_key", _HLL_REGISTER_BITS).alias("customers"),
    )
    stored_sketches = Lake.open(spark, lake_dir).store(
        GOLD, "monthly_customer_sketches", monthly_sketches
    )
    periods = array(
        date_format("order_month", "yyyy-MM"),
        date_format("order_month", "yyyy"),
        lit("all"),
    )
    return (
        stored_sketches.withColumn("period", explode(periods))
        .groupBy("store_key", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate net price percentiles per product category. Unknown categories are grouped under null."""
    lines = read_latest(spark, data_dir, ORDERROW).filter(is_finite("net_price"))
    quantiles = percentile_approx(
        "net_price", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        lookup_join(lines, read_latest(spark, data_dir, PRODUCT), "product_key")
        .groupBy("category_key")
        .agg(
            count("*").alias("line_count"),
            quantiles.alias("approx_price"),
            lit(list(percents)).alias("percent"),
        )
        .select(
            "category_key", "line_count", inline(arrays_zip("percent", "approx_price"))
        )
        .select("category_key", "percent", "line_count", "approx_price")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.015
) -> DataFrame:
    """Estimate which customer, store and product keys account for at least ``share`` of the source fact rows."""
    key_columns = [
        (ORDER, "customer_key"),
        (ORDER, "store_key"),
        (ORDERROW, "product_key"),
    ]

    def find_hot_keys(entity: Entity, column: str) -> DataFrame:
        return heavy_hitters(read_snapshots(spark, data_dir, entity), column, share)

    hot_key_dfs = run_all(
        spark,
        *(partial(find_hot_keys, entity, column) for entity, column in key_columns),
    )
    qualified_names = [f"{entity.name}.{column}" for entity, column in key_columns]
    report = union_labelled(
        "column_name", dict(zip(qualified_names, hot_key_dfs, strict=True))
    )
    return report.withColumnRenamed("row_count", "approx_rows")


def approx_new_row_filter(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check the latest order line load against a stored Bloom filter of all earlier loads.

    Rows where ``maybe_seen`` is false are definitely new and need no comparison with the bronze log.
    """
    delivery = read_delivery(spark, data_dir, ORDERROW)
    backlog, latest = (
        batch.rows.filter(~any_null(ORDERROW.key))
        for batch in (delivery.backlog(), delivery.newest())
    )
    row_hash = fingerprint(ORDERROW.columns)
    word_count = bloom_word_count(backlog, row_hash)
    bloom_table = Lake.open(spark, lake_dir).table(AUDIT, "orderrow_bloom_filter")
    bloom_table.overwrite(
        build_bloom_filter(backlog, row_hash, word_count), word_count=word_count
    )
    flagged_lines = probe_bloom_filter(
        latest, bloom_table.read(), row_hash, word_count, "maybe_seen"
    )
    return flagged_lines.select(ROW_ID, *ORDERROW.key, "maybe_seen")
