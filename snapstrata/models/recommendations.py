"""Popularity-based recommendations of products that a customer has not bought yet.

Products are ranked by buyer count within their own category and within a general category of all
products. Each category is weighted by the customer's past purchases in it, and the general category
has a fixed weight. A product's score is the weighted sum of its share of purchases in both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from snapstrata.models.records import report_quality
from snapstrata.names import GOLD
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.ordered import explode_range, number_rows
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER, ORDERROW, PRODUCT
from snapstrata.session import materialize, run_all
from snapstrata.sources.snapshots import read_latest

_CUSTOMER_PRODUCT_KEY = ["customer_key", "product_key"]
_GENERAL_CATEGORY = "general"
# Smoothing weight of the general category, equivalent to this many products bought in a category.
_GENERAL_WEIGHT = 4.0


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
    top: int = 10,
) -> DataFrame:
    """Write the ``top`` new products for each customer, based on purchases before ``cutoff``.

    Also records the number of hits among later purchases, for both the model and a best-seller baseline.
    """
    lake = Lake.open(spark, lake_dir)
    purchases = materialize(read_purchases(spark, data_dir, cutoff), "purchases")
    train = purchases.filter("bought_before")
    holdout = purchases.filter("bought_after")
    candidates = materialize(score_candidates(train, top), "candidates")
    recommendations = lake.store(
        GOLD, "product_recommendations", _select_top_n(candidates, "score", top)
    )
    best_sellers = _select_top_n(candidates, "buyers", top)
    hits = run_all(
        spark,
        *(
            pairs.join(holdout, _CUSTOMER_PRODUCT_KEY, "left_semi").count
            for pairs in (recommendations, best_sellers)
        ),
    )
    report_quality(
        lake,
        "product_recommendations",
        dict(zip(("hits", "baseline_hits"), hits, strict=True)),
    )
    return recommendations


def read_purchases(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Return one row per customer and purchased product, with its category and before/after-cutoff flags."""
    order_lines = read_latest(spark, data_dir, ORDERROW).filter(
        "quantity > 0 AND product_key IS NOT NULL"
    )
    orders = read_latest(spark, data_dir, ORDER).dropna(
        subset=["customer_key", "order_date"]
    )
    purchases = (
        lookup_join(order_lines, orders, "order_key", "inner")
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            (F.min("order_date") < cutoff).alias("bought_before"),
            (F.max("order_date") >= cutoff).alias("bought_after"),
        )
    )
    return lookup_join(
        purchases,
        read_latest(spark, data_dir, PRODUCT).select("product_key", "category_key"),
        "product_key",
    )


def score_candidates(purchases: DataFrame, top: int) -> DataFrame:
    """Compute ``score`` and ``buyers`` for every product that could be among a customer's ``top`` recommendations.

    If a customer has bought n products in a category, their best new ones rank within its first n + top.
    Limiting candidates to that range gives the same ranking as scoring every product for every customer.
    """
    categories = array_compact(
        array(lit(_GENERAL_CATEGORY), col("category_key").cast("string"))
    )
    category_purchases = purchases.select(
        *_CUSTOMER_PRODUCT_KEY, explode(categories).alias("shelf")
    )
    products = category_purchases.groupBy("shelf", "product_key").agg(
        count("*").alias("buyers")
    )
    ranked_products = number_rows(
        products.withColumn("rarity", -col("buyers")),
        ["shelf", "rarity", "product_key"],
        "slot",
    )
    category_stats = ranked_products.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("sold"),
    )

    purchase_counts = category_purchases.groupBy("customer_key", "shelf").agg(
        count("*").alias("owned")
    )
    max_rank = least("last_slot", expr("first_slot + owned - 1") + top)
    candidates = explode_range(
        lookup_join(purchase_counts, category_stats, "shelf", "inner"),
        col("first_slot"),
        max_rank,
        "slot",
    ).select(
        "customer_key",
        "slot",
        when(col("shelf") != _GENERAL_CATEGORY, expr("owned / sold")).alias("weight"),
    )
    general_weight = (
        _GENERAL_WEIGHT / purchases.agg(greatest(count("*"), lit(1))).scalar()
    )
    return (
        lookup_join(
            candidates,
            ranked_products.select("slot", "product_key", "buyers"),
            "slot",
            "inner",
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.max("buyers").alias("buyers"),
            zeroifnull(F.max("weight")).alias("category_weight"),
        )
        .join(purchases, _CUSTOMER_PRODUCT_KEY, "left_anti")
        .select(
            *_CUSTOMER_PRODUCT_KEY,
            "buyers",
            (col("buyers") * (col("category_weight") + general_weight)).alias("score"),
        )
    )


def _select_top_n(candidates: DataFrame, order_by: str, top: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("customer_key").orderBy(desc(order_by), "product_key")
    )
    return candidates.select(
        "customer_key", rank.alias("rank_no"), "product_key"
    ).filter(col("rank_no") <= top)
