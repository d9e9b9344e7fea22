"""Jobs for customer identity resolution and purchase behavior analysis."""

from __future__ import annotations

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    datediff,
    expr,
    first,
    lit,
    months_between,
    nullif,
    translate,
    trim,
    trunc,
    zeroifnull,
)

from snapstrata.jobs.sales import read_sales
from snapstrata.operators.graph import connected_components, link_to_min_node
from snapstrata.operators.itemsets import frequent_itemsets
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.stacking import union_all
from snapstrata.retail import CUSTOMER, ORDER, ORDERROW
from snapstrata.session import materialize
from snapstrata.sources.snapshots import read_latest

# Sentinel value that the source uses for a missing birthday.
UNKNOWN_BIRTHDAY = date(1900, 1, 1)
# Two accounts are linked if they match on all columns of either rule.
IDENTITY_RULES = (
    ("given_name", "surname", "birthday"),
    ("surname", "street_address", "zip_code"),
)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer, including customers with no purchases."""
    sales = read_sales(spark, data_dir)
    customer_metrics = sales.groupBy("customer_key").agg(
        count_distinct("order_key").alias("order_count"),
        count_distinct("product_key").alias("product_count"),
        F.sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customer_metrics = materialize(customer_metrics, "buyers")
    last_sale_date = customer_metrics.agg(F.max("last_order_date")).scalar()
    customers = read_latest(spark, data_dir, CUSTOMER).join(
        customer_metrics, "customer_key", "left"
    )
    return customers.select(
        "customer_key",
        "country",
        *(
            zeroifnull(name).alias(name)
            for name in ("order_count", "product_count", "revenue")
        ),
        "first_order_date",
        "last_order_date",
        datediff(last_sale_date, "last_order_date").alias("days_since_last"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month."""
    orders = read_latest(spark, data_dir, ORDER).select(
        "customer_key", trunc("order_date", "month").alias("month")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        orders.dropna()
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", expr("active_customers / cohort_size"))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked transitively by ``IDENTITY_RULES``, using the lowest customer key as the cluster key."""
    accounts = read_latest(spark, data_dir, CUSTOMER).select(
        "customer_key",
        nullif("birthday", lit(UNKNOWN_BIRTHDAY)).alias("birthday"),
        *(
            _normalize_text(name).alias(name)
            for name in ("given_name", "surname", "street_address", "zip_code")
        ),
    )
    accounts = materialize(accounts, "accounts")
    edges = [
        link_to_min_node(accounts.dropna(subset=rule), rule, "customer_key")
        for rule in IDENTITY_RULES
    ]
    components = connected_components(union_all(edges)).toDF(
        "customer_key", "cluster_key"
    )
    cluster_sizes = components.groupBy("cluster_key").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clustered_accounts = accounts.join(components, "customer_key", "left").select(
        "customer_key", coalesce("cluster_key", "customer_key").alias("cluster_key")
    )
    return lookup_join(clustered_accounts, cluster_sizes, "cluster_key").fillna(
        1, "cluster_size"
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products that appear in at least ``min_orders`` orders."""
    lines = read_latest(spark, data_dir, ORDERROW).filter(
        "quantity > 0 AND product_key IS NOT NULL"
    )
    itemsets = frequent_itemsets(
        lines.selectExpr("order_key AS basket", "product_key AS item"),
        min_orders,
        max_size,
    )
    return itemsets.selectExpr(
        "items AS product_keys",
        "size(items) AS set_size",
        "basket_count AS order_count",
        "support",
    )


def _normalize_text(column: str) -> Column:
    """Trim spaces, lowercase ASCII letters and convert empty strings to null."""
    return nullif(translate(trim(column), ascii_uppercase, ascii_lowercase), lit(""))
