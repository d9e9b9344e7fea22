"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    datediff,
    least,
    lit,
    log1p,
    stddev_pop,
)

from snapstrata.jobs.sales import order_sales
from snapstrata.names import GOLD
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER, ORDERROW
from snapstrata.session import materialize
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_latest

FEATURES = ("recency_days", "order_count", "spend")
_SEED = 7


def customer_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardized features.

    Segments are numbered by ascending spend. The gold table ``segment_centres`` stores each centroid with
    the per-feature mean and standard deviation, which is enough to assign a new customer to a segment.
    """
    buyers = read_buyers(spark, data_dir)
    log_features = [log1p(least(name, lit(sys.float_info.max))) for name in FEATURES]
    stats = buyers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    )
    count, means, stddevs = stats.first()
    if not count:
        return buyers.withColumn("segment", lit(0))
    scaled = [
        (log_feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for log_feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    buyer_features = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=_SEED, maxIter=60, tol=0.01).fit(buyer_features)

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][FEATURES.index("spend")],
    )
    rows = [
        (segment, name, float(centroids[cluster][i]), means[i], stddevs[i])
        for segment, cluster in enumerate(clusters_by_spend)
        for i, name in enumerate(FEATURES)
    ]
    schema = "segment int, feature string, centre double, log_mean double, log_deviation double"
    Lake.open(spark, lake_dir).table(GOLD, "segment_centres").overwrite(
        literal_rows(spark, rows, schema)
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(buyer_features).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )


def read_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM features from order lines with a positive quantity and price."""
    orders = read_latest(spark, data_dir, ORDER).dropna(subset="customer_key")
    order_lines = read_latest(spark, data_dir, ORDERROW).filter(
        "quantity > 0 AND net_price > 0"
    )
    buyers = (
        order_sales(orders, order_lines)
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("spend"),
        )
    )
    buyers = materialize(buyers, "buyers")
    max_order_date = lit(buyers.agg(F.max("last_order")).first()[0])
    return buyers.withColumn(
        "recency_days", datediff(max_order_date, "last_order")
    ).select("customer_key", *FEATURES)
