"""Predict order delivery times in days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, format_string, sqrt

from snapstrata.models.records import report_quality, save_model
from snapstrata.names import GOLD
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER
from snapstrata.session import materialize
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_latest

# Each store has a baseline delivery time plus an interaction term for each of these features.
# The billing currency is a proxy for the destination.
_CATEGORICAL_FEATURES = {
    "currency": "upper(trim(currency_code))",
    "month": "month(order_date)",
    "weekday": "dayofweek(order_date)",
}
# Regularization strength: an effect observed in this many orders is shrunk by about half.
_PRIOR_ORDERS = 30
_NUM_HASHED_FEATURES = 1 << 16


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict delivery times for orders on or after it.

    Reports the RMSE on delivered test orders alongside a baseline that predicts the training mean.
    """
    lake = Lake.open(spark, lake_dir)
    orders_df = read_latest(spark, data_dir, ORDER).selectExpr(
        "order_key",
        "order_date",
        "store_key",
        *(f"{sql} AS {name}" for name, sql in _CATEGORICAL_FEATURES.items()),
        "IF(delivery_date >= order_date, datediff(delivery_date, order_date), NULL) AS actual_days",
    )
    orders_df = materialize(orders_df, "orders")
    fitted_model, mean_days = fit_delivery_days(
        orders_df.filter(col("order_date") < cutoff).dropna(subset="actual_days")
    )
    model, model_path = save_model(lake, "delivery_days", fitted_model)

    scored_df = model.transform(
        _with_features(orders_df.filter(col("order_date") >= cutoff))
    )
    scored_df = scored_df.selectExpr(
        "order_key", "actual_days", "greatest(prediction, 0D) AS predicted_days"
    )
    predictions_df = lake.store(GOLD, "delivery_days", scored_df)
    metrics_df = predictions_df.agg(
        sqrt(avg((col("actual_days") - col("predicted_days")) ** 2)).alias("rmse"),
        sqrt(avg((col("actual_days") - mean_days) ** 2)).alias("baseline_rmse"),
    )
    report_quality(lake, "delivery_days", metrics_df.first().asDict(), model_path)
    return predictions_df


def fit_delivery_days(delivered_df: DataFrame) -> tuple[LinearRegressionModel, float]:
    """Fit a ridge regression and return it with the mean delivery time. Both predict zero if there are no orders.

    Orders with identical features are aggregated into one weighted row. This gives the same fit and
    keeps the cost of each solver pass from growing with the number of orders.
    """
    training_df = delivered_df.groupBy("store_key", *_CATEGORICAL_FEATURES).agg(
        avg("actual_days").alias("label"), count("*").alias("orders")
    )
    order_count, mean_days = delivered_df.agg(count("*"), avg("actual_days")).first()
    if not order_count:
        placeholder_df = literal_rows(
            delivered_df.sparkSession, [(0.0, 1)], "label double, orders bigint"
        )
        training_df = training_df.unionByName(placeholder_df, allowMissingColumns=True)
        order_count = 1
        mean_days = 0.0
    regression = LinearRegression(
        weightCol="orders",
        regParam=_PRIOR_ORDERS / order_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return (
        regression.fit(
            _with_features(
                training_df.sortWithinPartitions("store_key", *_CATEGORICAL_FEATURES)
            )
        ),
        mean_days,
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add a hashed feature vector. Null and unseen values need no vocabulary: their weight is zero."""
    feature_cols = {
        f"store_{name}": format_string("%s/%s", "store_key", name)
        for name in _CATEGORICAL_FEATURES
    }
    feature_cols["store"] = format_string("%s", "store_key")
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    return hasher.transform(df.withColumns(feature_cols))
