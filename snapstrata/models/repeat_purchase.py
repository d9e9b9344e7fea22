"""Repeat purchase prediction with logistic regression."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    lit,
    when,
)

from snapstrata.models.records import report_quality, save_model
from snapstrata.names import GOLD
from snapstrata.plans.lake import Lake
from snapstrata.retail import ORDER
from snapstrata.session import materialize
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_latest

_FEATURES = {
    "log_orders": "ln(prior_orders)",
    "log_recency": "log1p(recency_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_recent_orders": "ln(recent_orders + 0.05)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log_missed_orders": "log1p(recency_days * prior_orders / (tenure_days - recency_days + 120))",
}
_RECENT_DAYS = 120


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
    months: int = 6,
    training_periods: int = 2,
) -> DataFrame:
    """Predict the probability that each customer with an order before ``cutoff`` reorders within ``months`` of it.

    Training examples are built as of the start of each of the last ``training_periods`` periods, so
    all labels predate the cutoff. This bounds the labelled rows per customer; their features always
    cover all earlier orders. Orders on or after the cutoff are used only for evaluation.
    """
    lake = Lake.open(spark, lake_dir)
    orders = (
        read_latest(spark, data_dir, ORDER)
        .select("customer_key", "order_date")
        .dropna()
    )
    histories = materialize(
        build_customer_histories(orders, cutoff, months, training_periods), "histories"
    )
    model, model_path = save_model(
        lake, "repeat_purchase", _fit(histories.filter("periods_back > 0"))
    )

    scored = model.transform(_with_features(histories.filter("periods_back = 0")))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    scored = scored.select(
        "customer_key", "prior_orders", "recency_days", "ordered_again", probability
    )
    predictions = lake.store(GOLD, "repeat_purchase", scored)
    report_quality(
        lake,
        "repeat_purchase",
        {"area_under_roc": _area_under_roc(predictions)},
        model_path,
    )
    return predictions


def build_customer_histories(
    orders: DataFrame, cutoff: date, months: int, periods: int
) -> DataFrame:
    """Compute each customer's order statistics and label as of the cutoff and the start of each of the prior ``periods``."""
    is_prior_order = col("age") > 0
    return (
        orders.withColumn("periods_back", explode(lit(list(range(periods + 1)))))
        .withColumn("asked_on", add_months(lit(cutoff), -months * col("periods_back")))
        .withColumn(
            "answered_on", add_months(lit(cutoff), months * (1 - col("periods_back")))
        )
        .withColumn("age", datediff("asked_on", "order_date"))
        .groupBy("customer_key", "periods_back")
        .agg(
            count_if(is_prior_order).alias("prior_orders"),
            F.min(when(is_prior_order, col("age"))).alias("recency_days"),
            F.max("age").alias("tenure_days"),
            F.sum(when(is_prior_order, exp(-col("age") / _RECENT_DAYS))).alias(
                "recent_orders"
            ),
            bool_or(~is_prior_order & (col("order_date") < col("answered_on"))).alias(
                "ordered_again"
            ),
        )
        .filter("prior_orders > 0")
        .sortWithinPartitions("periods_back", "customer_key")
    )


def _fit(histories: DataFrame) -> LogisticRegressionModel:
    """Fit the model with one synthetic example per class as a prior, so training succeeds even on empty input."""
    schema = "prior_orders bigint, recency_days int, tenure_days int, recent_orders double, ordered_again boolean"
    synthetic_rows = [
        (1, _RECENT_DAYS, _RECENT_DAYS, math.exp(-1), label) for label in (False, True)
    ]
    prior = literal_rows(histories.sparkSession, synthetic_rows, schema)
    examples = _with_features(histories.select(*prior.columns).union(prior))
    regression = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    return regression.fit(
        examples.selectExpr("features", "double(ordered_again) AS label")
    )


def _with_features(histories: DataFrame) -> DataFrame:
    features = histories.withColumns(
        {name: expr(sql) for name, sql in _FEATURES.items()}
    )
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        features
    )


def _area_under_roc(predictions: DataFrame) -> float | None:
    if predictions.select("ordered_again").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(
        predictions.selectExpr("probability", "double(ordered_again) AS label")
    )
