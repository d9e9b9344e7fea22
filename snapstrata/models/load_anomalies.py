"""Detect anomalous loads by comparing each entity's load metrics with their historical baselines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    percentile,
    sqrt,
    struct,
    timestamp_diff,
    try_divide,
    when,
)

from snapstrata.entity import Entity
from snapstrata.functions.columns import quoted
from snapstrata.functions.hashing import fingerprint
from snapstrata.names import AUDIT, CHANGE_TYPE, DELETE, INSERT, LOAD_TS, ROW_ID, UPDATE
from snapstrata.operators.changes import build_change_feed
from snapstrata.operators.dedup import deduplicate_snapshots
from snapstrata.operators.stacking import union_all
from snapstrata.plans.build import Source
from snapstrata.plans.lake import Lake
from snapstrata.retail import CALENDAR, ENTITIES, FX, STORE
from snapstrata.session import materialize, run_all
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import Delivery, read_delivery, read_table

logger = logging.getLogger(__name__)

METRIC_SCHEMA = "entity string, load_ts timestamp_ntz, is_redelivery boolean, metric string, value double, noise double"
STALENESS = "hours_since_change"
# Minimum number of earlier loads required before a load is scored.
_MIN_HISTORY = 2
# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_TO_STDDEV = 1.4826
# Lower bound on a metric's spread as a fraction of its median, however stable the metric has been.
_MIN_RELATIVE_SPREAD = 0.1
_CHANGE_TYPES = (INSERT, UPDATE, DELETE)
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def load_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
    threshold: float = 4.0,
) -> DataFrame:
    """Store each load's metrics with their expected values, flagging anomalies with ``is_alert``."""
    source = partial(read_delivery, spark, data_dir)
    return _store_alerts(
        Lake.open(spark, lake_dir), "load_anomalies", entities, source, threshold
    )


def six_hourly_load_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Run the ``load_anomaly_alerts`` checks on the feed that delivers every entity four times a day."""
    source = partial(read_six_hourly_delivery, spark, data_dir)
    return _store_alerts(
        Lake.open(spark, lake_dir),
        "six_hourly_load_anomalies",
        ENTITIES,
        source,
        threshold,
    )


def read_six_hourly_delivery(
    spark: SparkSession, data_dir: str, entity: Entity
) -> Delivery:
    """Read an entity's loads from the six-hourly feed, where the small lookup entities share one table."""
    if entity in (STORE, CALENDAR, FX):
        df = read_table(spark, data_dir, "lookup_loads").filter(
            col("entity") == entity.name
        )
    else:
        df = read_table(spark, data_dir, f"{entity.name}_loads")
    return Delivery.of(df.select(ROW_ID, LOAD_TS, *entity.columns))


def compute_load_metrics(entity: Entity, delivery: Delivery) -> DataFrame:
    """Compute volume, duplicate, change rate, staleness and column metrics per load, each with its sampling ``noise``.

    A load with no changes and the same row count as the previous load is flagged ``is_redelivery``.
    """
    if not delivery.loads:
        return literal_rows(delivery.rows.sparkSession, [], METRIC_SCHEMA)
    profiles_df = delivery.rows.groupBy(LOAD_TS).agg(
        count("*").alias("rows"), _column_metrics(entity).alias("shapes")
    )
    key_counts_df = delivery.rows.groupBy(LOAD_TS).agg(
        count_distinct(struct(*entity.key)).alias("keys")
    )
    loads_df = (
        profiles_df.join(key_counts_df, LOAD_TS)
        .join(_change_counts(entity, delivery), LOAD_TS, "left")
        .fillna(0)
    )

    window = Window.partitionBy("entity").orderBy(LOAD_TS)
    changed_at = when(expr("inserts + updates + deletes > 0"), col(LOAD_TS))
    first_change = F.min(changed_at).over(window)
    last_change = F.max(changed_at).over(window)
    timeline_df = loads_df.withColumn("entity", lit(entity.name)).withColumns(
        {
            "previous_rows": lag("rows").over(window),
            "is_redelivery": changed_at.isNull()
            & lag("rows").over(window).eqNullSafe(col("rows")),
            "idle_hours": _hours_between(last_change, col(LOAD_TS)),
            "usual_hours": try_divide(
                _hours_between(first_change, last_change),
                count(changed_at).over(window) - 1,
            ),
        }
    )
    metric_exprs = [
        _metric_struct_sql(
            "volume_growth", "ln(rows / previous_rows)", "1 / sqrt(previous_rows)"
        ),
        _metric_struct_sql(
            "duplicate_share", "1 - keys / rows", "sqrt(rows - keys + 1) / rows"
        ),
        _metric_struct_sql(
            STALENESS, "IF(usual_hours > 0, idle_hours, 0)", "usual_hours / 2"
        ),
    ]
    for change_type in _CHANGE_TYPES:
        metric_exprs.append(
            _metric_struct_sql(
                f"{change_type}_rate",
                f"{change_type}s / previous_rows",
                f"sqrt({change_type}s + 1) / previous_rows",
            )
        )
    metrics_sql = f"inline(concat(shapes, array({', '.join(metric_exprs)})))"
    return timeline_df.selectExpr(
        "entity", LOAD_TS, "is_redelivery", metrics_sql
    ).dropna(subset="value")


def score_metrics(metrics_df: DataFrame, threshold: float) -> DataFrame:
    """Score each value against the metric's weighted median over earlier loads, where the n-th load has weight n.

    The ``score`` is a robust z-score, so one bad load does not shift the baseline. It is damped
    while the history is short, and null when there are too few earlier loads.
    Redeliveries are scored but excluded from the baseline, and can only trigger staleness alerts.
    """
    window = Window.partitionBy("entity", "metric").orderBy(LOAD_TS)
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    in_baseline = ~col("is_redelivery")

    def weighted_median(value: Column) -> Column:
        return percentile(when(in_baseline, value), 0.5, col("history") + 1).over(
            history_window
        )

    residual = col("value") - col("median")
    robust_stddev = _MAD_TO_STDDEV * weighted_median(F.abs(residual))
    spread = greatest(
        robust_stddev,
        _MIN_RELATIVE_SPREAD * F.abs("median"),
        "noise",
        weighted_median(col("noise")),
        lit(1e-9),
    )
    has_min_history = col("history") >= _MIN_HISTORY
    can_alert = in_baseline | (col("metric") == STALENESS)
    return (
        metrics_df.withColumn("history", count_if(in_baseline).over(history_window))
        .withColumn("median", weighted_median(col("value")))
        .withColumn("expected", when(has_min_history, col("median")))
        .withColumn(
            "score",
            when(has_min_history, residual / (spread * sqrt(1 + 4 / col("history")))),
        )
        .withColumn(
            "is_alert", can_alert & coalesce(F.abs("score") >= threshold, lit(False))
        )
        .drop("history", "median", "noise")
    )


def _store_alerts(
    lake: Lake,
    table_name: str,
    entities: Sequence[Entity],
    source: Source,
    threshold: float,
) -> DataFrame:
    def materialize_metrics(entity: Entity) -> DataFrame:
        return materialize(compute_load_metrics(entity, source(entity)), "load-metrics")

    metrics_df = union_all(
        run_all(
            lake.spark, *(partial(materialize_metrics, entity) for entity in entities)
        )
    )
    scored_df = lake.store(AUDIT, table_name, score_metrics(metrics_df, threshold))
    if alert_count := scored_df.filter("is_alert").count():
        logger.warning(
            "%d unusual load metrics are listed in %s",
            alert_count,
            lake.path(AUDIT, table_name),
        )
    return scored_df


def _change_counts(entity: Entity, delivery: Delivery) -> DataFrame:
    """Count ``inserts``, ``updates`` and ``deletes`` for each load with changes. Only fingerprints are shuffled."""
    fingerprints_df = delivery.rows.select(
        ROW_ID, LOAD_TS, *entity.key, fingerprint(entity.state).alias("_state")
    )
    states_df = deduplicate_snapshots(fingerprints_df, entity.key)
    changes_df = build_change_feed(
        states_df,
        states_df.filter("false"),
        entity.key,
        ["_state"],
        delivery.loads,
        deletes=True,
    )
    return changes_df.groupBy(LOAD_TS).agg(
        *(
            count_if(col(CHANGE_TYPE) == change_type).alias(f"{change_type}s")
            for change_type in _CHANGE_TYPES
        )
    )


def _column_metrics(entity: Entity) -> Column:
    """Build aggregates for each column's null rate, plus typical string lengths and non-key numeric values."""
    metrics = []
    for name, data_type in entity.columns.items():
        column = quoted(name)
        null_count = f"(count(*) - count({column}))"
        metrics.append(
            _metric_struct_sql(
                f"null_share:{name}",
                f"{null_count} / count(*)",
                f"sqrt({null_count} + 1) / count(*)",
            )
        )
        if data_type == "string":
            metrics.append(
                _log_scale_mean_sql(f"typical_length:{name}", f"length({column})")
            )
        elif data_type in _NUMERIC_TYPES and not name.endswith("_key"):
            is_finite = f"abs(double({column})) < double('Infinity')"
            metrics.append(
                _log_scale_mean_sql(
                    f"typical_value:{name}", f"IF({is_finite}, {column}, NULL)"
                )
            )
    return expr(f"array({', '.join(metrics)})")


def _log_scale_mean_sql(name: str, value: str) -> str:
    """Build SQL for a mean on the asinh scale, which is robust to outliers but sensitive to a change of unit."""
    mean = f"avg(asinh({value}))"
    return _metric_struct_sql(
        name, f"sinh({mean})", f"cosh({mean}) / sqrt(count({value}) + 1)"
    )


def _metric_struct_sql(name: str, value: str, noise: str) -> str:
    return f"named_struct('metric', '{name}', 'value', double({value}), 'noise', double({noise}))"


def _hours_between(start: Column, end: Column) -> Column:
    return timestamp_diff("SECOND", start, end) / 3600
