"""Simulations that verify idempotency and failure recovery on real data. Run them on a dedicated lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from snapstrata.errors import CheckFailedError
from snapstrata.names import BRONZE, SILVER, UPDATED_AT
from snapstrata.operators.changes import drop_known_states
from snapstrata.operators.stacking import union_all
from snapstrata.plans.flow import EntityFlow
from snapstrata.sources.snapshots import Delivery


def simulate_reruns(
    flow: EntityFlow, deliveries: Sequence[Delivery], measure_column: str
) -> DataFrame:
    """Apply each delivery to a fact entity in a separate run, and report table metrics after each run.

    Returns one row per ``run_no`` with the row counts, the sum of ``measure_column``, the last update
    time and ``changed_rows``: the number of silver rows that are new or changed since the previous run.
    """
    run_metrics = []
    for run_no, delivery in enumerate(deliveries):
        before_df = flow.read(SILVER)
        flow.run(delivery, (BRONZE, SILVER))
        after_df = flow.read(SILVER)
        totals_df = after_df.agg(
            count("*").alias("silver_rows"),
            zeroifnull(F.sum(measure_column)).alias(f"total_{measure_column}"),
            F.max(UPDATED_AT).alias("last_updated_at"),
        )
        run_metrics.append(
            totals_df.select(
                lit(run_no).alias("run_no"),
                flow.read(BRONZE).agg(count("*")).scalar().alias("bronze_rows"),
                "*",
                drop_known_states(after_df, before_df, after_df.columns)
                .agg(count("*"))
                .scalar()
                .alias("changed_rows"),
            )
        )
    return union_all(run_metrics)


def simulate_restarts(flow: EntityFlow, delivery: Delivery) -> None:
    """Apply a delivery to bronze and silver with two simulated interruptions.

    The first run stops after appending to bronze. The second writes the new silver files and stops
    before publishing them. The third must ignore those files and rewrite only silver.
    """
    flow.run(delivery, (BRONZE,))
    published_version = flow.silver.current()
    changed_layers = flow.run(delivery, (BRONZE,))
    flow.draft_silver()
    if flow.silver.current() != published_version:
        raise CheckFailedError(f"readers of {flow.silver.path} saw a stopped write")
    changed_layers += flow.run(delivery, (BRONZE, SILVER))
    if unexpected_layers := set(changed_layers) - {SILVER}:
        raise CheckFailedError(
            f"a restart wrote finished layers again: {sorted(unexpected_layers)}"
        )
