"""Tests that job results are unaffected by lost shuffle output, as happens on executor loss."""

import threading

import pytest

from snapstrata.jobs import sales, sales_sql, upserts, upserts_sql
from snapstrata.streaming import final_tables_sql, views
from tests.support import assert_matches_sql, settings


@pytest.fixture
def losing_executors(spark):
    """Unregister all completed map output up to three times, staying below Spark's stage retry limit."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(3):
            if not stop_event.wait(0.8):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
    stop_event.set()
    fault_injector.join()


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (upserts.scd1_orders_upsert, upserts_sql.UPSERTED_ORDERS),
        (sales.star_schema_facts, sales_sql.SALES_FACTS),
        (views.stream_weekly_orders, final_tables_sql.WEEKLY_ORDERS),
    ],
    ids=["merge", "numbering", "stream"],
)
def test_results_match_reference_sql_after_executor_loss(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)
