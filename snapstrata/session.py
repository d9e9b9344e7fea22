"""Spark session setup, shared scratch space, and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_JOBS = 8
MAX_OPEN_FILES = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` add to or override them."""
    builder = SparkSession.builder.appName("snapstrata").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent file writers for partitioned writes, unless the session already sets a limit.

    By default each task first sorts its rows by partition, which spills for a full input split. The
    setting is never reset, since that would break a write that another thread has planned with it.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, MAX_OPEN_FILES)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapstrata-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Any]]
) -> dict[str, Future]:
    """Run the tasks concurrently, wait for all of them, and return the completed futures by name."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }


def run_all(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run the tasks concurrently and return their results; raise the first failure once all have finished."""
    futures = run_concurrently(
        spark, {str(index): task for index, task in enumerate(tasks)}
    )
    return [future.result() for future in futures.values()]
