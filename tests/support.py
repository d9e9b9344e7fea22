"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from snapstrata import Delivery, Entity
from snapstrata.plans.contracts import landing_contract
from snapstrata.sources.literal import literal_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the output of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, allowing for floating-point error caused by summation order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def day(number: int) -> datetime:
    """Return the load timestamp for the given day of an arbitrary test month."""
    return datetime(2026, 3, number)


def make_delivery(
    spark: SparkSession, entity: Entity, snapshots: Mapping[int, Sequence[tuple]]
) -> Delivery:
    """Build a ``Delivery`` from a mapping of load day to source rows."""
    timestamped_rows = [
        (day(number), *row) for number, rows in snapshots.items() for row in rows
    ]
    df = literal_rows(
        spark,
        [(row_id, *row) for row_id, row in enumerate(timestamped_rows)],
        landing_contract(entity).ddl,
    )
    return Delivery(df, sorted(map(day, snapshots)))


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    names = columns or rows.columns
    return [tuple(row) for row in rows.select(*names).orderBy(*names).collect()]


def final_plan(rows: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
