"""Tests for shuffle behavior across layers, and that shuffle optimizations preserve results."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id, struct

from snapstrata import Entity, EntityFlow, Kind, Lake, YearPartition
from snapstrata.entity import Detect
from snapstrata.errors import CheckFailedError
from snapstrata.names import BRONZE, DEDUP_HASH, GOLD, LANDING, SILVER, STATE_DIGEST
from snapstrata.operators.checks import (
    history_violations,
    build_key_bitmaps,
    count_key_violations,
    find_duplicate_keys,
)
from snapstrata.operators.history import with_validity
from snapstrata.operators.shuffles import shuffle_by_key
from snapstrata.operators.validity import ValidityColumns
from snapstrata.plans.build import build, check_layers
from snapstrata.plans.corrections import withdraw_load
from snapstrata.sources.literal import literal_rows
from tests.support import (
    NO_BROADCAST_CONF,
    day,
    make_delivery,
    final_plan,
    settings,
    values,
)

STOCK = Entity("stock", Kind.FACT, ("id",), {"id": "bigint", "units": "int"})
SALE = Entity(
    "sale",
    Kind.FACT,
    ("id",),
    {"id": "bigint", "sold": "date"},
    partition=YearPartition("year", "sold"),
)
LINE = Entity(
    "line", Kind.FACT, ("id", "line"), {"id": "bigint", "line": "int", "units": "int"}
)
LINE_LOADS = {1: [(1, 0, 5), (1, 1, 5)], 2: [(1, 0, 5), (1, 1, 6)]}
LINES = [(key, line, 5) for key in range(20) for line in range(3)]
LINE_BACKLOG = {
    1: LINES,
    2: [(0, 1, 6), *LINES, (None, 0, 5)],
    3: LINES,
    4: [(0, 2, 7), *LINES],
}
STOCK_LOADS = {1: [(1, 5), (2, 5)], 2: [(2, 6), (3, 6)], 3: [(2, 5), (4, 7)]}


@pytest.fixture
def shuffles_into(spark, monkeypatch):
    """Yield a function that returns the input columns of each shuffle in the last write to a layer."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(
            (
                path,
                spark._jvm.PythonSQLUtils.explainString(
                    writer._df._jdf.queryExecution(), "formatted"
                ),
            )
        )
        original_write(writer, path, **options)

    def get_shuffle_inputs(layer):
        last_plan = [plan for path, plan in plans if f"/{layer}/" in path][-1]
        return re.findall(r"\(\d+\) Exchange\nInput (.*)", last_plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, NO_BROADCAST_CONF):
        yield get_shuffle_inputs


def test_key_bitmaps_pack_adjacent_keys_and_count_violations_exactly(spark):
    assert build_key_bitmaps(spark.range(-3200, 3200), ["id"]).count() == 100
    rng = random.Random(2)
    edge_cases = [None, -(1 << 63), (1 << 63) - 1]
    keys = [
        (rng.choice([*edge_cases * 5, *range(-130, 130)]), rng.choice([None, "a", "b"]))
        for _ in range(600)
    ]
    df = literal_rows(spark, keys, "id bigint, part string")
    key_counts = Counter(key for key in keys if None not in key)
    expected = {
        "not_null": len(keys) - key_counts.total(),
        "unique": sum(count > 1 for count in key_counts.values()),
    }
    assert (
        count_key_violations(df, ["id", "part"])
        == count_key_violations(df, ["part", "id"])
        == expected
    )


def test_gold_write_compacts_files_without_shuffle(spark, lake, shuffles_into):
    flow = EntityFlow(lake, SALE)
    sales = [(key, date(2023 + key % 2, 6, 1)) for key in range(100)]
    flow.silver.right_size = False
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        flow.run(make_delivery(spark, SALE, {1: sales}))
    assert shuffles_into(GOLD) == []
    assert len(flow.read(GOLD).inputFiles()) <= 4 < len(flow.silver.read().inputFiles())
    assert values(flow.read(GOLD), "id", "sold") == sales


def test_key_counting_bounds_partition_size_under_skew(spark, monkeypatch):
    monkeypatch.setattr("snapstrata.operators.shuffles.TASK_ROWS", 20_000)
    skewed_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 ELSE greatest(id, 3) END AS id"
    )
    sizes_df = (
        shuffle_by_key(skewed_df, ["id"], lambda hot_df: hot_df.distinct())
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) <= 20_000
    assert values(find_duplicate_keys(skewed_df, ["id"])) == [(0, 300_000), (3, 2)]


def test_bronze_hashes_are_computed_after_file_sizing_shuffle(
    spark, lake, shuffles_into
):
    flow = EntityFlow(lake, STOCK)
    flow.run(make_delivery(spark, STOCK, STOCK_LOADS), (BRONZE,))
    assert not re.search(f"{DEDUP_HASH}|{STATE_DIGEST}", shuffles_into(BRONZE)[-1])
    assert values(flow.bronze.read()) == values(
        flow.bronze.read().withColumns(flow.bronze.computed)
    )


def test_upsert_shuffles_once_and_writes_evenly_sized_files(
    spark, lake, shuffles_into, monkeypatch
):
    monkeypatch.setattr("snapstrata.sources.keyed_table.FILE_ROWS", 40)
    flow = EntityFlow(lake, STOCK)
    stock = [(key, 5) for key in range(100)]
    flow.run(make_delivery(spark, STOCK, {1: stock}), (BRONZE, SILVER))
    rows_before = values(flow.read(SILVER))
    flow.run(make_delivery(spark, STOCK, {2: [(0, 6)]}), (BRONZE, SILVER))
    assert ["_hash" in columns for columns in shuffles_into(SILVER)] == [False]
    updated_row, *unchanged_rows = values(flow.read(SILVER))
    assert (updated_row[:2], unchanged_rows) == ((0, 6), rows_before[1:])
    assert len(flow.read(SILVER).inputFiles()) == 3


@pytest.mark.parametrize("kind", [Kind.FACT, Kind.MASTER])
def test_merge_does_not_hide_duplicates_of_unrelated_keys(spark, lake, kind):
    flow = EntityFlow(lake, replace(STOCK, kind=kind))
    flow.run(make_delivery(spark, STOCK, {1: [(1, 5)]}), (BRONZE, SILVER))
    flow.silver.append(flow.read(SILVER))
    with pytest.raises(CheckFailedError, match="silver"):
        flow.run(make_delivery(spark, STOCK, {2: [(2, 5)]}), (BRONZE, SILVER))


def test_backlog_change_detection_uses_one_shuffle(spark, lake, shuffles_into):
    flow = EntityFlow(lake, STOCK)
    flow.run(make_delivery(spark, STOCK, STOCK_LOADS), (BRONZE,))
    assert (
        len(shuffles_into(BRONZE)) == 2
    ), "one for the snapshots and one for the new rows"
    assert values(flow.read(BRONZE), "id", "units") == [
        (1, 5),
        (2, 5),
        (2, 6),
        (3, 6),
        (4, 7),
    ]


def test_withdraw_load_does_not_shuffle_row_hashes(spark, lake, shuffles_into):
    flow = EntityFlow(lake, STOCK)
    flow.run(make_delivery(spark, STOCK, STOCK_LOADS))
    withdraw_load(flow, day(2))
    assert {
        "_hash" in columns
        for layer in (BRONZE, SILVER)
        for columns in shuffles_into(layer)
    } == {False}
    assert values(flow.read(GOLD)) == [(1, 5), (2, 5), (4, 7)]


def test_build_does_not_shuffle_hashes_of_year_partitioned_facts(
    spark, lake, shuffles_into
):
    loads = {1: [(1, date(2023, 6, 1)), (2, None)], 2: [(1, date(2024, 6, 1))]}
    build(
        lake, [SALE], lambda entity: make_delivery(spark, entity, loads)
    ).raise_failures()
    assert {"_hash" in columns for columns in shuffles_into(SILVER)} == {False}
    assert values(EntityFlow(lake, SALE).read(GOLD), "id", "year") == [
        (1, 2024),
        (2, None),
    ]


def test_check_layers_counts_each_duplicate_key_within_a_bitmap(spark, lake):
    flow = EntityFlow(lake, STOCK)
    flow.run(make_delivery(spark, STOCK, STOCK_LOADS), (BRONZE, SILVER, GOLD))
    flow.gold.append(flow.read(GOLD).filter("id < 4"))
    assert build_key_bitmaps(flow.read(GOLD), STOCK.key).count() == 1
    assert values(check_layers(lake, [STOCK]).rows.filter("NOT passed")) == [
        ("gold_stock", "unique", 3, False)
    ]


def test_composite_key_is_shuffled_once_between_bronze_and_gold(
    spark, lake, shuffles_into
):
    flow = EntityFlow(lake, LINE)
    flow.catch_up(make_delivery(spark, LINE, LINE_LOADS))
    assert len(shuffles_into(SILVER) + shuffles_into(GOLD)) == 1
    assert values(flow.read(GOLD)) == LINE_LOADS[2]


def test_scd2_merge_shuffles_once_and_keeps_unchanged_lines_current(
    spark, lake, shuffles_into, monkeypatch
):
    monkeypatch.setattr("snapstrata.sources.keyed_table.FILE_ROWS", 1)
    flow = EntityFlow(lake, replace(LINE, kind=Kind.MASTER))
    flow.catch_up(make_delivery(spark, LINE, LINE_LOADS), (BRONZE, SILVER))
    assert ["_hash" in columns for columns in shuffles_into(SILVER)] == [False]
    assert values(flow.read(SILVER), "line", "units", "_is_current") == [
        (0, 5, True),
        (1, 5, False),
        (1, 6, True),
    ]


@pytest.mark.parametrize("own_limit", [None, "0"])
def test_landing_skips_sort_unless_session_disables_concurrent_writers(
    spark, tmp_path, own_limit
):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", own_limit)
    flow = EntityFlow(Lake(session, str(tmp_path / "lake")), STOCK)
    delivery = make_delivery(
        session,
        STOCK,
        {load: [(1, load), (2, load), (None, load)] for load in range(1, 11)},
    )
    flow.run(
        replace(delivery, rows=delivery.rows.coalesce(1).sortWithinPartitions("id")),
        (LANDING,),
    )
    assert values(flow.landing.since([]).rows) == values(delivery.rows)
    assert values(flow.read(LANDING), "id", "units") == [(None, 10), (1, 10), (2, 10)]

    session.sql(
        "CREATE TABLE by_turn (id bigint, turn bigint) USING parquet PARTITIONED BY (turn)"
    )
    (plan,) = session.sql(
        "EXPLAIN INSERT INTO by_turn SELECT id, id % 2 FROM range(4)"
    ).first()
    session.sql("DROP TABLE by_turn")
    assert ("Sort [" in plan) == bool(own_limit)


def test_large_initial_backlog_writes_files_with_disjoint_key_ranges(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("snapstrata.operators.shuffles.TASK_ROWS", 100)
    flow = EntityFlow(lake, LINE)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        flow.run(make_delivery(spark, LINE, LINE_BACKLOG), (BRONZE, SILVER, GOLD))
    key = struct(*LINE.key)
    key_ranges_df = (
        flow.read(BRONZE)
        .groupBy(input_file_name())
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    bounds = [
        bound
        for key_range in values(key_ranges_df, "low", "high")
        for bound in key_range
    ]
    assert len(bounds) == 6 and bounds == sorted(bounds)
    assert values(flow.read(BRONZE), *LINE.columns) == sorted(
        [*LINES, (0, 1, 6), (0, 2, 7)]
    )
    assert check_layers(lake, [LINE]).passed


@pytest.mark.parametrize(
    ("detect", "units"), [(Detect.UNSEEN_STATES, 6), (Detect.CHANGES_AND_DELETES, 5)]
)
def test_large_backlog_is_written_to_bronze_with_one_shuffle(
    spark, lake, shuffles_into, monkeypatch, detect, units
):
    monkeypatch.setattr("snapstrata.operators.shuffles.TASK_ROWS", 100)
    flow = EntityFlow(lake, replace(LINE, detect=detect))
    delivery = make_delivery(spark, LINE, LINE_BACKLOG)
    flow.run(delivery.backlog(), (LANDING, BRONZE, SILVER))
    assert len(shuffles_into(BRONZE)) == 1
    flow.run(delivery.newest())
    assert values(flow.read(GOLD)) == [(0, 0, 5), (0, 1, units), (0, 2, 7), *LINES[3:]]


def test_unchanged_lines_stay_current_when_orders_span_partitions(
    spark, lake, shuffles_into, monkeypatch
):
    monkeypatch.setattr("snapstrata.operators.shuffles.TASK_ROWS", 7)
    flow = EntityFlow(lake, replace(LINE, kind=Kind.MASTER))
    delivery = make_delivery(spark, LINE, LINE_BACKLOG)
    flow.run(delivery.backlog(), (BRONZE, SILVER))
    assert len(shuffles_into(BRONZE) + shuffles_into(SILVER)) == 2
    flow.run(delivery.newest(), (BRONZE, SILVER))
    closed_df, current_df = (
        flow.read(SILVER).filter(condition)
        for condition in ("NOT _is_current", "_is_current")
    )
    assert values(closed_df, *LINE.columns, "_valid_to") == [
        (0, 1, 5, day(2)),
        (0, 2, 5, day(4)),
    ]
    assert values(current_df, *LINE.columns) == [
        (0, 0, 5),
        (0, 1, 6),
        (0, 2, 7),
        *LINES[3:],
    ]


def test_history_validation_uses_one_shuffle_with_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr("snapstrata.operators.shuffles.TASK_ROWS", 10)
    key_columns = list(LINE.key)
    version_starts = [
        (key, line, day(load)) for key, line, _ in LINES for load in (1, 2)
    ]
    valid_df = with_validity(
        literal_rows(spark, version_starts, "id bigint, line int, seen timestamp_ntz"),
        key_columns,
        "seen",
    )
    history_df = spark.createDataFrame(
        valid_df.union(valid_df.filter("id = 7 AND _is_current")).toArrow(),
        valid_df.schema,
    )
    expected = {"unique_current": 3, "has_current": 0, "no_gaps": 0, "no_overlap": 3}
    assert (
        history_violations(history_df, ValidityColumns(key_columns), spread=False)
        == expected
    )

    monkeypatch.setattr("snapstrata.operators.checks._counts", final_plan)
    plan = history_violations(history_df, ValidityColumns(key_columns), spread=False)
    assert re.findall(r"Exchange \w+partitioning\(.*, (\d+)\)", plan) == ["13"]
