"""Tests for running entities through the persisted layers: results, reruns, restarts and failures."""

import math
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from snapstrata import Delivery, Detect, Entity, EntityFlow, Kind, YearPartition
from snapstrata.errors import (
    AppendOnlyError,
    CheckFailedError,
    ConcurrentRunError,
    ContractError,
    LateLoadError,
)
from snapstrata.names import (
    BRONZE,
    GOLD,
    LANDING,
    OPEN_END,
    QUARANTINE,
    SERVING,
    SILVER,
)
from snapstrata.plans import layers
from snapstrata.plans.build import apply_load, build, check_layers
from snapstrata.plans.drills import simulate_reruns
from snapstrata.plans.late_history import LateArrivalHistory
from snapstrata.plans.load_log import LoadLog
from snapstrata.retail import ORDER, ORDERROW
from snapstrata.sources.snapshots import read_delivery
from snapstrata.sources.table import Table
from tests.support import (
    NO_BROADCAST_CONF,
    day,
    make_delivery,
    final_plan,
    settings,
    values,
)

ITEM = Entity("item", Kind.MASTER, ("id",), {"id": "bigint", "color": "string"})
SALE = Entity(
    "sale",
    Kind.FACT,
    ("id",),
    {"id": "bigint", "sold": "date"},
    partition=YearPartition("year", "sold"),
)
IN_2023, IN_2024, IN_2025 = (date(year, 6, 1) for year in (2023, 2024, 2025))
VALIDITY_COLUMNS = ("_valid_from", "_valid_to")


def generate_snapshots(seed, columns=1):
    rng = random.Random(seed)
    return {
        load_day: [
            (rng.choice([None, *range(25)]), *rng.choices([None, "a", "b"], k=columns))
            for _ in range(40)
        ]
        for load_day in range(1, 7)
    }


def reference_change_log(snapshots, detect):
    """Return the expected (load timestamp, state) changes per key. A state of None marks a delete."""
    change_log = {}
    for load_day, rows in snapshots.items():
        state_by_key = {row[0]: row[1:] for row in reversed(rows) if row[0] is not None}
        for key in {
            *state_by_key,
            *(change_log if detect is Detect.CHANGES_AND_DELETES else ()),
        }:
            logged_states = [state for _, state in change_log.setdefault(key, [])]
            if state_by_key.get(key) not in (
                logged_states if detect is Detect.UNSEEN_STATES else logged_states[-1:]
            ):
                change_log[key].append((day(load_day), state_by_key.get(key)))
    return change_log


def reference_versions(change_log):
    return sorted(
        (key, valid_from, valid_to, *state)
        for key, changes in change_log.items()
        for (valid_from, state), (valid_to, _) in zip(
            changes, [*changes[1:], (OPEN_END, None)], strict=True
        )
        if state
    )


@pytest.mark.parametrize("detect", Detect)
@pytest.mark.parametrize("kind", Kind)
def test_layers_match_reference_implementation(spark, lake, kind, detect):
    snapshots = generate_snapshots(seed=3)
    flow = EntityFlow(lake, replace(ITEM, kind=kind, detect=detect))
    delivery = make_delivery(spark, ITEM, snapshots)
    flow.run(delivery.only([day(1), day(2)]), (BRONZE, SILVER))
    flow.run(delivery.only([day(3)]), (BRONZE,))
    flow.run(delivery, (BRONZE, SILVER, GOLD))

    change_log = reference_change_log(snapshots, detect)
    active_key_changes = {
        key: changes for key, changes in sorted(change_log.items()) if changes[-1][1]
    }
    assert flow.read(BRONZE).count() == sum(map(len, change_log.values()))
    assert values(flow.read(SERVING)) == [
        (key, *changes[-1][1]) for key, changes in active_key_changes.items()
    ]
    if kind is Kind.MASTER:
        assert values(
            flow.read(SILVER), "id", *VALIDITY_COLUMNS, "color"
        ) == reference_versions(change_log)
    if kind is Kind.FACT:
        expected = []
        for key, changes in active_key_changes.items():
            last_insert_index = max(
                (index + 1 for index, (_, state) in enumerate(changes) if not state),
                default=0,
            )
            expected.append(
                (
                    key,
                    changes[last_insert_index][0],
                    changes[-1][0],
                    len(changes) - last_insert_index - 1,
                )
            )
        assert (
            values(
                flow.read(SILVER), "id", "_loaded_at", "_updated_at", "_change_count"
            )
            == expected
        )
    if kind is not Kind.LOOKUP:
        replayed_df = layers.silver_rows(
            flow.entity, flow.read(SILVER), flow.read(BRONZE)
        )
        assert values(replayed_df, *flow.read(SILVER).columns) == values(
            flow.read(SILVER)
        )


@pytest.mark.parametrize("detect", Detect)
def test_scd1_column_changes_do_not_create_versions(spark, lake, detect):
    columns = {**ITEM.columns, "note": "string"}
    entity = replace(
        ITEM,
        columns=columns,
        versioned=("color",),
        overwritten=("note",),
        detect=detect,
    )
    snapshots = generate_snapshots(seed=4, columns=2)
    flow = EntityFlow(lake, entity)
    delivery = make_delivery(spark, entity, snapshots)
    flow.run(delivery.only(delivery.loads[:3]), (BRONZE, SILVER))
    flow.run(delivery, (BRONZE, SILVER))

    versions_by_key = {}
    for key, changes in reference_change_log(snapshots, detect).items():
        versions = versions_by_key[key] = []
        for valid_from, state in changes:
            is_same_version = (
                versions
                and state
                and versions[-1][1]
                and versions[-1][1][0] == state[0]
            )
            versions.append(
                (versions.pop()[0] if is_same_version else valid_from, state)
            )
    assert values(
        flow.read(SILVER), "id", *VALIDITY_COLUMNS, "color", "note"
    ) == reference_versions(versions_by_key)


def test_late_arrival_history_is_independent_of_arrival_order(spark, lake):
    snapshots = generate_snapshots(seed=5)
    history = LateArrivalHistory(lake, ITEM, make_delivery(spark, ITEM, snapshots))
    for load_days in ([2, 5], [6], [4], [1, 3], [4]):
        history.apply([day(load_day) for load_day in load_days])
    expected = reference_versions(reference_change_log(snapshots, Detect.CHANGES))
    assert values(history.table.read(), "id", *VALIDITY_COLUMNS, "color") == expected


def test_rerun_after_update_is_noop_and_redelivery_does_not_rewrite_silver(spark, lake):
    flow = EntityFlow(lake, SALE)
    delivery = make_delivery(
        spark,
        SALE,
        {1: [(1, IN_2023), (None, IN_2023)], 2: [(1, IN_2024), (1, IN_2025)]},
    )
    flow.catch_up(delivery)
    assert values(flow.read(LANDING), "id", "sold") == [(1, IN_2024), (1, IN_2025)]
    assert EntityFlow(lake, SALE).run(delivery) == []
    assert flow.run(Delivery.at(delivery.newest().rows, day(3))) == [
        LANDING,
        QUARANTINE,
        BRONZE,
    ]
    assert values(flow.read(SILVER), "sold", "_loaded_at", "_updated_at") == [
        (IN_2024, day(1), day(2))
    ]
    assert values(flow.read(QUARANTINE), "load_ts", "reason") == [(day(1), "null_key")]
    assert values(spark.table("serving.sale")) == [(1, IN_2024, 2024)]


def test_lookup_redelivery_does_not_rewrite_gold(spark, lake):
    flow = EntityFlow(lake, replace(ITEM, kind=Kind.LOOKUP))
    run_results = [
        flow.run(make_delivery(spark, ITEM, {load_day: [(1, color)]}))
        for load_day, color in enumerate("aab", 1)
    ]
    assert [GOLD in changed_layers for changed_layers in run_results] == [
        True,
        False,
        True,
    ]
    assert values(flow.read(SERVING)) == [(1, "b")]


def test_empty_snapshot_deletes_all_keys_when_delete_detection_is_enabled(spark, lake):
    flow = EntityFlow(lake, replace(SALE, detect=Detect.CHANGES_AND_DELETES))
    for load_day, rows in enumerate([[(1, IN_2023), (2, None)], [], [(2, IN_2024)]], 1):
        flow.run(make_delivery(spark, SALE, {load_day: rows}))
        assert values(flow.read(SERVING), "id", "sold") == rows


def test_rewrites_only_affected_partitions_and_drops_empty_ones(spark, lake):
    flow = EntityFlow(lake, SALE)
    flow.run(make_delivery(spark, SALE, {1: [(1, IN_2023), (2, IN_2024), (3, None)]}))
    unaffected_files = {
        path for path in flow.read(SILVER).inputFiles() if "year=2024" not in path
    }
    flow.run(make_delivery(spark, SALE, {2: [(1, IN_2023), (2, IN_2025), (3, None)]}))
    assert flow.silver.current().partitions().keys() == {2023, 2025, None}
    assert {
        path for path in flow.read(SILVER).inputFiles() if "year=2025" not in path
    } == unaffected_files
    sales_2025_df = flow.read(SERVING).filter("year = 2025")
    assert values(sales_2025_df) == [(2, IN_2025, 2025)]
    assert (
        "= 2025)]"
        in final_plan(sales_2025_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )


@pytest.mark.parametrize(
    ("stopped", "redone"),
    [(BRONZE, [BRONZE, SILVER, GOLD]), (SILVER, [SILVER, GOLD]), (GOLD, [GOLD])],
)
def test_entity_failure_is_isolated_and_retry_resumes_from_failed_layer(
    spark, lake, monkeypatch, stopped, redone
):
    deliveries = {
        "item": make_delivery(spark, ITEM, {1: [(1, "a")]}),
        "sale": make_delivery(spark, SALE, {1: [(1, IN_2023)]}),
    }
    original_publish = Table.publish

    def failing_publish(table, draft, **metadata):
        if table.path == lake.path(stopped, "item"):
            raise OSError("storage is down")
        return original_publish(table, draft, **metadata)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "publish", failing_publish)
        result = apply_load(lake, [ITEM, SALE], lambda entity: deliveries[entity.name])
    assert (list(result.failures), list(result.changed)) == (["item"], ["sale"])
    assert EntityFlow(lake, ITEM).read(GOLD).isEmpty()
    with pytest.raises(ExceptionGroup, match="item"):
        result.raise_failures()

    assert apply_load(
        lake, [ITEM, SALE], lambda entity: deliveries[entity.name]
    ).changed == {
        "item": redone,
        "sale": [],
    }
    assert values(EntityFlow(lake, ITEM).read(SERVING)) == [(1, "a")]
    assert values(
        LoadLog(EntityFlow(lake, ITEM)).read(), "landed_rows", "new_rows", "gold_rows"
    ) == [(1, 1, 1)]


def test_load_log_counts_deletes(spark, lake):
    flow = EntityFlow(lake, replace(ITEM, detect=Detect.CHANGES_AND_DELETES))
    flow.run(
        make_delivery(
            spark, ITEM, {1: [(1, "a"), (2, "a")], 2: [(1, "b"), (1, "c"), (None, "d")]}
        ),
        (LANDING, BRONZE),
    )
    LoadLog(flow).record()
    assert values(LoadLog(flow).read()) == [
        ("item", day(1), 2, 0, 0, 2, 0, 0, 0, 2),
        ("item", day(2), 3, 1, 1, 0, 1, 0, 1, 1),
    ]


def test_corrupted_history_fails_checks_until_rebuilt_from_bronze(spark, lake):
    flow = EntityFlow(lake, ITEM)
    flow.run(make_delivery(spark, ITEM, {1: [(1, "a")]}))
    flow.silver.append(flow.read(SILVER))
    report = check_layers(lake, [ITEM])
    assert not report.passed
    assert values(report.rows.filter("NOT passed"), "check_name") == [
        ("no_overlap",),
        ("unique_current",),
    ]

    result = build(
        lake,
        [ITEM],
        lambda entity: make_delivery(spark, entity, {2: [(1, "a"), (2, "b")]}),
    )
    assert isinstance(result.failures["item"], CheckFailedError)
    assert values(flow.read(GOLD)) == [(1, "a")]

    bronze_version = flow.bronze.current()
    with pytest.raises(AppendOnlyError):
        flow.full_refresh(BRONZE)
    flow.full_refresh(SILVER)
    assert flow.bronze.current() == bronze_version
    assert values(flow.read(GOLD)) == [(1, "a"), (2, "b")]
    assert check_layers(lake, [ITEM]).passed


def test_rejects_late_loads_unknown_steps_null_timestamps_and_concurrent_runs(
    spark, lake
):
    flow = EntityFlow(lake, ITEM)
    flow.run(make_delivery(spark, ITEM, {2: [(1, "a")]}), (BRONZE,))
    with pytest.raises(LateLoadError):
        flow.run(make_delivery(spark, ITEM, {1: [(1, "b")]}), (BRONZE,))
    with pytest.raises(ValueError, match="platinum"):
        flow.run(steps=["platinum"])
    with pytest.raises(ContractError):
        Delivery.of(spark.sql("SELECT CAST(NULL AS timestamp_ntz) AS load_ts"))
    with lake.exclusive("item"), pytest.raises(ConcurrentRunError):
        flow.run(make_delivery(spark, ITEM, {3: [(1, "b")]}))


@pytest.mark.parametrize("kind", Kind)
def test_schema_evolves_automatically_in_bronze_and_silver_but_serving_requires_declaration(
    spark, lake, kind
):
    flow = EntityFlow(lake, replace(ITEM, kind=kind))
    evolved_entity = flow.entity.with_untracked("size", "int")
    flow.run(make_delivery(spark, ITEM, {1: [(1, "a")]}))
    flow.run(make_delivery(spark, evolved_entity, {2: [(1, "a", 5), (2, "b", 6)]}))
    assert (
        values(flow.read(BRONZE), "id", "size")
        == values(flow.read(SILVER), "id", "size")
        == [(1, None), (2, 6)]
    )
    assert values(flow.read(SERVING)) == [(1, "a"), (2, "b")]
    EntityFlow(lake, evolved_entity).run()
    assert values(spark.table("serving.item")) == [(1, "a", None), (2, "b", 6)]


@pytest.mark.parametrize("kind", [Kind.MASTER, Kind.FACT])
def test_key_only_entity_supports_reserved_names_and_mixed_types(spark, lake, kind):
    columns = {"from": "decimal(5,2)", "order": "boolean", "current_date": "date"}
    flow = EntityFlow(lake, Entity("link", kind, tuple(columns), columns))
    first_row = (Decimal("1.50"), False, IN_2023)
    second_row = (Decimal("1.50"), True, IN_2024)
    flow.catch_up(
        make_delivery(spark, flow.entity, {1: [first_row], 2: [first_row, second_row]})
    )
    assert values(flow.read(SERVING)) == [first_row, second_row]


def test_rows_without_a_required_value_are_quarantined(spark, lake):
    flow = EntityFlow(lake, replace(ITEM, required=("color",)))
    flow.run(
        make_delivery(spark, ITEM, {1: [(1, None), (1, "a"), (None, None)]}), (BRONZE,)
    )
    assert values(flow.read(BRONZE), "id", "color") == [(1, "a")]
    assert values(flow.read(QUARANTINE), "id", "reason") == [
        (None, "null_key"),
        (1, "null_value"),
    ]


def test_repartition_bronze_writes_one_file_per_year_and_silver_resumes(spark, lake):
    unpartitioned_flow = EntityFlow(lake, replace(SALE, partition=None))
    for load_day in (1, 2, 3):
        unpartitioned_flow.run(
            make_delivery(
                spark, SALE, {load_day: [(load_day, IN_2023), (-load_day, IN_2024)]}
            ),
            (BRONZE,),
        )
    unpartitioned_flow.run(steps=(SILVER,))
    flow = EntityFlow(lake, SALE)
    flow.repartition_bronze()
    assert len(flow.read(BRONZE).inputFiles()) == 2
    flow.run(make_delivery(spark, SALE, {4: [(1, IN_2025)]}), (BRONZE, SILVER))
    assert flow.bronze.current().partitions().keys() == {2023, 2024, 2025}
    assert values(flow.read(SILVER).groupBy("year").count()) == [
        (2023, 2),
        (2024, 3),
        (2025, 1),
    ]


def test_single_load_into_bronze_is_shuffled_once(spark, lake):
    flow = EntityFlow(lake, ITEM)
    flow.run(make_delivery(spark, ITEM, {1: [(1, "a")]}), (BRONZE,))
    with settings(spark, NO_BROADCAST_CONF):
        plan = final_plan(
            layers.build_bronze_rows(
                ITEM,
                make_delivery(spark, ITEM, {2: [(1, "b"), (2, "c")]}),
                flow.valid_log(),
            )
        )
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for the snapshot and one for the log"
    assert "ReadSchema: struct<id:bigint,_state_digest:binary>" in plan


def test_state_digests_match_value_equality_across_declaration_changes(spark, lake):
    entity = Entity(
        "item",
        Kind.FACT,
        ("id",),
        {"id": "int", "a": "string", "b": "string", "x": "double"},
    )
    first_snapshot = [
        (1, "p||q", "r", 1.0),
        (2, None, "", 1.0),
        (3, "", "", math.nan),
        (4, "", "", 0.0),
        (5, "", "", None),
    ]
    second_snapshot = [
        (1, "p", "q||r", 1.0),
        (2, "␀", "", 1.0),
        (3, "", "", -math.nan),
        (4, "", "", -0.0),
        (5, "", "", 0.0),
    ]
    EntityFlow(lake, entity).run_each(
        make_delivery(spark, entity, {1: first_snapshot, 2: second_snapshot}), (BRONZE,)
    )
    redeclared_flow = EntityFlow(lake, replace(entity, untracked=("b",)))
    redeclared_flow.run_each(
        make_delivery(spark, entity, {3: second_snapshot, 4: first_snapshot}), (BRONZE,)
    )
    changes_df = redeclared_flow.read(BRONZE).filter("day(_ingested_at) > 1")
    assert values(changes_df, "id", "_ingested_at") == [
        (key, day(2)) for key in (1, 2, 5)
    ]


def test_updating_adjacent_order_lines_rewrites_only_their_partition(spark, lake):
    flow = EntityFlow(replace(lake, range_rows=500), ORDERROW)
    lines = [
        (order, line, 7, 1, 2.0, 2.0, 1.0) for order in range(1000) for line in range(3)
    ]
    updated_lines = [
        (*line[:3], 9, *line[4:]) if 400 <= line[0] < 410 else line for line in lines
    ]
    flow.run(make_delivery(spark, ORDERROW, {1: lines}))
    files_before = {
        layer: set(flow.read(layer).inputFiles()) for layer in (SILVER, GOLD)
    }
    flow.run(make_delivery(spark, ORDERROW, {2: updated_lines}))
    for layer, files in files_before.items():
        assert (len(files), len(files.intersection(flow.read(layer).inputFiles()))) == (
            6,
            5,
        )
    assert values(flow.read(SERVING)) == updated_lines


def test_serving_view_exposes_new_loads_and_derived_rows_to_other_sessions(spark, lake):
    flow = EntityFlow(lake, replace(ITEM, kind=Kind.LOOKUP))
    reader_session = spark.newSession()
    flow.run(make_delivery(spark, ITEM, {1: [(1, "a")]}))
    assert values(reader_session.table("serving.item")) == [(1, "a")]
    flow.add_derived(spark.range(1, 4).selectExpr("id", "'guessed' AS color"))
    flow.gold.draft_rebuild(flow.read(GOLD).limit(0), flow.read(GOLD))
    assert values(reader_session.table("serving.item")) == [
        (1, "a"),
        (2, "guessed"),
        (3, "guessed"),
    ]
    flow.run(make_delivery(spark, ITEM, {2: [(1, "b"), (2, "c")]}))
    assert values(reader_session.sql("SELECT * FROM serving.item")) == [
        (1, "b"),
        (2, "c"),
        (3, "guessed"),
    ]


def test_corrupted_silver_is_not_published_to_gold(spark, lake):
    flow = EntityFlow(lake, SALE)
    flow.run(make_delivery(spark, SALE, {1: [(1, IN_2023)]}))
    flow.silver.append(flow.read(SILVER))
    with pytest.raises(CheckFailedError, match="gold"):
        flow.run()
    assert flow.read(GOLD).count() == 1


def test_simulate_reruns_counts_changed_rows_per_run(spark, lake):
    entity = Entity("stock", Kind.FACT, ("id",), {"id": "bigint", "units": "int"})
    delivery = make_delivery(
        spark, entity, {1: [(1, 5), (2, 5)], 2: [(1, 5), (2, 7)], 3: [(1, 5), (2, 7)]}
    )
    metrics_df = simulate_reruns(EntityFlow(lake, entity), delivery.each(), "units")
    assert values(metrics_df) == [
        (0, 2, 2, 10, day(1), 2),
        (1, 3, 2, 12, day(2), 1),
        (2, 3, 2, 12, day(2), 0),
    ]


def test_reading_single_load_uses_parquet_predicate_pushdown(spark, sample_dir):
    latest_delivery = read_delivery(spark, sample_dir, ORDER).newest()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "GreaterThanOrEqual(row_id"
            in final_plan(latest_delivery.rows).partition("PushedFilters")[2]
        )
