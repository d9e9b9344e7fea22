"""Test table storage: atomic publishing, schema contracts, schema evolution and locking."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from snapstrata.contract import Contract
from snapstrata.errors import (
    AppendOnlyError,
    ConcurrentRunError,
    ContractError,
    DeclarationError,
)
from snapstrata.session import new_scratch_folder
from snapstrata.sources.files import Folder
from snapstrata.sources.keyed_table import read_matching
from snapstrata.sources.literal import literal_rows
from tests.support import NO_BROADCAST_CONF, final_plan, settings, values

ID_YEAR_CONTRACT = Contract({"id": "bigint", "year": "int"}, required=("id",))


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_rows(spark, rows, ID_YEAR_CONTRACT.ddl)


def test_unwritten_table_reads_as_empty_with_contract_schema(lake):
    table = lake.table("gold", "t", ID_YEAR_CONTRACT)
    assert not table.exists
    assert (table.read().dtypes, table.read().count()) == (
        list(ID_YEAR_CONTRACT.columns.items()),
        0,
    )


def test_draft_is_invisible_to_readers_until_published(lake, pairs):
    writer = lake.table("gold", "t", ID_YEAR_CONTRACT)
    reader = lake.table("gold", "t")
    writer.overwrite(pairs((1, 2024)))
    pre_publish_df = reader.read()
    draft = writer.draft_overwrite(writer.read().selectExpr("id + 1 AS id", "year"))
    assert values(reader.read()) == [(1, 2024)]
    writer.publish(draft, step="done")
    assert (values(reader.read()), reader.current().notes) == (
        [(2, 2024)],
        {"step": "done"},
    )
    assert (
        values(pre_publish_df) == values(reader.read(reader.version(1))) == [(1, 2024)]
    )


def test_publishing_stale_draft_raises_concurrent_run_error(lake, pairs):
    slow_writer = lake.table("gold", "t")
    fast_writer = lake.table("gold", "t")
    draft = slow_writer.draft_overwrite(pairs((1, 1)))
    fast_writer.overwrite(pairs((2, 2)))
    with pytest.raises(ConcurrentRunError):
        slow_writer.publish(draft)
    assert values(slow_writer.read()) == [(2, 2)]


@pytest.mark.parametrize("same_run", [False, True])
def test_at_most_one_concurrent_publish_succeeds(lake, same_run):
    tables = [
        (lake if same_run else replace(lake)).table("gold", "t") for _ in range(2)
    ]
    barrier = threading.Barrier(2)

    def publish(table):
        draft = replace(table.current(), number=table.current().number + 1)
        barrier.wait()
        table.publish(draft)

    success_count = 0
    with ThreadPoolExecutor(2) as pool:
        for _ in range(40):
            errors = [
                future.exception()
                for future in [pool.submit(publish, table) for table in tables]
            ]
            assert {type(error) for error in errors if error} == {ConcurrentRunError}
            success_count += errors.count(None)
    assert tables[0].current().number == success_count


def test_only_lock_holder_can_publish_locked_table(lake, pairs):
    with lake.exclusive("t"):
        lake.table("gold", "t").overwrite(pairs((1, 1)))
        with pytest.raises(ConcurrentRunError):
            replace(lake).table("gold", "t").overwrite(pairs((2, 2)))


def test_publish_fails_after_lease_expires(lake, pairs, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    short_lease_lake = replace(lake, lease=timedelta(seconds=1))
    with short_lease_lake.exclusive("t"):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "touch", raise_storage_error)
            time.sleep(1.5)
        with pytest.raises(ConcurrentRunError, match="lease"):
            short_lease_lake.table("gold", "t").overwrite(pairs((1, 1)))
    assert not lake.table("gold", "t").exists


def test_append_allows_only_additive_schema_evolution(spark, lake, pairs):
    table = lake.table("bronze", "t", append_only=True)
    table.append(pairs((1, 2024)))
    table.append(literal_rows(spark, [("web", 2)], "channel string, id bigint"))
    assert values(table.read()) == [(1, 2024, None), (2, None, "web")]
    with pytest.raises(ContractError, match="id would change type"):
        table.append(literal_rows(spark, [("3",)], "id string"))
    with pytest.raises(AppendOnlyError):
        table.overwrite(pairs())


@pytest.mark.parametrize(
    ("schema", "breach"),
    [
        ("id bigint", "year is missing"),
        ("id int, year int", "id is int, expected bigint"),
        ("id bigint, year int, extra int", "extra is not declared"),
    ],
)
def test_contract_violation_is_rejected_before_write(spark, lake, schema, breach):
    table = lake.table("gold", "t", ID_YEAR_CONTRACT)
    with pytest.raises(ContractError, match=breach):
        table.overwrite(literal_rows(spark, [], schema))
    assert table.unused_folders(keep_versions=1) == []


def test_null_in_required_column_fails_write(lake, pairs):
    table = lake.table("gold", "t", ID_YEAR_CONTRACT)
    table.overwrite(pairs((1, None)))
    with pytest.raises(PySparkException, match="required column id is null"):
        table.overwrite(pairs((2, 2), (None, 3)))
    assert values(table.read()) == [(1, None)]


def test_merge_preserves_unaffected_partitions_and_drops_empty_ones(lake, pairs):
    table = lake.keyed_table("gold", "t", ID_YEAR_CONTRACT, ["id"], partition_by="year")
    before_df = table.read(table.overwrite(pairs((1, 2023), (2, 2024), (3, None))))
    after_df = table.read(table.publish(table.draft_merge(pairs((3, 2024), (4, 2025)))))
    assert values(after_df) == [(1, 2023), (2, 2024), (3, 2024), (4, 2025)]
    assert table.current().partitions().keys() == {2023, 2024, 2025}
    assert [
        path.split("/")[-2]
        for path in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == ["year=2023"]
    with pytest.raises(DeclarationError, match="partitioned by year"):
        lake.table("gold", "t", ID_YEAR_CONTRACT).append(pairs((5, 2025)))


def test_key_ranges_adapt_to_sparse_keys_and_split_on_growth(lake, pairs):
    table = replace(lake, range_rows=100).keyed_table(
        "gold", "t", ID_YEAR_CONTRACT, ["id"]
    )
    initial_rows = {
        key: 0 for key in (-(2**63), *range(0, 10**15, 5 * 10**12), *range(1, 200))
    }
    old_version = table.publish(table.draft_merge(pairs(*initial_rows.items())))
    new_rows = {key: 1 for key in (*range(10**16, 10**16 + 30_000, 100), 2**63 - 1)}
    new_version = table.publish(table.draft_merge(pairs(*new_rows.items())))
    assert (
        len(old_version.paths),
        len(set(old_version.paths) & set(new_version.paths)),
    ) == (4, 3)
    assert all(
        80 <= table.read(new_version.part([path])).count() < 200
        for path in new_version.paths
    )
    assert values(table.read()) == sorted((initial_rows | new_rows).items())


def test_read_matching_broadcasts_small_batch_to_avoid_shuffle(
    spark, lake, pairs, monkeypatch
):
    table = lake.table("gold", "t", ID_YEAR_CONTRACT)
    table.overwrite(pairs((1, 1), (2, 2), (3, 3)))
    with settings(spark, NO_BROADCAST_CONF):
        matched_df = read_matching(table, pairs((2, 0), (9, 0)), ["id"])
        assert "Exchange hashpartitioning" not in final_plan(matched_df)
    assert values(matched_df) == [(2, 2)]
    monkeypatch.setattr("snapstrata.sources.keyed_table.MAX_BROADCAST_ROWS", 1)
    assert "Broadcast" not in final_plan(
        read_matching(table, pairs((2, 0), (9, 0)), ["id"])
    )


def test_unused_folders_lists_expired_versions_and_unpublished_drafts(lake, pairs):
    table = lake.table("gold", "t")
    old_version = table.overwrite(pairs((1, 1)))
    _ = table.overwrite(pairs((2, 2)))
    unpublished_draft = table.draft_overwrite(pairs((3, 3)))
    unused_by_retention = {
        retention: {path.rpartition("/")[2] for path in table.unused_folders(retention)}
        for retention in (1, 2)
    }
    assert unused_by_retention == {
        1: {*old_version.paths, *unpublished_draft.paths},
        2: set(unpublished_draft.paths),
    }


def test_discard_superseded_deletes_only_folders_written_by_current_run(lake, pairs):
    other_run_version = replace(lake).table("gold", "t").overwrite(pairs((1, 1)))
    table = lake.table("gold", "t")
    _ = table.overwrite(pairs((2, 2)))
    current_version = table.overwrite(pairs((3, 3)))
    assert [
        Path(folder).name for folder in table.discard_superseded()
    ] == other_run_version.paths
    assert {folder.name for folder in Path(table.path, "data").iterdir()} == {
        *other_run_version.paths,
        *current_version.paths,
    }


def test_lock_is_exclusive_until_released(lake):
    with lake.exclusive("order"), lake.exclusive("store"):
        with pytest.raises(ConcurrentRunError), lake.exclusive("order"):
            pass
    with lake.exclusive("order"):
        pass


def test_stale_lock_from_killed_run_expires(lake):
    lock_file = Path(lake.path("locks", "order"), f"{time.time() - 1}-killed")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    with lake.exclusive("order"):
        pass
    assert list(lock_file.parent.iterdir()) == [lock_file]


def test_active_run_renews_lock_lease(lake):
    with replace(lake, lease=timedelta(seconds=2)).exclusive("order"):
        time.sleep(3)
        with pytest.raises(ConcurrentRunError), lake.exclusive("order"):
            pass


def test_scratch_folder_requires_shared_storage_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        new_scratch_folder(SimpleNamespace(sparkContext=mock_context, conf={}), "x")


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
