"""Tests for withdrawing (rolling back) loads and erasing personal data. All personal data here is synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapstrata import Detect, Entity, EntityFlow, Kind
from snapstrata.errors import DeclarationError, LakeError
from snapstrata.names import BRONZE, LANDING, SERVING, SILVER
from snapstrata.plans.corrections import erase_personal_data, withdraw_load
from tests.support import day, make_delivery, values

PERSON = Entity(
    "person",
    Kind.MASTER,
    ("id",),
    {"id": "bigint", "name": "string", "tier": "int"},
    personal=("name",),
)


@pytest.mark.parametrize("kind", Kind)
def test_withdraw_load_matches_rebuild_without_that_load(spark, lake, kind):
    entity = replace(PERSON, kind=kind)
    snapshots = {
        1: [(1, "a", 0), (2, "a", 0), (3, "a", 0)],
        2: [(1, "wrong", 0), (2, "b", 0), (8, "ghost", 0), (9, "new", 0)],
        3: [(1, "a", 0), (2, "b", 0), (3, "c", 0), (9, "new", 0)],
    }
    flow = EntityFlow(lake, entity)
    delivery = make_delivery(spark, entity, snapshots)
    flow.run(delivery)
    bronze_before = set(values(flow.read(BRONZE)))
    withdraw_load(flow, day(2))

    reference_flow = EntityFlow(lake, entity.variant("sound"))
    reference_flow.run(delivery.without([day(2)]), (BRONZE, SILVER))
    assert values(flow.read(SILVER)) == values(reference_flow.read(SILVER))
    assert values(spark.table("serving.person")) == snapshots[3]
    assert bronze_before < set(values(flow.read(BRONZE)))

    versions = flow.version_numbers()
    withdraw_load(flow, day(2))
    flow.run(delivery)
    assert flow.version_numbers() == versions


def test_latest_lookup_load_can_be_withdrawn(spark, lake):
    flow = EntityFlow(lake, replace(PERSON, kind=Kind.LOOKUP))
    flow.run(make_delivery(spark, PERSON, {1: [(1, "a", 0)], 2: [(1, "wrong", 0)]}))
    withdraw_load(flow, day(2))
    assert values(flow.read(SERVING)) == [(1, "a", 0)]


def test_rejects_invalid_withdrawal_and_erasure_requests(spark, lake):
    with pytest.raises(LakeError, match="not applied"):
        withdraw_load(EntityFlow(lake, PERSON), day(1))
    with pytest.raises(DeclarationError, match="logs changes"):
        withdraw_load(EntityFlow(lake, replace(PERSON, detect=Detect.CHANGES)), day(1))
    with pytest.raises(DeclarationError, match="cannot be null"):
        erase_personal_data(
            EntityFlow(lake, replace(PERSON, required=("name",))), spark.range(1)
        )


def test_erased_values_and_hashes_are_purged_and_not_restored_by_later_loads(
    spark, lake
):
    flow = EntityFlow(lake, PERSON)
    flow.run_each(
        make_delivery(
            spark,
            PERSON,
            {1: [(0, "Secret A", 1), (5, "Kept", 1)], 2: [(0, "Secret B", 1)]},
        )
    )
    hashes = [
        value for (value,) in values(flow.read(BRONZE).filter("id = 0"), "_dedup_hash")
    ]
    assert erase_personal_data(flow, spark.range(1)) == []
    assert values(flow.read(LANDING), "id", "name") == [(0, None)]

    versions = flow.version_numbers()
    erase_personal_data(flow, spark.range(1))
    assert flow.version_numbers() == versions

    flow.run(
        make_delivery(spark, PERSON, {3: [(0, "Secret C", 1)], 4: [(0, "Secret C", 2)]})
    )
    history = values(flow.read(SILVER), "id", "_valid_from", "name", "tier")
    assert history == [
        (0, day(1), None, 1),
        (0, day(2), None, 1),
        (0, day(4), None, 2),
        (5, day(1), "Kept", 1),
    ]
    file_contents = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in Path(lake.root).rglob("*.parquet")
        ]
    )
    assert "Kept" in file_contents and not any(
        erased_value in file_contents for erased_value in ("Secret", *hashes)
    )
