"""End-to-end CLI tests, from entity declarations and CSV input to validated layers."""

from datetime import datetime

import pytest

from snapstrata.cli import main
from snapstrata.plans.progress import applied_loads
from tests.support import values

DECLARATION = """
[depot]
kind = "master"
key = ["depot_id"]
columns = { depot_id = "int", city = "string" }
"""

pytestmark = pytest.mark.usefixtures("spark")


def test_load_csv_check_and_refresh_declared_entity(lake, tmp_path, capsys):
    (tmp_path / "entities.toml").write_text(DECLARATION)
    common_args = [
        "--lake",
        lake.root,
        "--declarations",
        str(tmp_path / "entities.toml"),
    ]
    assert main(["check", *common_args]) == 1
    for load_date, text in (
        ("2026-03-01", "DepotId,City\n1,Oslo\nx,y\n"),
        ("2026-03-02", "City,DepotId\nBergen,1\n"),
    ):
        (tmp_path / f"{load_date}.csv").write_text(text)
        assert (
            main(
                [
                    "load-csv",
                    "depot",
                    str(tmp_path / f"{load_date}.csv"),
                    "--at",
                    load_date,
                    *common_args,
                ]
            )
            == 0
        )
    assert values(lake.table("silver", "depot").read(), "city", "_is_current") == [
        ("Bergen", True),
        ("Oslo", False),
    ]
    assert main(["check", *common_args]) == 0
    assert "silver_depot no_gaps: passed" in capsys.readouterr().out
    assert [
        main(["refresh", "--layer", layer, *common_args])
        for layer in ("bronze", "gold")
    ] == [1, 0]
    assert main(["check", "harbour", *common_args]) == 1


def test_build_is_idempotent_and_limited_to_selected_entities(
    sample_dir, lake, tmp_path, capsys
):
    common_args = ["--lake", lake.root, "--data", sample_dir]
    assert main(["load", "store", "--at", "2024-01-02T07:00+01:00", *common_args]) == 0
    assert applied_loads(lake.table("bronze", "store")) == [datetime(2024, 1, 2, 6)]
    assert [main(["build", "store", *common_args]) for _ in range(2)] == [0, 0]
    assert capsys.readouterr().out.splitlines()[-1] == "store: up to date"
    assert not lake.table("bronze", "customer").exists
    assert main(["build", "store", "--lake", lake.root, "--data", str(tmp_path)]) == 1


def test_job_command_writes_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "job",
                "jobs.quality.dq_unique_current",
                "--data",
                sample_dir,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert "current_rows" in spark.read.parquet(output).columns
