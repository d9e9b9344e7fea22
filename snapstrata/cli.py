"""Command-line interface for scheduled and manual runs. Exits with status 1 if an entity or a check fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from inspect import signature
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from snapstrata.declarations import parse_declarations
from snapstrata.entity import Entity
from snapstrata.errors import DeclarationError, LakeError
from snapstrata.names import BRONZE, GOLD, SILVER
from snapstrata.plans.build import BuildResult, apply_load, build, check_layers
from snapstrata.plans.csv_landing import CsvLanding
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.plans.load_log import LoadLog
from snapstrata.retail import ENTITIES
from snapstrata.session import build_session
from snapstrata.sources.csv_lines import read_csv_files
from snapstrata.sources.snapshots import normalize_load_time, read_delivery

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snapstrata").setLevel(logging.INFO)
    try:
        return 0 if options.command(build_session(), options) else 1
    except LakeError as error:
        logger.error("%s", error)
        return 1


def _run_build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Process all pending loads through every layer."""
    read_source = partial(read_delivery, spark, options.data)
    return _report_result(
        build(Lake(spark, options.lake), _select_entities(options), read_source)
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Apply one load to the stored layers, record its row counts and run the data quality checks."""
    read_source = partial(read_delivery, spark, options.data)
    return _report_result(
        apply_load(
            Lake(spark, options.lake),
            _select_entities(options),
            read_source,
            options.at,
        )
    )


def _run_load_csv(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest one snapshot from CSV files and process it through every layer."""
    lake, (entity,) = Lake(spark, options.lake), _select_entities(options)
    flow = EntityFlow(lake, entity)
    if options.at not in flow.landing.loads:
        CsvLanding(lake, entity, keep_new_columns=True).land(
            read_csv_files(spark, options.files, options.at)
        )
    changed_tables = flow.run()
    LoadLog(flow).record()
    return _report_result(BuildResult({entity.name: changed_tables}, {}))


def _run_check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run all data quality checks on the stored layers."""
    report = check_layers(Lake(spark, options.lake), _select_entities(options))
    for check in report.rows.collect():
        print(
            f"{check.table_name} {check.check_name}: {'passed' if check.passed else f'FAILED ({check.violations})'}"
        )
    return report.passed


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a full refresh of a layer and all downstream layers."""
    for entity in _select_entities(options):
        EntityFlow(Lake(spark, options.lake), entity).full_refresh(options.layer)
    return True


def _run_job(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a built-in job and show its result or write it to a new directory."""
    job = resolve_name(f"snapstrata.{options.name}")
    accepts_lake_dir = "lake_dir" in signature(job).parameters
    result = (
        job(spark, options.data, lake_dir=options.lake)
        if accepts_lake_dir
        else job(spark, options.data)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return True


def _select_entities(options: argparse.Namespace) -> list[Entity]:
    entities = (
        parse_declarations(options.declarations.read_text("utf-8"))
        if options.declarations
        else ENTITIES
    )
    by_name = {entity.name: entity for entity in entities}
    if unknown := [name for name in options.entities if name not in by_name]:
        raise DeclarationError(
            f"no entity {', '.join(unknown)}; there are {', '.join(by_name)}"
        )
    return [by_name[name] for name in options.entities or by_name]


def _report_result(result: BuildResult) -> bool:
    for name, tables in result.changed.items():
        print(f"{name}: {'wrote ' + ', '.join(tables) if tables else 'up to date'}")
    for name, error in result.failures.items():
        print(f"{name}: FAILED, {error}")
    return not result.failures


def _parse_timestamp(text: str) -> datetime:
    return normalize_load_time(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    lake_args, entity_args, data_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_args.add_argument(
        "--lake", required=True, help="root folder of the stored layers"
    )
    lake_args.add_argument(
        "--declarations",
        type=Path,
        help="TOML file of entities (default: the retail entities)",
    )
    entity_args.add_argument(
        "entities", nargs="*", help="names of the entities (default: all)"
    )
    data_args.add_argument(
        "--data",
        required=True,
        help="folder with an <entity>_snapshots.parquet per entity",
    )

    add_command("build", _run_build, lake_args, data_args, entity_args)
    load_parser = add_command("load", _run_load, lake_args, data_args, entity_args)
    load_parser.add_argument(
        "--at", type=_parse_timestamp, help="load time (default: the newest)"
    )
    load_csv_parser = add_command("load-csv", _run_load_csv, lake_args)
    load_csv_parser.add_argument("entities", nargs=1, metavar="entity")
    load_csv_parser.add_argument("files", help="file, folder or glob")
    load_csv_parser.add_argument(
        "--at", type=_parse_timestamp, required=True, help="load time of the snapshot"
    )
    add_command("check", _run_check, lake_args, entity_args)
    add_command("refresh", _run_refresh, lake_args, entity_args).add_argument(
        "--layer", choices=(BRONZE, SILVER, GOLD), default=SILVER
    )
    job_parser = add_command("job", _run_job, data_args)
    job_parser.add_argument("name", help="such as jobs.sales.sales_flat")
    job_parser.add_argument("--lake", help="where a job that stores tables keeps them")
    job_parser.add_argument("--output", help="new folder for the result as Parquet")
    return parser
