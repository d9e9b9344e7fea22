"""Run entity pipelines concurrently. Entities share no tables, so a failure in one never stops the others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstrata.entity import Entity
from snapstrata.errors import CheckFailedError
from snapstrata.names import AUDIT, BRONZE, GOLD, LAYERS, SILVER
from snapstrata.operators.stacking import union_labelled
from snapstrata.plans import layers
from snapstrata.plans.check_report import CheckReport, CheckGroup, run_checks
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.plans.load_log import LoadLog
from snapstrata.session import run_concurrently
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import Delivery

logger = logging.getLogger(__name__)

Source = Callable[[Entity], Delivery]


@dataclass(frozen=True)
class BuildResult:
    """The changed tables of successful runs and the errors of failed runs, keyed by entity name."""

    changed: dict[str, list[str]]
    failures: dict[str, Exception]

    def raise_failures(self) -> None:
        """Raise an ``ExceptionGroup`` with the errors of all failed entities, if any."""
        if self.failures:
            raise ExceptionGroup(
                f"failed entities: {', '.join(self.failures)}",
                list(self.failures.values()),
            )


def build(
    lake: Lake,
    entities: Sequence[Entity],
    source: Source,
    steps: Sequence[str] = LAYERS,
) -> BuildResult:
    """Process all pending loads through the layers, in one run per entity."""
    return _run_per_entity(
        lake, entities, lambda flow: flow.run(source(flow.entity), steps)
    )


def apply_load(
    lake: Lake,
    entities: Sequence[Entity],
    source: Source,
    load_ts: datetime | None = None,
) -> BuildResult:
    """Apply one load (by default each entity's latest), record its row counts and validate the layers.

    Each entity's report is stored in the audit table ``<entity>_checks``, and a failed check fails the
    entity. Retrying after a failure reruns only the incomplete steps.
    """

    def apply(flow: EntityFlow) -> list[str]:
        delivery = source(flow.entity)
        return _load_and_check(
            flow, delivery.only([load_ts]) if load_ts else delivery.newest()
        )

    return _run_per_entity(lake, entities, apply)


def apply_each_load(
    lake: Lake, entities: Sequence[Entity], source: Source
) -> BuildResult:
    """Apply and validate each load in order, as in ``apply_load``. An entity stops at its first failure."""

    def apply(flow: EntityFlow) -> list[str]:
        changed_layers = (
            layer
            for load in source(flow.entity).each()
            for layer in _load_and_check(flow, load)
        )
        return list(dict.fromkeys(changed_layers))

    return _run_per_entity(lake, entities, apply)


def layer_row_counts(lake: Lake, entities: Sequence[Entity]) -> DataFrame:
    """Return the ``row_count`` per entity and layer, including empty layers."""
    entity_dfs = {}
    for entity in entities:
        flow = EntityFlow(lake, entity)
        entity_dfs[entity.name] = union_labelled(
            "layer", {layer: flow.read(layer).selectExpr("1L") for layer in LAYERS}
        )
    schema = "entity string, layer string, row_count bigint"
    zero_counts_df = literal_rows(
        lake.spark,
        [(name, layer, 0) for name in entity_dfs for layer in LAYERS],
        schema,
    )
    counts_df = zero_counts_df.union(union_labelled("entity", entity_dfs))
    return counts_df.groupBy("entity", "layer").agg(
        F.sum("row_count").alias("row_count")
    )


def check_layers(lake: Lake, entities: Sequence[Entity]) -> CheckReport:
    """Validate the stored layers: bronze is unique by key and load, silver is valid for its kind, gold by key."""
    suite = [
        checks
        for entity in entities
        for checks in _layer_checks(EntityFlow(lake, entity))
    ]
    return run_checks(lake, "layer_checks", suite)


def _layer_checks(flow: EntityFlow) -> list[CheckGroup]:
    return [
        CheckGroup(
            f"{layer}_{flow.entity.name}",
            layers.get_check_names(flow.entity, layer),
            partial(flow.violations, layer),
        )
        for layer in (BRONZE, SILVER, GOLD)
    ]


def _load_and_check(flow: EntityFlow, delivery: Delivery) -> list[str]:
    changed_layers = flow.run(delivery)
    LoadLog(flow).record()
    report_name = f"{flow.entity.name}_checks"
    versions = flow.version_numbers()
    report_table = flow.lake.table(AUDIT, report_name)
    if report_table.note("versions") != versions or not report_table.note("passed"):
        if not run_checks(
            flow.lake, report_name, _layer_checks(flow), versions=versions
        ).passed:
            raise CheckFailedError(
                f"{flow.entity.name} failed checks after its load; see {report_table.path}"
            )
    return changed_layers


def _run_per_entity(
    lake: Lake, entities: Sequence[Entity], task: Callable[[EntityFlow], list[str]]
) -> BuildResult:
    runs = run_concurrently(
        lake.spark,
        {entity.name: partial(task, EntityFlow(lake, entity)) for entity in entities},
    )
    failures = {name: run.exception() for name, run in runs.items() if run.exception()}
    for name, error in failures.items():
        logger.error("%s failed: %s", name, error)
    return BuildResult(
        {name: run.result() for name, run in runs.items() if name not in failures},
        failures,
    )
