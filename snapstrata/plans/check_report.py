"""Run data quality checks and store their results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapstrata.names import AUDIT
from snapstrata.plans.lake import Lake
from snapstrata.session import run_concurrently
from snapstrata.sources.literal import literal_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckGroup:
    """Checks on one table that share a query; ``count`` returns violation counts keyed by check name."""

    table: str
    names: Sequence[str]
    count: Callable[[], Mapping[str, int]]

    @classmethod
    def single(
        cls, table: str, name: str, count_violations: Callable[[], int]
    ) -> CheckGroup:
        """Create a group containing a single check."""
        return cls(table, (name,), lambda: {name: count_violations()})


@dataclass(frozen=True)
class CheckReport:
    """Check results, with one row per table and check, and an overall pass/fail flag."""

    rows: DataFrame
    passed: bool


def run_checks(
    lake: Lake, name: str, suite: Sequence[CheckGroup], **metadata: object
) -> CheckReport:
    """Run all checks concurrently and write the report to the audit table ``name``, along with ``metadata``.

    A check that raises does not stop the others. It is reported as failed with a null violation count.
    """
    futures = run_concurrently(
        lake.spark, {str(index): group.count for index, group in enumerate(suite)}
    )
    results = []
    for group, future in zip(suite, futures.values(), strict=True):
        if future.exception():
            logger.error("could not check %s: %s", group.table, future.exception())
        counts = {} if future.exception() else future.result()
        results += [
            (group.table, check, counts.get(check), counts.get(check) == 0)
            for check in group.names
        ]
    failed = [f"{table}.{check}" for table, check, _, passed in results if not passed]
    if failed:
        logger.warning(
            "%d of %d checks failed: %s", len(failed), len(results), ", ".join(failed)
        )
    df = literal_rows(
        lake.spark,
        results,
        "table_name string, check_name string, violations bigint, passed boolean",
    )
    return CheckReport(
        lake.store(AUDIT, name, df, passed=not failed, **metadata), passed=not failed
    )
