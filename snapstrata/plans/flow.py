"""Process the snapshots of one entity through the lake's layers."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapstrata.entity import Entity, Kind
from snapstrata.errors import AppendOnlyError, CheckFailedError, DeclarationError
from snapstrata.functions.columns import instant, typed_select_list
from snapstrata.names import (
    BRONZE,
    GOLD,
    INGESTED_AT,
    LANDING,
    LAYERS,
    QUARANTINE,
    SERVING,
    SILVER,
    STATE_DIGEST,
)
from snapstrata.operators.checks import count_copy_violations, require_no_violations
from snapstrata.operators.cleanse import cleanse
from snapstrata.operators.shuffles import range_count
from snapstrata.plans import layers
from snapstrata.plans.contracts import bronze_contract, gold_contract, silver_contract
from snapstrata.plans.erased_keys import ErasedKeys
from snapstrata.plans.lake import Lake
from snapstrata.plans.landing import Landing
from snapstrata.plans.progress import (
    applied_loads,
    build_loads_note,
    completed_loads,
    withdrawn_loads,
)
from snapstrata.plans.quarantine import Quarantine
from snapstrata.session import run_all
from snapstrata.sources.snapshots import Delivery
from snapstrata.sources.table import Table, Version

logger = logging.getLogger(__name__)

# Only about one load's worth of each key range is written to bronze, so more loads than this produce small files.
MAX_LOADS_PER_RANGE = 10


class EntityFlow:
    """An incremental pipeline that maintains the tables of one entity in a lake.

    Each table is published with metadata recording the input it has processed. A run only handles
    the remaining input, so reruns are idempotent and an interrupted run resumes from the first
    incomplete layer. The resulting tables are the same regardless of how loads are batched
    into runs.
    """

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.lake = lake
        self.entity = entity
        name = entity.name
        partition_by = entity.partition_column
        self.erased = ErasedKeys(lake, entity)
        self.landing = Landing(lake, entity)
        self.quarantine = Quarantine(lake, entity)
        bronze_hashes = layers.bronze_hashes(entity)
        silver_hashes = layers.silver_hashes(entity)
        self.bronze = lake.table(
            BRONZE,
            name,
            bronze_contract(entity),
            partition_by=partition_by,
            append_only=True,
            computed=bronze_hashes,
        )
        self.silver = lake.keyed_table(
            SILVER,
            name,
            silver_contract(entity),
            entity.key,
            partition_by,
            computed=silver_hashes,
        )
        self.derived = lake.table(
            SILVER, f"{name}_derived", gold_contract(entity), append_only=True
        )
        self.gold = lake.keyed_table(
            GOLD, name, gold_contract(entity), entity.key, partition_by
        )

    def run(
        self, delivery: Delivery | None = None, steps: Collection[str] = LAYERS
    ) -> list[str]:
        """Apply a delivery, complete any work pending from earlier runs, and return the layers that changed.

        ``steps`` selects the layers to process. If landing is omitted, bronze reads the delivery
        directly, which avoids a copy when the source is already a typed table.
        """
        if unknown_steps := set(steps).difference(LAYERS):
            raise ValueError(
                f"{sorted(unknown_steps)} are not among the layers {LAYERS}"
            )
        with self.lake.exclusive(self.entity.name):
            previous_versions = self.version_numbers()
            if delivery:
                delivery = replace(
                    delivery,
                    rows=self.erased.blank(cleanse(delivery.rows, self.entity)),
                )
            if LANDING in steps and delivery:
                self.landing.land(delivery)
            if BRONZE in steps:
                source = None if LANDING in steps else delivery
                run_all(
                    self.lake.spark,
                    partial(self._reject, source),
                    partial(self._log, source),
                )
            if SILVER in steps:
                self._refine()
            if GOLD in steps:
                self._rebuild_gold()
            if SERVING in steps:
                self._publish_views()
            return [
                layer
                for layer, version in self.version_numbers().items()
                if version != previous_versions[layer]
            ]

    def run_each(self, delivery: Delivery, steps: Collection[str] = LAYERS) -> None:
        """Apply each load of a delivery in a separate run."""
        for load in delivery.each():
            self.run(load, steps)

    def catch_up(self, delivery: Delivery, steps: Collection[str] = LAYERS) -> None:
        """Apply any number of loads in two runs: backfill the older loads in one pass, then apply the latest.

        This keeps a failure in the latest snapshot from blocking the backfill. Gold is only built once.
        """
        self.run(
            delivery.backlog(), [step for step in steps if step not in (GOLD, SERVING)]
        )
        self.run(delivery.newest(), steps)

    def read(self, layer: str) -> DataFrame:
        """Read a layer. Views are registered first, in case they are missing from the catalog."""
        if layer == SERVING:
            self._publish_views()
            return self.lake.spark.table(
                self.lake.catalog_name(SERVING, self.entity.name)
            )
        if layer == SILVER and self.entity.kind is Kind.LOOKUP:
            return self.lake.session_view(
                SILVER,
                self.entity.name,
                layers.build_lookup_rows(self.entity, self.valid_log()),
            )
        return self.tables()[layer].read().drop(STATE_DIGEST)

    def valid_log(self, version: Version | None = None) -> DataFrame:
        """Read bronze, excluding withdrawn loads. The digest is kept only if it matches the declared state columns."""
        version = version or self.bronze.current()
        bronze_df = self.bronze.read(version)
        if withdrawn := withdrawn_loads(version):
            bronze_df = bronze_df.filter(
                ~col(INGESTED_AT).isin(*map(instant, withdrawn))
            )
        return (
            bronze_df
            if version.notes.get("digest_of") == list(self.entity.state)
            else bronze_df.drop(STATE_DIGEST)
        )

    def violations(self, layer: str) -> dict[str, int]:
        """Validate the current bronze, silver or gold data and return the violation count for each check."""
        if not any(self.version_numbers().values()):
            raise CheckFailedError(
                f"{self.lake.root} has no tables of {self.entity.name}"
            )
        return layers.violations(self.entity, layer, self.read(layer))

    def add_derived(self, df: DataFrame) -> None:
        """Add derived lookup rows, such as future dates, which are served until a load provides the same keys."""
        if self.entity.kind is not Kind.LOOKUP:
            raise DeclarationError(
                f"only lookup data takes derived rows, and {self.entity.name} is none"
            )
        key = list(self.entity.key)
        with self.lake.exclusive(self.entity.name):
            existing_keys_df = (
                self.derived.read().select(key).union(self.read(SILVER).select(key))
            )
            self.derived.append(
                layers.with_partition(
                    self.entity, df.join(existing_keys_df, key, "left_anti")
                )
            )
            self._rebuild_gold()
            self._publish_views()

    def full_refresh(self, layer: str) -> None:
        """Rebuild silver or gold and all downstream layers. Bronze is the only source of history and is rejected."""
        if layer not in (SILVER, GOLD):
            raise AppendOnlyError(
                f"{layer} of {self.entity.name} cannot be rebuilt from another layer"
            )
        with self.lake.exclusive(self.entity.name):
            if layer == SILVER:
                self._refine(anew=True)
            self._rebuild_gold(anew=True)
            self._publish_views()

    def repartition_bronze(self) -> None:
        """Compact bronze into right-sized files using the declared partitioning, then validate and publish the copy."""
        with self.lake.exclusive(self.entity.name):
            df = layers.with_partition(
                self.entity, layers.with_digest(self.entity, self.bronze.read())
            )
            draft = self.bronze.draft_copy(df)
            require_no_violations(
                f"the copy of {self.bronze.path}",
                count_copy_violations(df, self.bronze.read(draft)),
            )
            self.bronze.publish(draft, digest_of=list(self.entity.state))

    def draft_silver(self, anew: bool = False) -> Version | None:
        """Write an unpublished silver version with all bronze rows applied, or return None if silver is up to date.

        Only the bronze directories added since the last merge are read. After a load is withdrawn, the
        keys ingested since that load are recomputed. Silver is fully rebuilt from bronze when it does
        not exist yet or when its declared schema or partitioning has changed.
        """
        apply_log = partial(layers.silver_rows, self.entity)
        key = list(self.entity.key)
        if anew or not self.silver.has_declared_layout:
            return self.silver.draft_applied(self.valid_log(), apply_log, anew=True)
        current_version = self.bronze.current()
        merged_version = self.bronze.version(self.silver.note("source_version"))
        new_loads = set(completed_loads(current_version)).difference(
            completed_loads(merged_version)
        )
        if withdrawn := set(withdrawn_loads(current_version)).difference(
            withdrawn_loads(merged_version)
        ):
            affected_df = self.bronze.read().filter(
                col(INGESTED_AT) >= instant(min(withdrawn | new_loads))
            )
            replayed_df = apply_log(
                self.silver.read(Version()),
                self.valid_log().join(affected_df, key, "left_semi"),
            )
            # A key stays in its key range, but may move back to any year partition in which it appears in bronze.
            changes_df = (
                self.bronze.read().join(affected_df, key, "left_semi")
                if self.entity.partition
                else affected_df
            )
            return self.silver.draft_merge(changes_df, lambda *_: replayed_df)
        increment = current_version.added_since(merged_version)
        if not increment.paths or not new_loads:
            return None
        incremental_df = self.valid_log(increment).filter(
            col(INGESTED_AT) >= instant(min(new_loads))
        )
        return self.silver.draft_applied(incremental_df, apply_log)

    def tables(self) -> dict[str, Table]:
        """Return the tables that hold source data, keyed by layer."""
        return {
            LANDING: self.landing.table,
            QUARANTINE: self.quarantine.table,
            BRONZE: self.bronze,
            SILVER: self.silver,
            GOLD: self.gold,
        }

    def version_numbers(self) -> dict[str, int]:
        """Return the current version number of each table, keyed by layer."""
        return {layer: table.current().number for layer, table in self.tables().items()}

    def _reject(self, source: Delivery | None) -> None:
        self.quarantine.take_loads(self._pending(self.quarantine.table, source))

    def _log(self, source: Delivery | None) -> None:
        pending = self._pending(self.bronze, source)
        if not pending.loads:
            return
        bronze_df = self.valid_log()
        digest_columns = (
            list(self.entity.state)
            if STATE_DIGEST in bronze_df.columns or not self.bronze.exists
            else None
        )
        # With no bronze rows to join, the data can stay clustered by key, which helps compression and block checks.
        num_ranges = None if self.bronze.current().paths else range_count(pending.rows)
        new_df = layers.build_bronze_rows(
            self.entity, pending, bronze_df, num_ranges
        ).drop(*self.bronze.computed)
        is_presized = (
            bool(num_ranges)
            and not self.entity.partition
            and len(pending.loads) <= MAX_LOADS_PER_RANGE
        )
        loads = build_loads_note(self.bronze, pending.loads)
        row_count = self.bronze.append(
            new_df, is_presized, loads=loads, digest_of=digest_columns
        ).written_rows
        logger.info(
            "%s: logged %d rows from %d loads",
            self.entity.name,
            row_count,
            len(pending.loads),
        )

    def _refine(self, anew: bool = False) -> None:
        if self.entity.kind is Kind.LOOKUP:
            self.read(SILVER)
        elif draft := self.draft_silver(anew):
            self._publish_checked(
                SILVER, draft, source_version=self.bronze.current().number
            )

    def _rebuild_gold(self, anew: bool = False) -> None:
        """Rebuild the gold partitions whose silver partitions changed. Lookup tables are rebuilt in full."""
        is_lookup = self.entity.kind is Kind.LOOKUP
        source = self.bronze if is_lookup else self.silver
        current = source.current()
        previous = source.version(self.gold.note("source_version") or 0)
        derived_paths = list(self.derived.current().paths)
        anew = anew or not self.gold.has_declared_layout
        previous_inputs = (
            previous.paths,
            withdrawn_loads(previous),
            self.gold.note("derived") or [],
        )
        if not anew and previous_inputs == (
            current.paths,
            withdrawn_loads(current),
            derived_paths,
        ):
            return
        if is_lookup:
            gold_df = layers.gold_rows(self.entity, self.read(SILVER))
            derived_only_df = self.derived.read().join(
                gold_df, list(self.entity.key), "left_anti"
            )
            draft = self.gold.draft_rebuild(
                gold_df.unionByName(derived_only_df), self.bronze.read()
            )
        else:
            partitions = current.partitions()
            previous_partitions = previous.partitions()
            changed = {
                value
                for value, paths in partitions.items()
                if anew or paths != previous_partitions.get(value)
            }
            gold_df = layers.gold_rows(
                self.entity, self.silver.read_sized(current.only(changed))
            )
            draft = self.gold.draft_partitions(
                gold_df, changed, kept=partitions.keys() - changed, sized=True
            )
        self._publish_checked(
            GOLD, draft, source_version=current.number, derived=derived_paths
        )

    def _publish_checked(self, layer: str, draft: Version, **metadata: object) -> None:
        """Validate and publish a draft. Only rewritten partitions are checked, as they hold all changed keys' rows."""
        table = self.tables()[layer]
        require_no_violations(
            table.path,
            layers.violations(
                self.entity, layer, table.read(draft.added_since(table.current()))
            ),
        )
        table.publish(draft, **metadata)

    def _publish_views(self) -> None:
        name = self.entity.name
        columns = self.gold.current().columns or self.gold.contract.columns
        self.lake.publish_view(GOLD, name, self.gold.as_sql())
        query = f"SELECT {typed_select_list(columns)} FROM {self.lake.catalog_name(GOLD, name)}"
        self.lake.publish_view(SERVING, name, query)

    def _pending(self, table: Table, source: Delivery | None) -> Delivery:
        applied = applied_loads(table)
        return (source or self.landing.since(applied)).after(applied)
