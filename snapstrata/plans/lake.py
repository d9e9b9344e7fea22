"""A data lake: a root directory with one subdirectory per layer, plus its locks and published views."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snapstrata.contract import ANY_COLUMNS, Contract
from snapstrata.functions.columns import quoted, string_literal
from snapstrata.names import GOLD, LAYERS, SERVING
from snapstrata.session import new_scratch_folder
from snapstrata.sources.files import Folder
from snapstrata.sources.keyed_table import KeyedTable
from snapstrata.sources.lock import Lock
from snapstrata.sources.table import Table


@dataclass(frozen=True)
class Lake:
    """Manages table locations and view names. Each run opens its own ``Lake``.

    Attributes:
        root: A directory on a file system shared by all executors. It is created on the first write.
        view_prefix: Prevents schema and view name collisions between lakes that share a catalog.
        lease: How long a lock left by a killed run blocks other runs.
        range_rows: The size of the key ranges in which unpartitioned tables are rewritten.
    """

    spark: SparkSession
    root: str
    view_prefix: str = ""
    lease: timedelta = timedelta(minutes=5)
    range_rows: int = 20_000_000
    _held: dict[str, Lock] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _one_thread: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Open the lake at ``root``, or a new one in the session's scratch space if no root is given."""
        if root:
            return cls(spark, root)
        return cls(
            spark, new_scratch_folder(spark, "lake"), f"lake_{uuid.uuid4().hex[:8]}_"
        )

    def path(self, layer: str, name: str) -> str:
        """Return the directory of a table, model or streaming checkpoint."""
        return f"{self.root}/{layer}/{name}"

    def table(
        self, layer: str, name: str, contract: Contract = ANY_COLUMNS, **options: Any
    ) -> Table:
        """Return the table ``name`` in a layer; ``options`` are passed to ``Table``."""
        return Table(
            self.spark,
            self.path(layer, name),
            contract,
            **self._access(name),
            **options,
        )

    def keyed_table(
        self,
        layer: str,
        name: str,
        contract: Contract,
        key: Sequence[str],
        partition_by: str | None = None,
        **options: Any,
    ) -> KeyedTable:
        """Return a table that supports upserts by ``key``; ``options`` are the same as for ``Table``."""
        options |= {
            "key": key,
            "range_rows": self.range_rows,
            "partition_by": partition_by,
            **self._access(name),
        }
        return KeyedTable(self.spark, self.path(layer, name), contract, **options)

    def store(
        self,
        layer: str,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite a table while holding its lock, and read back the written rows."""
        table = self.table(layer, name, partition_by=partition_by)
        with self.exclusive(name):
            return table.read(table.overwrite(rows, **notes))

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the schema-qualified catalog name of a published view, such as ``serving.order``."""
        return f"{self.view_prefix}{layer}.{quoted(name)}"

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or update a view for ``query`` in the layer's catalog schema. Readers switch over atomically."""
        spark = self.spark
        view = self.catalog_name(layer, name)
        if not spark.catalog.tableExists(view):
            self._create_schemas()
            spark.sql(f"CREATE VIEW {view} AS {query}")
        elif ("View Text", query) not in (
            row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {view}").collect()
        ):
            spark.sql(f"ALTER VIEW {view} AS {query}")

    def session_view(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Register ``rows`` as a session-scoped temporary view, such as ``silver_fx``, and return it."""
        rows.createOrReplaceTempView(self._session_name(layer, name))
        return self.spark.table(self._session_name(layer, name))

    def publish_role_view(
        self, name: str, rows: DataFrame, role_column: str
    ) -> DataFrame:
        """Create the temporary table function ``serving_<name>(role)``, which filters rows by role.

        Returns the rows of all roles. To enforce row-level security, a catalog with access control
        must grant readers access to the function only.
        """
        all_roles_df = self.session_view(GOLD, name, rows)
        function = self._session_name(SERVING, name)
        view = self._session_name(GOLD, name)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function}(asking_role STRING) RETURNS TABLE "
            f"RETURN SELECT * FROM {view} WHERE {quoted(role_column)} = asking_role"
        )
        return all_roles_df

    @contextmanager
    def exclusive(self, name: str) -> Iterator[None]:
        """Hold an exclusive cross-process lock on the critical section and the tables called ``name``."""
        with Lock(
            Folder(self.spark, self.path("locks", name)), self.lease
        ) as self._held[name]:
            try:
                yield
            finally:
                del self._held[name]

    @contextmanager
    def _publishing(self, name: str) -> Iterator[None]:
        """Hold a table's lock, acquiring it if needed. A run that has lost any lease can no longer publish."""
        with self._one_thread, (
            nullcontext() if name in self._held else self.exclusive(name)
        ):
            for lock in list(self._held.values()):
                lock.require_held()
            yield

    def _access(self, name: str) -> dict[str, Any]:
        return {
            "lock": partial(self._publishing, name),
            "own_folders": self._own_folders,
        }

    def _create_schemas(self) -> None:
        for layer in LAYERS:
            location = string_literal(self.path("catalog", layer))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.view_prefix}{layer} LOCATION {location}"
            )

    def _session_name(self, layer: str, name: str) -> str:
        return f"{self.view_prefix}{layer}_{name}"
