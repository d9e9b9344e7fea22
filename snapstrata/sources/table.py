"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark cannot overwrite a Parquet directory while reading it, and a plain append can expose partial
output from a failed job. Each write therefore goes to a new directory and is committed by a small,
numbered manifest listing the table's directories. Readers see either the old or the new version,
never a mix, and files orphaned by an interrupted write are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapstrata.contract import ANY_COLUMNS, Contract
from snapstrata.errors import (
    AppendOnlyError,
    ConcurrentRunError,
    ContractError,
    DeclarationError,
)
from snapstrata.functions.columns import (
    quoted,
    schema_ddl,
    string_literal,
    typed_select_list,
)
from snapstrata.session import allow_unsorted_writes
from snapstrata.sources.files import Folder

# Hidden partition column: used only in directory names and not exposed to readers.
KEY_RANGE = "_key_range"
# The write ID is its own partition level, so Spark can read directories from multiple writes in one scan.
_WRITE_PREFIX = "_write=w"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. Version 0 is the empty table before the first write.

    Attributes:
        paths: The directories containing this version's rows, relative to the table's data directory.
        written_rows: The row count of the write that created this version.
        notes: Commit metadata recording which input the writer has processed. It is published
            atomically with the data, which gives exactly-once processing across restarts.
    """

    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    paths: Sequence[str] = field(default_factory=list)
    written_rows: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    def part(self, paths: Iterable[str]) -> Version:
        """Return a copy restricted to the given paths."""
        return replace(self, paths=sorted(paths))

    def only(self, partitions: Collection[int | None]) -> Version:
        """Return a copy restricted to the given partitions."""
        return self.part(
            path
            for value, paths in self.partitions().items()
            if value in partitions
            for path in paths
        )

    def added_since(self, base_version: Version) -> Version:
        """Return a copy restricted to the paths added since ``base_version``."""
        return self.part(set(self.paths).difference(base_version.paths))

    def partitions(self) -> dict[int | None, list[str]]:
        """Group paths by partition value. In an unpartitioned table, all paths are grouped under None."""
        partitions: dict[int | None, list[str]] = {}
        for path in self.paths:
            value = path.rpartition("=")[2] if self.partition_by else _NULL_PARTITION
            partitions.setdefault(
                None if value == _NULL_PARTITION else int(value), []
            ).append(path)
        return partitions


class Table:
    """A versioned Parquet table, opened through ``Lake.table``.

    Args:
        contract: Enforced on all rows before they are written.
        lock: Returns a context manager that prevents other runs from publishing to this table.
        own_folders: The directories written by this run. The table adds to this set as it writes.
        partition_by: An integer partition column, such as a year.
        append_only: Reject any write that would replace existing rows.
        right_size: Rebalance rows into evenly sized files, at the cost of a shuffle.
        computed: Derived columns, such as hashes. If missing from the input, they are computed after
            the rebalance, since they would make the shuffle several times larger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        contract: Contract = ANY_COLUMNS,
        *,
        lock: Callable[[], AbstractContextManager[None]],
        own_folders: set[str],
        partition_by: str | None = None,
        append_only: bool = False,
        right_size: bool = True,
        computed: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.contract = contract
        self.partition_by = partition_by
        self.append_only = append_only
        self.right_size = right_size
        self.computed = computed or {}
        self._lock = lock
        self._own_folders = own_folders
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._newest_seen = Version()

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.current().number > 0

    @property
    def has_declared_layout(self) -> bool:
        """Whether the current version matches the contract's schema and the declared partitioning."""
        current = self.current()
        declared_columns = list(self.contract.columns.items())
        leading_columns = list(current.columns.items())[
            : len(declared_columns) if self.contract.extensible else None
        ]
        return (
            leading_columns == declared_columns
            and current.partition_by == self.partition_by
        )

    def current(self) -> Version:
        """Return the latest published version."""
        if self._versions.exists(_version_file_name(self._newest_seen.number + 1)):
            self._newest_seen = self.version(
                int(self._versions.names()[-1].removesuffix(".json"))
            )
        return self._newest_seen

    def version(self, number: int) -> Version:
        """Load the published version with the given ``number``."""
        return (
            Version(**json.loads(self._versions.read(_version_file_name(number))))
            if number
            else Version()
        )

    def note(self, name: str) -> Any:
        """Return a commit metadata value from the current version, or None if it is not set."""
        return self.current().notes.get(name)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a published or staged version, defaulting to the current one.

        Columns that were added after a row was written are null in that row.
        """
        version = version or self.current()
        columns = {**version.columns, **self.contract.columns}
        if not version.paths:
            return self.spark.sql(_empty_table_sql(columns))
        reader = self.spark.read.schema(schema_ddl(columns))
        paths = [f"{self._data.path}/{path}" for path in version.paths]
        if version.partition_by not in columns:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._data.path)
            .parquet(*paths)
            .selectExpr(*map(quoted, columns))
        )

    def as_sql(self) -> str:
        """Return SQL that reads the current version from any session. All directories must share one schema."""
        version = self.current()
        if not version.paths:
            return _empty_table_sql(version.columns or self.contract.columns)
        path_glob = quoted(f"{self._data.path}/{{{','.join(version.paths)}}}")
        base_path = string_literal(self._data.path)
        return f"SELECT {typed_select_list(version.columns)} FROM parquet.{path_glob} WITH (basePath = {base_path})"

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List directories that no retained version references, for a retention job to delete between runs."""
        latest = self.current().number
        retained = (
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        referenced = {
            path.partition("/")[0]
            for version in (self.current(), *retained)
            for path in version.paths
        }
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]

    def discard_superseded(self) -> list[str]:
        """Delete unreferenced directories written by this run. Return those from other runs, which are kept."""
        unreferenced = self.unused_folders(keep_versions=1)
        for folder in self._own_folders.intersection(unreferenced):
            self._data.remove(folder.rpartition("/")[2])
        return [folder for folder in unreferenced if folder not in self._own_folders]

    def overwrite(self, rows: DataFrame, **notes: Any) -> Version:
        """Replace all rows."""
        return self.publish(self.draft_overwrite(rows), **notes)

    def append(self, rows: DataFrame, sized: bool = False, **notes: Any) -> Version:
        """Append rows, adding new columns to the schema but never dropping any. See ``draft_overwrite`` for ``sized``."""
        return self.publish(self._draft(rows, self.current(), sized), **notes)

    def draft_overwrite(
        self, rows: DataFrame, kept: Version | None = None, sized: bool = False
    ) -> Version:
        """Stage an overwrite without publishing it, retaining only the existing paths in ``kept``.

        Set ``sized`` to skip the rebalance when the rows are already partitioned into one task per file.
        """
        if self.append_only:
            raise AppendOnlyError(f"{self.path} is append-only and cannot be refreshed")
        return self._draft(
            rows, kept or replace(self.current(), columns={}, paths=[]), sized
        )

    def draft_copy(self, rows: DataFrame) -> Version:
        """Stage a rewrite of the existing rows into new files without publishing it. Allowed on append-only tables."""
        return self._draft(rows, self.current().part([]))

    def publish(self, draft: Version, **notes: Any) -> Version:
        """Commit a staged version under the lock. Raise ``ConcurrentRunError`` if another was committed first."""
        version = replace(draft, notes={**draft.notes, **notes})
        with self._lock():
            is_published = self._versions.create(
                _version_file_name(version.number), json.dumps(asdict(version))
            )
        if not is_published:
            raise ConcurrentRunError(
                f"another run published version {version.number} of {self.path}"
            )
        self._newest_seen = version
        return version

    def _draft(self, rows: DataFrame, kept: Version, sized: bool = False) -> Version:
        if kept.paths and kept.partition_by != self.partition_by:
            raise DeclarationError(
                f"{self.path} is partitioned by {kept.partition_by}; rewrite it first"
            )
        hidden_cols = {KEY_RANGE: "bigint"} if self.partition_by == KEY_RANGE else {}
        missing_cols = {
            name: expr
            for name, expr in self.computed.items()
            if name not in rows.columns
        }
        rows = replace(
            self.contract, columns={**self.contract.columns, **hidden_cols}
        ).enforce(rows.withColumns(missing_cols))
        columns = {
            **kept.columns,
            **{
                name: data_type
                for name, data_type in rows.dtypes
                if name not in hidden_cols
            },
        }
        if type_conflicts := [
            name
            for name, data_type in kept.columns.items()
            if columns[name] != data_type
        ]:
            raise ContractError(
                f"{', '.join(type_conflicts)} would change type in {self.path}"
            )

        folder = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        write_metrics = Observation()
        self._own_folders.add(f"{self._data.path}/{folder}")
        if self.right_size and not sized:
            rows = (
                rows.hint("rebalance", self.partition_by)
                if self.partition_by
                else rows.hint("rebalance")
            )
            rows = rows.withColumns(missing_cols)
        if self.partition_by:
            allow_unsorted_writes(rows.sparkSession)
        writer = rows.observe(write_metrics, F.expr("count(*) AS rows")).write.options(
            **_WRITE_OPTIONS
        )
        writer.parquet(f"{self._data.path}/{folder}", partitionBy=self.partition_by)
        row_count = write_metrics.get["rows"]
        if self.partition_by:
            new_paths = [
                f"{folder}/{name}" for name in self._data.names(folder) if "=" in name
            ]
        else:
            new_paths = [folder] if row_count else []
        return Version(
            kept.number + 1,
            columns,
            self.partition_by,
            [*kept.paths, *new_paths],
            row_count,
            kept.notes,
        )


def _empty_table_sql(columns: Mapping[str, str]) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in columns.items()
    )
    return f"SELECT {null_columns or '* EXCEPT (id)'} FROM range(1) WHERE false"


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
