"""Source entity declarations, from which all tables, contracts and checks are derived."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Any, NamedTuple

from snapstrata.errors import DeclarationError
from snapstrata.functions.columns import normalized_name
from snapstrata.names import LOAD_TS, ROW_ID

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class Kind(Enum):
    """The entity type, which determines how it is stored in the silver layer."""

    MASTER = "master"
    """Every version is kept with its validity range (slowly changing dimension, SCD Type 2)."""
    FACT = "fact"
    """Corrections overwrite the row in place (SCD Type 1)."""
    LOOKUP = "lookup"
    """Silver is only a view of the latest bronze row per key."""


class Detect(Enum):
    """The change detection mode, which determines the source rows appended to bronze."""

    UNSEEN_STATES = "unseen_states"
    """Append rows whose values have not been seen for the key. A, B, A appends two rows."""
    CHANGES = "changes"
    """Append rows that differ from the key's latest state. A, B, A appends three rows."""
    CHANGES_AND_DELETES = "changes_and_deletes"
    """Like ``CHANGES``, but also record a delete when a key is missing from a snapshot."""


class YearPartition(NamedTuple):
    """A partition column ``name`` that holds the year of the date column ``of``."""

    name: str
    of: str


@dataclass(frozen=True)
class Entity:
    """A source dataset that is delivered as full snapshots.

    Attributes:
        name: The table name used in every layer.
        kind: How the entity is stored in silver.
        key: The business key.
        columns: Mapping of column name to type, in ``DataFrame.dtypes`` format and table order, including the key.
        required: Non-key columns that must not be null. Violating rows are quarantined.
        untracked: Columns that are passed through but excluded from change detection.
        versioned: For master data, the columns whose changes create a new version. By default, any change does.
        overwritten: With ``versioned``, the columns that are updated in place on the current version.
            Columns in neither list are kept only in bronze.
        personal: PII columns that are masked outside production.
        partition: How bronze, silver and gold are partitioned.
        detect: The change detection mode for bronze.
        source_names: Mapping of column name to source column name, for names that differ by more than
            case and underscores.
        source: The source name, if it differs from the entity name. Multiple entities can
            model the same source in different ways.
        precedence: Sort columns for deduplicating a key within a load. The row with the lowest values is kept.
    """

    name: str
    kind: Kind
    key: tuple[str, ...]
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    untracked: tuple[str, ...] = ()
    versioned: tuple[str, ...] = ()
    overwritten: tuple[str, ...] = ()
    personal: tuple[str, ...] = ()
    partition: YearPartition | None = None
    detect: Detect = Detect.UNSEEN_STATES
    source_names: Mapping[str, str] = field(default_factory=dict)
    source: str | None = None
    precedence: tuple[str, ...] = (ROW_ID,)

    def __post_init__(self) -> None:
        if errors := list(self._problems()):
            raise DeclarationError(f"entity {self.name}: " + "; ".join(errors))

    @property
    def tracked(self) -> tuple[str, ...]:
        """The non-key columns used for change detection."""
        return tuple(name for name in self.state if name not in self.key)

    @property
    def state(self) -> tuple[str, ...]:
        """The key and the tracked columns, in table order."""
        return tuple(name for name in self.columns if name not in self.untracked)

    @property
    def published(self) -> tuple[str, ...]:
        """The source columns included in the silver, gold and serving layers."""
        return (
            (*self.key, *self.versioned, *self.overwritten)
            if self.versioned
            else tuple(self.columns)
        )

    @property
    def partition_column(self) -> str | None:
        """The partition column name, or ``None`` if the entity is unpartitioned."""
        return self.partition.name if self.partition else None

    def types(self, names: Iterable[str]) -> dict[str, str]:
        """Return a mapping of the given column names to their types."""
        return {name: self.columns[name] for name in names}

    def spellings(self, column: str) -> list[str]:
        """Return the normalized source names accepted for ``column``, in order of preference."""
        return [
            normalized_name(name)
            for name in (self.source_names.get(column), column)
            if name is not None
        ]

    def variant(self, name: str, **overrides: Any) -> Entity:
        """Return a copy of the entity that reads the same source but has its own tables."""
        return replace(self, name=name, source=self.source or self.name, **overrides)

    def with_untracked(
        self, name: str, data_type: str, source_name: str | None = None
    ) -> Entity:
        """Return a copy with an extra column, untracked so that existing rows are not appended to bronze again."""
        if name in self.columns:
            raise DeclarationError(f"entity {self.name} already has a column {name}")
        return replace(
            self,
            columns={**self.columns, name: data_type},
            untracked=(*self.untracked, name),
            source_names={
                **self.source_names,
                name: name if source_name is None else source_name,
            },
        )

    def _problems(self) -> Iterable[str]:
        role_columns = (*self.key, *self.untracked, *self.versioned, *self.overwritten)
        referenced_columns = {
            *role_columns,
            *self.required,
            *self.personal,
            *self.source_names,
            *self.precedence,
        } - {ROW_ID}
        for name in (self.name, *self.columns):
            if not _IDENTIFIER_PATTERN.fullmatch(name) or name in (ROW_ID, LOAD_TS):
                yield f"{name!r} is reserved or not in snake case"
        if not self.key or not self.precedence:
            yield "it needs a key and a precedence"
        if unknown := sorted(referenced_columns - set(self.columns)):
            yield f"{', '.join(unknown)} not among its columns"
        if len(set(role_columns)) < len(role_columns):
            yield "a column may be only one of key, untracked, versioned and overwritten"
        if self.overwritten and not self.versioned:
            yield "overwritten columns need versioned ones"
        if self.versioned and self.kind is not Kind.MASTER:
            yield "only master data has versions"
        if self.partition and self.columns.get(self.partition.of) not in (
            "date",
            "timestamp_ntz",
        ):
            yield f"the partition needs a date column, which {self.partition.of} is not"
        if self.partition and self.partition.name in self.columns:
            yield f"the partition {self.partition.name} hides a source column"
