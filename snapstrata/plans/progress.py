"""Load progress tracking. A table's completed loads are stored in version metadata, published with the data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from snapstrata.sources.table import Table, Version


def completed_loads(version: Version) -> list[datetime]:
    """Return the loads completed as of a table version, oldest first."""
    return [datetime.fromisoformat(load) for load in version.notes.get("loads", ())]


def withdrawn_loads(version: Version) -> list[datetime]:
    """Return the completed loads marked as withdrawn in a version of a bronze log."""
    return [datetime.fromisoformat(load) for load in version.notes.get("withdrawn", ())]


def applied_loads(table: Table) -> list[datetime]:
    """Return the loads completed as of the table's current version, oldest first."""
    return completed_loads(table.current())


def build_loads_note(table: Table, loads: Iterable[datetime]) -> list[str]:
    """Build the ``loads`` metadata entry for a write that completes the given loads."""
    return [load.isoformat() for load in sorted({*applied_loads(table), *loads})]
