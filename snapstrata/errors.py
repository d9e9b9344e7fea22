"""Exceptions raised by the library. None of them leaves a table partially written."""


class LakeError(Exception):
    """Base class for all library exceptions."""


class DeclarationError(LakeError):
    """An entity declaration is inconsistent, or conflicts with its source or stored tables."""


class ContractError(LakeError):
    """A DataFrame does not have the columns or types that a table requires."""


class CheckFailedError(LakeError):
    """A staged table failed its data quality checks and was not published."""


class AppendOnlyError(LakeError):
    """A write attempted to overwrite rows in an append-only table."""


class ConcurrentRunError(LakeError):
    """Another run is writing to the same tables."""


class LateLoadError(LakeError):
    """A load is older than one that was already applied."""
