"""Parse entity declarations from a TOML file, so that adding a source requires no code.

Each TOML table declares one entity. The table name is the entity name, and its keys are ``Entity`` attributes::

    [shipment]
    kind = "fact"
    key = ["shipment_id"]
    partition = { name = "ship_year", of = "shipped_on" }
    columns = { shipment_id = "bigint", carrier = "string", shipped_on = "date" }
"""

from __future__ import annotations

import tomllib
from typing import Any

from snapstrata.entity import Detect, Entity, Kind, YearPartition
from snapstrata.errors import DeclarationError

_ATTRIBUTE_PARSERS = {
    "kind": Kind,
    "detect": Detect,
    "partition": lambda fields: YearPartition(**fields),
}


def parse_declarations(text: str) -> list[Entity]:
    """Parse a TOML string into a list of entities."""
    return [
        _parse_entity(name, attributes)
        for name, attributes in tomllib.loads(text).items()
    ]


def _parse_entity(name: str, attributes: dict[str, Any]) -> Entity:
    try:
        return Entity(
            name=name,
            **{
                attribute: _parse_attribute(attribute, value)
                for attribute, value in attributes.items()
            },
        )
    except (TypeError, ValueError) as error:
        raise DeclarationError(f"entity {name}: {error}") from error


def _parse_attribute(attribute: str, value: Any) -> Any:
    if attribute in _ATTRIBUTE_PARSERS:
        return _ATTRIBUTE_PARSERS[attribute](value)
    return tuple(value) if isinstance(value, list) else value
