"""Schema conformance and PII masking for source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sha2

from snapstrata.entity import Entity
from snapstrata.errors import DeclarationError
from snapstrata.functions.columns import normalized_name, quoted, snake_case

PRODUCTION = "prod"

# The declared types that each source type can be losslessly widened to.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}


def cleanse(source: DataFrame, entity: Entity) -> DataFrame:
    """Rename and cast source columns to match the entity's declared schema.

    Name matching ignores case and underscores. Strings are cast to the declared type, with blanks
    becoming null when cast. Undeclared columns are appended in snake case. Raises ``DeclarationError``
    if a declared column is missing or would require a lossy cast.
    """
    source_types = dict(source.dtypes)
    unmatched = {normalized_name(name): name for name in source.columns}
    if len(unmatched) < len(source.columns):
        raise DeclarationError(
            f"the source of {entity.name} has columns that differ only in case or underscores"
        )
    select_exprs, errors = [], []
    for column, declared_type in entity.columns.items():
        name = next(
            (
                unmatched.pop(alias)
                for alias in entity.spellings(column)
                if alias in unmatched
            ),
            None,
        )
        if name is None:
            errors.append(f"{column} is missing")
        elif source_types[name] == declared_type:
            select_exprs.append(f"{quoted(name)} AS {quoted(column)}")
        elif source_types[name] == "string":
            select_exprs.append(
                f"CAST(nullif(trim({quoted(name)}), '') AS {declared_type}) AS {quoted(column)}"
            )
        elif declared_type in _WIDER_TYPES.get(source_types[name], ()):
            select_exprs.append(
                f"CAST({quoted(name)} AS {declared_type}) AS {quoted(column)}"
            )
        else:
            errors.append(f"{column} is {source_types[name]}, declared {declared_type}")
    if errors:
        raise DeclarationError(
            f"the source does not fit entity {entity.name}: " + "; ".join(errors)
        )
    undeclared_exprs = [
        f"{quoted(name)} AS {quoted(snake_case(name))}" for name in unmatched.values()
    ]
    return source.selectExpr(*select_exprs, *undeclared_exprs)


def mask_pii(
    df: DataFrame, pii_columns: Sequence[str], environment: str, salt: str = ""
) -> DataFrame:
    """Cast ``pii_columns`` to string and, outside production, replace them with their SHA-256 hashes.

    Masking is deterministic, so joins and counts still work, and nulls are preserved. Short values
    such as zip codes can be brute-forced from an unsalted hash; a secret ``salt`` prevents that.
    """
    pii_exprs = {name: col(name).cast("string") for name in pii_columns}
    if environment != PRODUCTION:
        pii_exprs = {
            name: sha2(concat(lit(salt), expr), 256) for name, expr in pii_exprs.items()
        }
    return df.withColumns(pii_exprs)
