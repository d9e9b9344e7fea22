"""Schema contracts: the column names, order, types and not-null constraints of a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapstrata.errors import ContractError
from snapstrata.functions.columns import quoted, schema_ddl


@dataclass(frozen=True)
class Contract:
    """The schema and constraints that a DataFrame must satisfy before it is written.

    Attributes:
        columns: Mapping of column name to Spark SQL type, in table order.
        required: Columns that must not be null.
        extensible: Whether extra columns are allowed after the declared ones.
    """

    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    extensible: bool = False

    @property
    def ddl(self) -> str:
        """The declared columns as a DDL schema string."""
        return schema_ddl(self.columns)

    def breaches(self, df: DataFrame) -> list[str]:
        """Return a message for each contract violation in the schema of ``df``."""
        actual_types = dict(df.dtypes)
        violations = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
            for name, data_type in self.columns.items()
            if actual_types.get(name) != data_type
        ]
        if not self.extensible:
            violations += [
                f"{name} is not declared"
                for name in actual_types
                if name not in self.columns
            ]
        return violations

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with its columns in table order, or raise ``ContractError`` on a schema mismatch.

        Not-null constraints are checked lazily in the job that consumes the result, which avoids an
        extra scan. The first null fails that job.
        """
        if violations := self.breaches(df):
            raise ContractError("; ".join(violations))
        ordered_columns = [
            *self.columns,
            *(name for name in df.columns if name not in self.columns),
        ]
        if not self.required and ordered_columns == df.columns:
            return df
        return df.selectExpr(
            *(
                _require_not_null_sql(name) if name in self.required else quoted(name)
                for name in ordered_columns
            )
        )


ANY_COLUMNS = Contract({}, extensible=True)


def _require_not_null_sql(name: str) -> str:
    return f"coalesce({quoted(name)}, raise_error('required column {name} is null')) AS {quoted(name)}"
