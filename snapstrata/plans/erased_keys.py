"""Track the keys whose personal data was erased and must never be stored again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from snapstrata.contract import Contract
from snapstrata.entity import Entity
from snapstrata.names import AUDIT
from snapstrata.operators.joins import lookup_join
from snapstrata.plans.lake import Lake


class ErasedKeys:
    """An append-only table of an entity's erased keys."""

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.entity = entity
        contract = Contract(entity.types(entity.key), entity.key)
        self.table = lake.table(
            AUDIT, f"{entity.name}_erased", contract, append_only=True
        )

    def add(self, keys_df: DataFrame) -> None:
        """Append the keys in ``keys_df`` that are not yet recorded, skipping the write if there are none."""
        key = list(self.entity.key)
        new_keys_df = (
            keys_df.select(key).distinct().join(self.table.read(), key, "left_anti")
        )
        if not new_keys_df.isEmpty():
            self.table.append(new_keys_df)

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key has been erased."""
        return lookup_join(
            df, self.table.read().withColumn(name, lit(True)), self.entity.key
        ).fillna(False, name)

    def blank(self, df: DataFrame) -> DataFrame:
        """Set the PII columns to null for rows with an erased key."""
        if not self.table.exists:
            return df
        redacted = {
            name: when(~col("_erased"), col(name))
            for name in self.entity.personal
            if name in df.columns
        }
        return self.flag(df, "_erased").withColumns(redacted).drop("_erased")
