"""Approximate nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so clustered or duplicate vectors do not cause skew.
Each task searches one shard for one block of queries. Only the vector count per dimension is
collected or broadcast.

All functions take rows of ``(vec_id, embedding)`` and ignore other columns. Rows with a null id are
dropped, as are vectors that are null, zero, empty or contain a null or non-finite component. A vector
is compared only with vectors of the same dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from snapstrata.llm.vantage_tree import VantageTree
from snapstrata.session import materialize

FACTORS = (1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0)
_RESULT_SCHEMA = pa.schema(
    {
        "factor": pa.float64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_SLOT_SCHEMA = "width int, shard int, slot long, vec_id long, embedding array<double>, vantage long, radius double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index that stores each vector with its position in its shard's vantage-point tree.

    Attributes:
        slots: One row per vector. Can be persisted like any other table.
        shards: The number of shards for each vector dimension.
        block_size: The approximate number of queries that a task runs against one shard.
    """

    slots: DataFrame
    shards: dict[int, int]
    block_size: int = 4096

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_size: int = 8192, leaf_size: int = 128
    ) -> VectorIndex:
        """Index all ``vectors`` in shards of about ``shard_size`` rows."""

        def build_shard_tree(key: tuple, shard: pa.Table) -> pa.Table:
            tree = VantageTree.build(
                shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), leaf_size
            )
            size, width = tree.vectors.shape
            embeddings = pa.ListArray.from_arrays(
                np.arange(size + 1) * width, tree.vectors.ravel()
            )
            slot_columns = {
                "width": pa.repeat(key[0], size),
                "shard": pa.repeat(key[1], size),
                "slot": np.arange(size),
            }
            node_columns = {"vantage": tree.vantage, "radius": tree.radius}
            return pa.table(
                {
                    **slot_columns,
                    "vec_id": tree.ids,
                    "embedding": embeddings,
                    **node_columns,
                }
            )

        sharded_vectors, shard_counts = _partition_vectors(vectors, shard_size, "shard")
        slots = sharded_vectors.groupBy("width", "shard").applyInArrow(
            build_shard_tree, _SLOT_SCHEMA
        )
        return cls(materialize(slots, "vector-index"), shard_counts)

    def search(self, queries: DataFrame, count: int, factor: float = 1.0) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest neighbours found per query.

        A branch is pruned if the triangle inequality shows that nothing in it is ``factor`` times
        nearer than the current worst neighbour. A factor of 1 is exact search; larger values trade recall
        for speed. Scores are always exact. Ties go to the smaller id, a query's own id is excluded, and
        duplicate ids are returned once, with their best score.
        """
        return self._searches(queries, count, [factor]).drop("factor")

    def recalls(
        self, queries: DataFrame, count: int, factors: Iterable[float] = FACTORS
    ) -> dict[float, float]:
        """Return each factor's recall against exact search, or an empty dict if ``queries`` have no neighbours."""
        results = self._searches(queries, count, sorted({1.0, *factors}))
        labelled = results.withColumn(
            "is_true", expr("min(factor) OVER (PARTITION BY query_id, vec_id) = 1")
        )
        hits = dict(labelled.groupBy("factor").agg(count_if("is_true")).collect())
        return {factor: hit_count / hits[1.0] for factor, hit_count in hits.items()}

    def tuned_factor(
        self, queries: DataFrame, count: int, recall: float, sample_size: int = 200
    ) -> float:
        """Return the largest of ``FACTORS`` that reaches ``recall`` on a sample of the queries, or 1 if none does.

        The recall loss depends on the data: a factor of 4 misses no neighbours among uniformly distributed
        vectors in 64 dimensions, but nearly half of them in 8.
        """
        sample = materialize(
            _filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size),
            "sample-queries",
        )
        return max(
            (
                factor
                for factor, measured in self.recalls(sample, count).items()
                if measured >= recall
            ),
            default=1.0,
        )

    def _searches(
        self, queries: DataFrame, count: int, factors: Sequence[float]
    ) -> DataFrame:
        if min(factors) < 1 or count < 1:
            raise ValueError("factor and count must be at least 1")

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(shard) and len(query_block)):
                return _RESULT_SCHEMA.empty_table()
            shard = shard.sort_by("slot")
            ids, vantage, radius = (
                shard[name].to_numpy() for name in ("vec_id", "vantage", "radius")
            )
            tree = VantageTree(ids, _to_embedding_matrix(shard), vantage, radius)
            tables = []
            for factor in factors:
                matches = tree.search(
                    query_block["vec_id"].to_numpy(),
                    _to_embedding_matrix(query_block),
                    count,
                    factor,
                )
                tables.append(
                    pa.table(
                        [np.full(len(matches[0]), factor), *matches],
                        schema=_RESULT_SCHEMA,
                    )
                )
            return pa.concat_tables(tables)

        query_blocks, block_counts = _partition_vectors(
            queries, self.block_size, "block"
        )
        group_keys = ("width", "shard", "block")
        grouped = _replicate_to_partitions(self.slots, block_counts, "block").groupBy(
            *group_keys
        )
        grouped = grouped.cogroup(
            _replicate_to_partitions(query_blocks, self.shards, "shard").groupBy(
                *group_keys
            )
        )
        rank = row_number().over(
            Window.partitionBy("factor", "query_id").orderBy(desc("score"), "vec_id")
        )
        candidates = grouped.applyInArrow(
            search_shard, from_arrow_schema(_RESULT_SCHEMA)
        ).repartition("factor", "query_id")
        deduplicated = candidates.groupBy("factor", "query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return deduplicated.select(
            "factor", "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= count)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS long)",
        "CAST(embedding AS array<double>)",
        "size(embedding) AS width",
    )
    return typed_vectors.where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _partition_vectors(
    vectors: DataFrame, target_size: int, partition_col: str
) -> tuple[DataFrame, dict[int, int]]:
    """Return the distinct valid vectors with their ``width`` and partition id, and the partition count per width."""
    valid = _filter_valid_vectors(vectors)
    partition_counts = {
        width: math.ceil(count / target_size)
        for width, count in valid.groupBy("width").count().collect()
    }
    partition_id = pmod(xxhash64("vec_id"), _lookup_by_width(partition_counts)).cast(
        "int"
    )
    return valid.distinct().withColumn(partition_col, partition_id), partition_counts


def _replicate_to_partitions(
    df: DataFrame, partition_counts: dict[int, int], partition_col: str
) -> DataFrame:
    return df.withColumn(
        partition_col, explode(sequence(lit(0), _lookup_by_width(partition_counts) - 1))
    )


def _lookup_by_width(values_by_width: dict[int, int]) -> Column:
    entries = (lit(value) for entry in values_by_width.items() for value in entry)
    return try_element_at(create_map(*entries).cast("map<int, int>"), col("width"))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
