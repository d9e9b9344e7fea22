"""A vantage-point tree over one shard of vectors, with batched nearest-neighbour search.

The inner product is not a metric, so the shard is scaled into the unit ball and lifted onto the unit
sphere with an extra coordinate, which is zero for queries. Maximum inner product search then reduces to
nearest-neighbour search, where the triangle inequality holds (Bachrach et al., 2014; Yianilos, 1993).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

NO_VANTAGE = -1
# Floating-point tolerances for cosines and for distances on the unit sphere.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantageTree:
    """Vectors stored in tree order. Each node is an index range that is split at its midpoint.

    Attributes:
        vantage: Index of each inner node's vantage point, stored at the node's midpoint; ``NO_VANTAGE`` elsewhere.
        radius: Distance from the vantage point that separates the node's two halves, also stored at the midpoint.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Split nodes at the median distance from an outlier until each leaf has at most ``leaf_size`` vectors."""
        points = _lift_to_unit_sphere(vectors)
        order = np.argsort(ids, kind="stable")
        vantage = np.full(len(ids), NO_VANTAGE)
        radius = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start <= leaf_size:
                continue
            middle = (start + end) // 2
            node_points = points[order[start:end]]
            outlier = np.argmin(node_points @ node_points.mean(axis=0))
            distances = _chord_distance(node_points @ node_points[outlier])
            by_distance = np.argsort(distances, kind="stable")
            vantage[middle], radius[middle] = (
                order[start + outlier],
                distances[by_distance[middle - start]],
            )
            order[start:end] = order[start:end][by_distance]
            stack += [(start, middle), (middle, end)]
        vantage_idx = np.where(
            vantage == NO_VANTAGE, NO_VANTAGE, np.argsort(order)[vantage]
        )
        return cls(ids[order], vectors[order], vantage_idx, radius)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, factor: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, id and inner product of up to ``count`` neighbours per query, excluding its own id."""
        scale = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(self.vectors, axis=1).max()
        )
        ids, id_counts = np.unique(self.ids, return_counts=True)
        top_k = _TopKNeighbours(
            query_ids,
            queries,
            count,
            scale * _COSINE_TOLERANCE,
            repeated=ids[id_counts > 1],
        )
        initial_leaf = np.zeros(len(queries), np.int64)
        for leaf, query_idx in self._leaves(queries, lambda _: -np.inf):
            initial_leaf[query_idx] = leaf.start
            top_k.offer(query_idx, self.ids[leaf], self.vectors[leaf])

        def get_search_radius(query_idx: np.ndarray) -> np.ndarray:
            return (
                _chord_distance(top_k.scores[query_idx, -1] / scale[query_idx]) / factor
                + _DISTANCE_TOLERANCE
            )

        for leaf, query_idx in self._leaves(queries, get_search_radius):
            top_k.offer(
                query_idx[initial_leaf[query_idx] != leaf.start],
                self.ids[leaf],
                self.vectors[leaf],
            )
        found = top_k.scores > -np.inf
        return (
            np.repeat(query_ids, found.sum(axis=1)),
            top_k.ids[found],
            top_k.scores[found],
        )

    def _leaves(
        self, queries: np.ndarray, get_search_radius: Callable
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each leaf with its query indices. A query only crosses node boundaries within its search radius."""
        points = _lift_to_unit_sphere(self.vectors)[:, :-1]
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        stack = [(0, len(points), np.arange(len(queries)))]
        while stack:
            start, end, query_idx = stack.pop()
            middle = (start + end) // 2
            if end - start < 2 or self.vantage[middle] == NO_VANTAGE:
                yield slice(start, end), query_idx
            elif len(query_idx):
                margin = (
                    _chord_distance(
                        unit_queries[query_idx] @ points[self.vantage[middle]]
                    )
                    - self.radius[middle]
                )
                outside = margin >= 0
                crosses = np.abs(margin) <= get_search_radius(query_idx)
                stack += [
                    (middle, end, query_idx[outside | crosses]),
                    (start, middle, query_idx[~outside | crosses]),
                ]


class _TopKNeighbours:
    """Running top-k neighbours per query, by descending score and ascending id. ``repeated`` ids are deduplicated."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        tolerance: np.ndarray,
        repeated: np.ndarray,
    ) -> None:
        self._repeated = repeated
        self._query_ids = query_ids
        self._queries = queries
        self._count = count
        self._slack = tolerance
        self.scores = np.full((len(queries), count), -np.inf)
        self.ids = np.zeros((len(queries), count), np.int64)

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Merge ``vectors`` into the top-k results of the queries at ``query_idx``.

        A matrix product selects the candidates. Its rounding depends on a vector's position in the
        matrix, so their scores are summed again from left to right to make identical vectors tie exactly.
        Vectors sharing an id can fill only one result slot, so they do not raise the score threshold.
        """
        approx_scores = self._queries[query_idx] @ vectors.T
        not_self = self._query_ids[query_idx, None] != ids
        pooled_scores = np.hstack(
            [
                self.scores[query_idx],
                np.where(
                    not_self & ~np.isin(ids, self._repeated), approx_scores, -np.inf
                ),
            ]
        )
        threshold = (
            np.partition(pooled_scores, -self._count, axis=1)[:, -self._count]
            - self._slack[query_idx]
        )
        rows, columns = np.nonzero(not_self & (approx_scores >= threshold[:, None]))
        if not len(rows):
            return
        exact_scores = np.zeros(len(rows))
        for query_values, values in zip(self._queries[query_idx].T, vectors.T):
            exact_scores += query_values[rows] * values[columns]
        updated_idx = query_idx[np.unique(rows)]
        query_keys = np.concatenate(
            [np.repeat(updated_idx, self._count), query_idx[rows]]
        )
        scores = np.concatenate([self.scores[updated_idx].ravel(), exact_scores])
        candidates = np.concatenate([self.ids[updated_idx].ravel(), ids[columns]])
        if len(self._repeated):
            by_id = np.lexsort((-scores, candidates, query_keys))
            curr, prev = by_id[1:], by_id[:-1]
            scores[
                curr[
                    (query_keys[curr] == query_keys[prev])
                    & (candidates[curr] == candidates[prev])
                ]
            ] = -np.inf
        order = np.lexsort((candidates, -scores, query_keys))
        top_idx = order[
            np.searchsorted(query_keys[order], updated_idx)[:, None]
            + np.arange(self._count)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_idx],
            candidates[top_idx],
        )


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between points on the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
