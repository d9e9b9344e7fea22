"""A hierarchical index for Hamming search over 64-bit fingerprints, built within a single task.

Fingerprints adjacent in Gray code order tend to share many bits. Each node covers a run of them and
stores the bits common to its members but not to all of its parent's. A search accumulates Hamming
distance as it descends and prunes a subtree once the distance exceeds the limit. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from snapstrata.llm.batches import concatenated_ranges

_FANOUT = 4
_VISITS_PER_STEP = 1 << 15


@dataclass
class _Level:
    """The nodes at one tree level. A node's members match ``pattern`` on the bits set in ``mask``."""

    pattern: np.ndarray
    mask: np.ndarray
    first_member: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hamming search index with one tree per group of fingerprints; searches never cross groups."""

    def __init__(self, groups: np.ndarray, fingerprints: np.ndarray) -> None:
        codes = fingerprints.view(np.uint64)
        self._order = np.lexsort((gray_rank(codes), groups))
        self._codes, groups = codes[self._order], groups[self._order]
        unique_groups, self._root_of = np.unique(groups, return_inverse=True)
        self._levels = [
            _Level(self._codes, ~np.zeros_like(codes), np.arange(len(codes)))
        ]
        while len(groups) > len(unique_groups):
            index_in_group = np.arange(len(groups)) - np.searchsorted(groups, groups)
            first_child = np.flatnonzero(index_in_group % _FANOUT == 0)
            self._levels.append(_build_parent_level(self._levels[-1], first_child))
            groups = groups[first_child]

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the input indices of each unique pair within ``max_distance`` bits, in batches of bounded size."""
        num_codes = len(self._codes)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(num_codes),
                self._root_of,
                np.zeros(num_codes, np.uint8),
            )
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_STEP:
                stack.append(
                    (height, *(column[_VISITS_PER_STEP:] for column in visits))
                )
            query, node, distance = (column[:_VISITS_PER_STEP] for column in visits)
            level = self._levels[height]
            distance = distance + np.bitwise_count(
                (self._codes[query] ^ level.pattern[node]) & level.mask[node]
            )
            candidates = np.flatnonzero(
                (distance <= max_distance) & (level.first_member[node] < query)
            )
            query = query[candidates]
            node = node[candidates]
            distance = distance[candidates]
            if height == 0:
                yield self._order[query], self._order[node]
            elif len(candidates):
                child_counts = level.children[node]
                children = concatenated_ranges(level.first_child[node], child_counts)
                stack.append(
                    (
                        height - 1,
                        np.repeat(query, child_counts),
                        children,
                        np.repeat(distance, child_counts),
                    )
                )


def _build_parent_level(level: _Level, first_child: np.ndarray) -> _Level:
    """Build a parent for each run of nodes and move their shared bits into it, updating ``level.mask`` in place."""
    shared_ones = np.bitwise_and.reduceat(level.pattern & level.mask, first_child)
    shared_zeros = np.bitwise_and.reduceat(~level.pattern & level.mask, first_child)
    child_counts = np.diff(first_child, append=len(level.mask))
    level.mask &= ~np.repeat(shared_ones | shared_zeros, child_counts)
    return _Level(
        shared_ones,
        shared_ones | shared_zeros,
        level.first_member[first_child],
        first_child,
        child_counts,
    )
