"""Bin packing within a single task: best-fit decreasing, and a lower bound that can prove optimality."""

from __future__ import annotations

import numpy as np

_ROUNDING_STEPS = 12
_THRESHOLDS = 256


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items largest first into the fullest bin that fits them."""
    bins_by_remaining: list[list[int]] = [[] for _ in range(capacity + 1)]
    remaining_mask = num_bins = (
        0  # Bit r of remaining_mask is set while some bin has remaining capacity r
    )
    order = np.argsort(-sizes, kind="stable")
    assignments = []
    for size in sizes[order].tolist():
        if fit_mask := remaining_mask >> size:
            remaining = size + (fit_mask & -fit_mask).bit_length() - 1
            assignments.append(bins_by_remaining[remaining].pop())
            if not bins_by_remaining[remaining]:
                remaining_mask ^= 1 << remaining
        else:
            remaining, num_bins = capacity, num_bins + 1
            assignments.append(num_bins - 1)
        bins_by_remaining[remaining - size].append(assignments[-1])
        remaining_mask |= 1 << (remaining - size)
    bins = np.empty(len(sizes), np.int64)
    bins[order] = assignments
    return bins


def repack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Run best-fit decreasing on the items and on exact-fit bundles, and return the packing with fewer bins."""
    _, bundle_ids = np.unique(
        _find_exact_fit_bundles(sizes, capacity), return_inverse=True
    )
    bundled_bins = best_fit_decreasing(
        np.bincount(bundle_ids, sizes).astype(np.int64), capacity
    )[bundle_ids]
    return min(
        best_fit_decreasing(sizes, capacity),
        bundled_bins,
        key=lambda bins: bins.max(initial=0),
    )


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function maps sizes so that any set of items that fits in a bin still fits, so the
    mapped total also gives a bound. This takes the best composition of the two families of Fekete and
    Schepers (2001): ignoring items below a threshold while their complements count as full bins, and
    rounding down to multiples of 1/k.
    """
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    thresholds = np.unique(np.linspace(0, capacity // 2, _THRESHOLDS).astype(np.int64))[
        :, None
    ]
    mapped = np.where(
        unique_sizes > capacity - thresholds,
        capacity,
        np.where(unique_sizes < thresholds, 0, unique_sizes),
    )
    bounds = [-(-(mapped @ counts).max() // capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod(mapped * (k + 1), capacity)
        rounded = np.where(remainder == 0, mapped * k, quotient * capacity)
        bounds.append(-(-(rounded @ counts).max() // (capacity * k)))
    return int(max(bounds))


def _find_exact_fit_bundles(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Map each item to the index of the largest item in its bundle.

    Items are processed largest first and, where possible, bundled with one or two others to fill a bin exactly.
    """
    available_by_size: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item, size in enumerate(sizes.tolist()):
        available_by_size[size].append(item)
    size_counts = np.bincount(sizes, minlength=capacity + 1)
    bundle_ids = np.arange(len(sizes))
    for size in range(capacity - 1, capacity // 3, -1):
        remaining = capacity - size
        while available_by_size[size]:
            item = available_by_size[size].pop()
            size_counts[size] -= 1
            complements = (
                [remaining]
                if size_counts[remaining]
                else _find_most_common_pair(size_counts[: remaining + 1])
            )
            for complement in complements:
                bundle_ids[available_by_size[complement].pop()] = item
                size_counts[complement] -= 1
    return bundle_ids


def _find_most_common_pair(size_counts: np.ndarray) -> list[int]:
    """Return the most common pair of available sizes that sum to ``len(size_counts) - 1``, or an empty list."""
    target = len(size_counts) - 1
    pair_counts = np.minimum(size_counts, size_counts[::-1])
    if target % 2 == 0:
        pair_counts[target // 2] //= 2
    first_size = int(pair_counts.argmax())
    return [first_size, target - first_size] if pair_counts[first_size] else []
