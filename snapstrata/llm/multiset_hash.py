"""Homomorphic fingerprints that treat text as a multiset of paragraphs and support addition and subtraction.

Each paragraph is hashed to a wide vector of 16-bit lanes, and a fingerprint is the sum of those
vectors modulo 2^16 (LtHash: Bellare and Micciancio, 1997; Lewi et al., 2019). As a result, paragraph
order is irrelevant, an edit only rehashes the affected paragraphs, and a source's fingerprint is the
sum of its document fingerprints.

The leading lanes are uniformly distributed and determine equality. Each paragraph contributes +1 or -1
to the remaining lanes, whose sums form a sketch for estimating the overlap of two multisets.

A paragraph is a non-empty line, compared byte for byte. Null text is treated as empty and hashes to zero;
a null fingerprint is also treated as zero. The column expressions preserve duplicate rows and read no other columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    conv,
    lit,
    lpad,
    substring,
    unhex,
)

_LANE_DTYPE = np.dtype(">u2")
_PARAGRAPHS_PER_STEP = 4096


@dataclass(frozen=True)
class MultisetHash:
    """A multiset hash with configurable lane counts. Use 1024 ``exact_lanes`` to resist collision attacks."""

    exact_lanes: int = 64
    sketch_lanes: int = 128

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of ``text``, encoded as two bytes per lane."""

        @arrow_udf("binary")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._sum_of_paragraphs(value.as_py() or b"") for value in texts],
                pa.binary(),
            )

        return compute_fingerprints(text.cast("binary"))

    def plus(self, fingerprint: Column, inserted: Column) -> Column:
        """Add the fingerprint of the ``inserted`` paragraphs, regardless of where they were inserted."""
        return self._combined(np.add, fingerprint, inserted)

    def minus(self, fingerprint: Column, deleted: Column) -> Column:
        """Subtract the fingerprint of the ``deleted`` paragraphs."""
        return self._combined(np.subtract, fingerprint, deleted)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of paragraphs two texts share, from 0 to 1. Only equal fingerprints score 1.

        Uses the Tanimoto coefficient of the sketches, with an error of about ``0.5 / sqrt(sketch_lanes)``.
        """

        @arrow_udf("double")
        def estimate_similarity(
            left_batch: pa.Array, right_batch: pa.Array
        ) -> pa.Array:
            left_batch, right_batch = self._lanes(left_batch), self._lanes(right_batch)
            a, b = (
                lanes[:, self.exact_lanes :].astype(np.int16).astype(float)
                for lanes in (left_batch, right_batch)
            )
            dot = np.einsum("ij,ij->i", a, b)
            squared_dist = np.einsum("ij,ij->i", a - b, a - b)
            dot = np.maximum(dot, 0)
            return pa.array(
                np.where(
                    (left_batch == right_batch).all(axis=1),
                    1.0,
                    dot / (dot + np.maximum(squared_dist, 1)),
                )
            )

        return estimate_similarity(left, right)

    def totals(
        self, df: DataFrame, keys: Sequence[str], column: str = "fingerprint"
    ) -> DataFrame:
        """Sum the fingerprints in ``column`` per group, with partial aggregation before the shuffle."""
        lanes = range(self.exact_lanes + self.sketch_lanes)
        values = (
            conv(F.hex(substring(column, 2 * lane + 1, 2)), 16, 10).cast("long")
            for lane in lanes
        )
        sums = (
            lpad(F.hex(coalesce(F.sum(value), lit(0)) % (1 << 16)), 4, "0")
            for value in values
        )
        return df.groupBy(*keys).agg(unhex(concat(*sums)).alias(column))

    def _sum_of_paragraphs(self, text: bytes) -> bytes:
        exact_bytes = _LANE_DTYPE.itemsize * self.exact_lanes
        digest_size = exact_bytes + _LANE_DTYPE.itemsize * -(-self.sketch_lanes // 16)
        lane_sums = np.zeros(self.exact_lanes + self.sketch_lanes, np.uint16)
        for paragraphs in batched(
            filter(None, text.split(b"\n")), _PARAGRAPHS_PER_STEP
        ):
            digests = b"".join(
                [shake_128(paragraph).digest(digest_size) for paragraph in paragraphs]
            )
            digests = np.frombuffer(digests, np.uint8).reshape(-1, digest_size)
            bit_counts = np.unpackbits(
                digests[:, exact_bytes:], axis=1, count=self.sketch_lanes
            ).sum(axis=0, dtype=np.uint16)
            lane_sums[: self.exact_lanes] += (
                digests[:, :exact_bytes].view(_LANE_DTYPE).sum(axis=0, dtype=np.uint16)
            )
            lane_sums[self.exact_lanes :] += 2 * bit_counts - len(paragraphs)
        return lane_sums.astype(_LANE_DTYPE).tobytes()

    def _combined(self, operation: Callable, left: Column, right: Column) -> Column:
        @arrow_udf("binary")
        def combine_fingerprints(
            left_batch: pa.Array, right_batch: pa.Array
        ) -> pa.Array:
            lanes = operation(self._lanes(left_batch), self._lanes(right_batch)).astype(
                _LANE_DTYPE
            )
            return pa.array([row.tobytes() for row in lanes], pa.binary())

        return combine_fingerprints(left, right)

    def _lanes(self, fingerprints: pa.Array) -> np.ndarray:
        num_lanes = self.exact_lanes + self.sketch_lanes
        buffer = b"".join(
            fingerprints.fill_null(bytes(num_lanes * _LANE_DTYPE.itemsize)).to_pylist()
        )
        return np.frombuffer(buffer, _LANE_DTYPE).reshape(len(fingerprints), num_lanes)
