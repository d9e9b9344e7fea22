"""Document quality scoring by ordinal regression on text composition features.

Features are normalized by word count, so long and short documents are scored alike. Besides the
words themselves, they capture surface form, which generalizes to other topics and languages.
"""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, when

from snapstrata.llm.ordinal import (
    OrdinalModel,
    TrainingConfig,
    expected_grade,
    fit_ordinal,
    hash_features,
    tail_probability,
)

TRAINING_CONFIG = TrainingConfig(lasso=0.02, ridge=0.002)
_LOWER = string.ascii_lowercase.encode() + bytes(range(128, 256))
_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SHAPES = bytes.maketrans(
    _LOWER + _UPPER + _DIGITS,
    b"a" * len(_LOWER) + b"A" * len(_UPPER) + b"0" * len(_DIGITS),
)


def train_quality(
    documents: DataFrame, ratings: DataFrame, training: TrainingConfig = TRAINING_CONFIG
) -> OrdinalModel:
    """Train a quality model on ``(doc_id, grade)`` ratings, where 0 is the lowest quality and higher is better."""
    return fit_ordinal(documents, ratings, composition_features, training)


def score_quality(
    documents: DataFrame, model: OrdinalModel, from_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Add quality scores for each row's full ``text``, replacing input columns with the same names.

    Rows are scored independently, so ids and duplicates have no effect. A null or blank text has grade 0.
    A model trained without ratings gives all other texts null scores and sets ``keep`` to true for them.

    Returns:
        The rows with ``grade_probabilities``, ``expected_grade``, ``quality_probability`` (of
        ``from_grade`` or higher), and ``keep``: whether that probability is at least ``cutoff``.
    """
    is_blank = ~coalesce(col("text").rlike(r"\S"), lit(False))
    probabilities = when(is_blank, create_map(lit(0), lit(1.0))).otherwise(
        model.probabilities(col("text"))
    )
    quality_probability = tail_probability(col("grade_probabilities"), from_grade)
    return documents.withColumn("grade_probabilities", probabilities).withColumns(
        {
            "expected_grade": expected_grade(col("grade_probabilities")),
            "quality_probability": quality_probability,
            "keep": coalesce(quality_probability >= cutoff, lit(True)),
        }
    )


def composition_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and values for words, word shapes, symbol runs, and word and line repetition.

    Each value is the square root of the feature's frequency relative to the word count.
    """
    raw = text.encode()
    words = raw.lower().split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    lines = list(filter(None, raw.splitlines()))
    repetition_counts = {
        b"words": sum(map(eq, words, words[1:])),
        b"lines": len(words) * (1 - sum(map(len, set(lines))) / sum(map(len, lines))),
    }
    feature_groups = (
        Counter(words),
        Counter(raw.translate(_SHAPES).split()),
        Counter(raw.translate(None, _LOWER + _UPPER + _DIGITS).split()),
        {name: count for name, count in repetition_counts.items() if count},
    )
    hashes = np.concatenate(
        [
            hash_features(counts) ^ group_id
            for group_id, counts in enumerate(feature_groups)
        ]
    )
    feature_counts = np.concatenate(
        [np.fromiter(counts.values(), float, len(counts)) for counts in feature_groups]
    )
    return hashes, np.sqrt(feature_counts / len(words))
