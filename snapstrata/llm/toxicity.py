"""Document toxicity scoring by ordinal regression on bag-of-words features.

Terms are weighted as in BM25 (Robertson and Zaragoza, 2009): term frequency saturates, and a single
occurrence counts less in a long text than in a short one. Length normalization is capped, so padding
cannot hide abusive content. The lasso penalty yields a sparse model, essentially a learned weighted
lexicon in whatever languages the ratings cover.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from snapstrata.llm.ordinal import (
    OrdinalModel,
    TrainingConfig,
    expected_grade,
    fit_ordinal,
    hash_features,
    tail_probability,
)

TRAINING_CONFIG = TrainingConfig(lasso=0.3, ridge=0.01)
_WORD = re.compile(r"\w+")
_SHORTEST_STEM, _LONGEST_STEM = 3, 7
_POSITION_MULTIPLIERS = (
    hash_features([f"letter {position}" for position in range(_LONGEST_STEM)]) | 1
)
# BM25's k1, b and average document length, and the multiple of that length at which normalization is capped.
_SATURATION = 2.0
_LENGTH_WEIGHT = 0.5
_USUAL_WORDS = 200
_MAX_RELATIVE_LENGTH = 5


def train_toxicity(
    documents: DataFrame,
    severities: DataFrame,
    training: TrainingConfig = TRAINING_CONFIG,
) -> OrdinalModel:
    """Train a toxicity model on ``(doc_id, grade)`` ratings, where 0 is non-toxic and higher is more severe."""
    return fit_ordinal(documents, severities, word_features, training)


def score_toxicity(
    documents: DataFrame, model: OrdinalModel, from_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Add toxicity scores for each row's full ``text``, replacing input columns with the same names.

    Rows are scored independently, so ids and duplicates have no effect. A null text or one without words
    has grade 0 (non-toxic), as does every text if the model was trained without ratings.

    Returns:
        The rows with ``severity_probabilities`` by grade, ``expected_severity``, ``toxic_probability``
        (of ``from_grade`` or higher), and ``is_toxic``: whether that probability is at least ``cutoff``.
    """
    probabilities = coalesce(
        model.probabilities(col("text")), create_map(lit(0), lit(1.0))
    )
    toxic_probability = tail_probability(col("severity_probabilities"), from_grade)
    return documents.withColumn("severity_probabilities", probabilities).withColumns(
        {
            "expected_severity": expected_grade(col("severity_probabilities")),
            "toxic_probability": toxic_probability,
            "is_toxic": toxic_probability >= cutoff,
        }
    )


def word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and BM25 weights of lowercased words and their prefixes, which generalize to unseen inflections."""
    words = Counter(_WORD.findall(text.lower()))
    word_counts = np.fromiter(words.values(), float, len(words))
    prefix_hashes, word_indices = _hash_word_prefixes(list(words))
    hashes, term_indices = np.unique(
        np.concatenate([hash_features(words), prefix_hashes]), return_inverse=True
    )
    term_counts = np.bincount(
        term_indices, np.concatenate([word_counts, word_counts[word_indices]])
    )
    length_norm = 1 + _LENGTH_WEIGHT * (
        min(word_counts.sum() / _USUAL_WORDS, _MAX_RELATIVE_LENGTH) - 1
    )
    return hashes, term_counts * (_SATURATION + 1) / (
        term_counts + _SATURATION * length_norm
    )


def _hash_word_prefixes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix's hash and word index. Uses several prefix lengths, as no single one suits all languages."""
    code_points = (
        np.array(words, f"U{_LONGEST_STEM}").view(np.uint32).reshape(-1, _LONGEST_STEM)
    )
    prefix_hashes = np.cumsum(code_points * _POSITION_MULTIPLIERS, axis=1)[
        :, _SHORTEST_STEM - 1 :
    ]
    word_indices, prefix_indices = np.nonzero(code_points[:, _SHORTEST_STEM - 1 :])
    return prefix_hashes[word_indices, prefix_indices], word_indices
