"""Ordinal regression on hashed text features, shared by the toxicity and quality operators.

Feature extraction and selection run on the executors over a bounded sample of rated documents, and only
the selected features are collected for fitting. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    map_filter,
    map_from_arrays,
    map_values,
    sqrt,
    transform_values,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from snapstrata.llm.batches import byte_ranges
from snapstrata.llm.cumulative_link import SparseMatrix, fit_cumulative_link, sigmoid
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.stacking import union_all
from snapstrata.session import materialize

Featurizer = Callable[[str], tuple[np.ndarray, np.ndarray]]
"""A function that maps a text to its feature hashes and feature values."""

MAX_GRADES = 32
_MIN_DOCUMENTS_PER_FEATURE = 2
# Features take several times the memory of their text.
_TEXT_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularization penalties for training.

    Attributes:
        max_rows: The maximum number of training examples. The sample is stratified with an equal quota
            per grade, selected by a hash of the id, and reweighted to the true grade frequencies.
        max_features: The maximum number of features to keep, ranked by correlation with the grade.
    """

    lasso: float
    ridge: float
    max_rows: int = 12_000
    max_features: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: shared ``weights`` for the sorted feature ``hashes``, and thresholds between adjacent ``grades``."""

    featurize: Featurizer
    grades: np.ndarray
    thresholds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def probabilities(self, text: Column) -> Column:
        """Return a grade-to-probability map, or null if the text has no features or there was no training data."""
        if not len(self.grades):
            return lit(None).cast("map<int, double>")

        @arrow_udf("array<double>")
        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = np.array(
                [self._score(value.as_py() or "") for value in texts], dtype=float
            )
            tail_probs = sigmoid(np.nan_to_num(scores)[:, None] - self.thresholds)
            grade_probs = np.abs(np.diff(tail_probs, axis=1, prepend=1, append=0))
            offsets = np.arange(len(texts) + 1) * len(self.grades)
            return pa.ListArray.from_arrays(
                offsets, grade_probs.ravel(), mask=pa.array(np.isnan(scores))
            )

        # Mark the UDF nondeterministic to prevent filter pushdown, which would score every text twice.
        return map_from_arrays(
            lit(self.grades.tolist()),
            predict_proba.asNondeterministic()(make_valid_utf8(text)),
        )

    def _score(self, text: str) -> float | None:
        hashes, values = self.featurize(text)
        if not len(hashes):
            return None
        if not len(self.hashes):
            return 0.0
        indices = self.hashes[:-1].searchsorted(hashes)
        return (values * (self.hashes[indices] == hashes)) @ self.weights[indices]


def fit_ordinal(
    documents: DataFrame,
    ratings: DataFrame,
    featurize: Featurizer,
    config: TrainingConfig,
) -> OrdinalModel:
    """Fit an ordinal model on ``(doc_id, text)`` and ``(doc_id, grade)``, with up to ``MAX_GRADES`` integer grades.

    Ratings are ignored if they contain a null, match no document, or refer to a text without features.
    Ratings and texts are deduplicated, but different grades for one text are all kept. If an id has several
    texts, one is chosen by hash, so duplicate ids cannot inflate the sample.
    """
    sample, grade_counts = _build_training_sample(documents, ratings, featurize, config)
    selected_hashes = _select_features(sample, config.max_features)
    is_selected = f"entry -> entry.hashes IN ({', '.join(f'{feature_hash}L' for feature_hash in selected_hashes) or 'NULL'})"
    examples = sample.selectExpr(
        "example",
        "grade",
        f"filter(arrays_zip(hashes, `values`), {is_selected}) AS entries",
    )
    examples = examples.toArrow().sort_by("example")

    row_indices = pc.list_parent_indices(examples["entries"]).to_numpy()
    hashes, values = (
        field.to_numpy() for field in pc.list_flatten(examples["entries"]).flatten()
    )
    features = SparseMatrix(
        row_indices,
        selected_hashes.searchsorted(hashes),
        values.astype(float),
        len(selected_hashes),
    )
    grades, ranks, sample_counts = np.unique(
        examples["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    population_counts = np.array([grade_counts[grade] for grade in grades])
    sample_weights = (
        population_counts / population_counts.sum() * len(ranks) / sample_counts
    )[ranks]
    weights, thresholds = fit_cumulative_link(
        features, ranks, sample_weights, config.lasso, config.ridge
    )
    return OrdinalModel(featurize, grades, thresholds, selected_hashes, weights)


def expected_grade(probabilities: Column) -> Column:
    """Return the expected grade from a grade-to-probability map."""
    return _sum_map_values(
        transform_values(probabilities, lambda grade, probability: grade * probability)
    )


def tail_probability(probabilities: Column, min_grade: int) -> Column:
    """Return the probability that the grade is at least ``min_grade``."""
    return _sum_map_values(
        map_filter(probabilities, lambda grade, _: grade >= min_grade)
    )


def hash_features(features: Collection[str | bytes]) -> np.ndarray:
    """Hash features to 64 bits, enough to avoid collisions that would give a rare word another's weight."""
    return np.fromiter(map(xxh3_64_intdigest, features), np.uint64, len(features)).view(
        np.int64
    )


def _sum_map_values(map_col: Column) -> Column:
    return aggregate(map_values(map_col), lit(0.0), lambda acc, x: acc + x)


def _build_training_sample(
    documents: DataFrame,
    ratings: DataFrame,
    featurize: Featurizer,
    config: TrainingConfig,
) -> tuple[DataFrame, dict[int, int]]:
    """Return a stratified sample of ``(example, grade, hashes, values)`` and the total rating count per grade."""

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = list(map(featurize, batch["text"].to_pylist()))
        hashes = pa.array([hashes for hashes, _ in features], pa.list_(pa.int64()))
        values = pa.array(
            [values.astype(np.float32) for _, values in features],
            pa.list_(pa.float32()),
        )
        return (
            batch.drop_columns("text")
            .append_column("hashes", hashes)
            .append_column("values", values)
        )

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                featurize_batch(batch[row_range])
                for row_range in byte_ranges(batch["text"], _TEXT_BYTES_PER_BATCH)
            )

    ratings = ratings.selectExpr("doc_id", "CAST(grade AS int)").dropna().distinct()
    ratings = materialize(
        ratings.join(documents.select("doc_id"), "doc_id", "left_semi"), "ratings"
    )
    grade_counts = dict(ratings.groupBy("grade").count().take(MAX_GRADES + 1))
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"the ratings have more than {MAX_GRADES} grades")
    sample_key = xxhash64(lit(config.seed), "doc_id")
    rows_per_grade = config.max_rows // max(len(grade_counts), 1)
    strata = (
        ratings.filter(col("grade") == grade).orderBy(sample_key).limit(rows_per_grade)
        for grade in grade_counts
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(union_all([ratings.limit(0), *strata])), "doc_id"
    )
    texts = first_row_per_group(texts.dropna(), ["doc_id", "grade"], xxhash64("text"))
    texts = texts.select(make_valid_utf8("text").alias("text"), "grade").distinct()
    examples = texts.select(xxhash64("text", "grade").alias("example"), "grade", "text")
    sample = examples.mapInArrow(
        featurize_partition,
        "example long, grade int, hashes array<long>, values array<float>",
    )
    return (
        materialize(sample, "training-sample").filter("size(hashes) > 0"),
        grade_counts,
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features that covary most with the grade, relative to their L2 norm."""
    mean_grade = sample.agg(avg("grade")).first()[0] or 0.0
    entries = sample.selectExpr("grade", "inline(arrays_zip(hashes, `values`))")
    value = col("values")
    relevance = F.abs(F.sum(value * (col("grade") - mean_grade))) / sqrt(
        F.sum(value * value)
    )
    feature_stats = entries.groupBy("hashes").agg(
        F.round(relevance, 6).alias("relevance"), count("*").alias("documents")
    )
    frequent_features = feature_stats.filter(
        col("documents") >= _MIN_DOCUMENTS_PER_FEATURE
    )
    top_features = frequent_features.orderBy(desc("relevance"), "hashes").take(
        max_features
    )
    return np.array(sorted(row["hashes"] for row in top_features), np.int64)
