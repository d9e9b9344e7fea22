"""Tests for ordinal regression parameter recovery and held-out scoring. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from snapstrata.llm.cumulative_link import SparseMatrix, fit_cumulative_link
from snapstrata.llm.ordinal import TrainingConfig
from snapstrata.llm.quality import score_quality, train_quality
from snapstrata.llm.toxicity import score_toxicity, train_toxicity, word_features
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose
from tests.support import final_plan, values

INSULTS = {1: ["grump", "dolty"], 2: ["snarfle", "blightx"], 3: ["zorgoth", "vexwrath"]}


def make_ratings(spark, rows):
    return literal_rows(spark, rows, "doc_id long, grade int")


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(5)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.5, 0.0, 0.4, 2.5])
    matrix = rng.normal(size=(20_000, 4)) * (rng.random((20_000, 4)) < 0.5)
    ranks = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=20_000))
    features = SparseMatrix(*np.nonzero(matrix), matrix[matrix != 0], 4)
    fitted_params = fit_cumulative_link(
        features, ranks, np.ones(20_000), lasso=0.01, ridge=0.01
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_predicts_held_out_severity_and_detects_toxicity_at_end_of_long_text(spark):
    rng = random.Random(6)
    grades = rng.choices(range(4), [5, 2, 2, 1], k=1000)
    texts = [
        f"{generate_prose(rng, 40)} {rng.choice(INSULTS.get(grade, ['']))}"
        for grade in grades
    ]
    long_text = generate_prose(rng, 50_000)
    docs_df = make_documents(
        spark, [*texts, f"{long_text} ZORGOTHS, vexwrath!", long_text, *EDGE_CASE_TEXTS]
    )
    ratings = [
        *enumerate(grades[:800]),
        (0, grades[0]),
        (1, None),
        (None, 3),
        (10**9, 3),
        (1002, 3),
    ]
    model = train_toxicity(
        docs_df,
        make_ratings(spark, ratings),
        TrainingConfig(lasso=0.3, ridge=0.01, max_rows=600),
    )
    assert list(model.grades) == [0, 1, 2, 3] and all(np.diff(model.thresholds) > 0)

    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 800").selectExpr("*", "'taken' AS is_toxic"), model
    )
    rows = scored_df.orderBy("doc_id").collect()
    assert [round(row.expected_severity) for row in rows[:200]] == grades[800:]
    assert [row.is_toxic for row in rows[200:]] == [
        True,
        *[False] * (1 + len(EDGE_CASE_TEXTS)),
    ]
    assert all(
        sum(row.severity_probabilities.values()) == pytest.approx(1) for row in rows
    )
    assert final_plan(scored_df.filter("is_toxic")).count("ArrowEvalPython") == 1


def test_inflections_share_stem_features_and_length_normalization_is_capped():
    def get_weights(text):
        return dict(zip(*word_features(text)))

    base_weights = get_weights("Zörgoth")
    assert len(base_weights.keys() & get_weights("zörgothing").keys()) == 5
    assert len(base_weights.keys() & get_weights("zörb").keys()) == 1
    assert not base_weights.keys() & get_weights(
        "özrgoth zö"
    ).keys() and not get_weights("?!")

    term = next(iter(base_weights))
    short_weight, long_weight, longest_weight = (
        get_weights("zörgoth" + " word" * count)[term] for count in (20, 2_000, 200_000)
    )
    assert short_weight > long_weight == longest_weight > short_weight / 4
    assert (
        short_weight
        < get_weights("zörgoth zörgoth" + " word" * 19)[term]
        < 2 * short_weight
    )


def test_expected_grades_and_tail_probabilities_track_noise_ratio(spark):
    rng = random.Random(7)
    grades = rng.choices(range(4), k=800)
    noise_ratios = {0: 0.9, 1: 0.45, 2: 0.12, 3: 0}
    texts = [
        " ".join(
            word + "###" * (rng.random() < noise_ratios[grade])
            for word in generate_prose(rng, 150).split()
        )
        for grade in grades
    ]
    docs_df = make_documents(spark, [*texts, generate_prose(rng, 50_000), None, " \n"])
    model = train_quality(docs_df, make_ratings(spark, enumerate(grades[:600])))
    rows = (
        score_quality(docs_df.filter("doc_id >= 600"), model, from_grade=2)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        np.mean(
            [abs(row.expected_grade - grade) for row, grade in zip(rows, grades[600:])]
        )
        < 0.1
    )
    assert (
        np.mean([row.keep == (grade >= 2) for row, grade in zip(rows, grades[600:])])
        > 0.98
    )
    assert [(round(row.expected_grade), row.keep) for row in rows[200:]] == [
        (3, True),
        (0, False),
        (0, False),
    ]


@pytest.mark.parametrize(
    ("train", "score", "label", "verdict", "floor"),
    [
        (train_toxicity, score_toxicity, "toxic", "is_toxic", 0.98),
        (train_quality, score_quality, "quality", "keep", 0.99),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy_on_sample_labels(
    spark, large_dir, train, score, label, verdict, floor
):
    docs_df = read_table(spark, large_dir, "documents")
    labels_df = read_table(spark, large_dir, "labels").selectExpr(
        "doc_id", f"{label} AS grade"
    )
    scored_df = score(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"),
        train(docs_df, labels_df.filter("doc_id % 4 > 0")),
    )
    assert scored_df.selectExpr(f"avg(int(int({verdict}) = grade))").first()[0] >= floor


def test_training_samples_one_text_per_doc_id(spark):
    rows = [(0, f"crowd {i}") for i in range(500)] + [(1, "ok 1"), (2, "ok 2")]
    docs_df = literal_rows(spark, rows, "doc_id long, text string")
    model = train_toxicity(docs_df, make_ratings(spark, [(0, 1), (1, 0), (2, 0)]))
    assert list(model.hashes) == list(word_features("ok")[0])


def test_untrained_model_accepts_nonempty_text_and_single_grade_model_predicts_constant(
    spark,
):
    docs_df = make_documents(spark, ["some words", "some words", None])
    empty_ratings_df = make_ratings(spark, [])
    assert (
        values(
            score_toxicity(docs_df, train_toxicity(docs_df, empty_ratings_df)),
            "is_toxic",
        )
        == [(False,)] * 3
    )
    unrated_df = score_quality(
        docs_df, train_quality(docs_df.limit(0), make_ratings(spark, [(0, 1)]))
    )
    assert values(unrated_df, "doc_id", "expected_grade", "keep") == [
        (0, None, True),
        (1, None, True),
        (2, 0, False),
    ]
    constant_model = train_quality(docs_df, make_ratings(spark, [(0, 4)]))
    assert values(score_quality(docs_df, constant_model), "expected_grade") == [
        (0,),
        (4,),
        (4,),
    ]
    assert score_quality(docs_df.limit(0), constant_model).isEmpty()
