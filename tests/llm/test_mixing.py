"""Tests for data mixing: weighted token budgets, shortfall redistribution and per-leaf sampling across epochs."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from snapstrata.llm.mixing import Mixture, allocate_leaf_budgets, mix
from snapstrata.sources.literal import literal_rows
from tests.support import final_plan, values

SUPPLY = {"web/en/a": 1000, "web/en/b": 50, "web/de/a": 1000, "books/en/c": 5000}
UNIFORM_MIXTURE = Mixture(weights={("*", "en"): 3})


def collect_budgets(spark, supply, mixture):
    supply_df = literal_rows(spark, supply, "path array<string>, supply long")
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(supply_df, mixture).collect()
    }


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"tokens": 160}, [30, 30, 20, 80]),
        ({"tokens": 800}, [250, 50, 100, 400]),
        ({"tokens": 800, "max_epochs": 2}, [200, 100, 100, 400]),
        ({"tokens": 3200}, [1000, 50, 550, 1600]),
        ({"tokens": 6000}, [1000, 50, 1000, 3950]),
        ({"share": 2.0}, [1000, 50, 1000, 5000]),
        ({"tokens": 7, "weights": {("books",): 0}}, [2, 1, 4, 0]),
    ],
    ids=[
        "plenty",
        "sibling source",
        "second epoch",
        "sibling language",
        "other domain",
        "too little",
        "rounding",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, changes, expected
):
    budgets = collect_budgets(
        spark,
        [(path.split("/"), tokens) for path, tokens in SUPPLY.items()],
        replace(UNIFORM_MIXTURE, **changes),
    )
    assert [budgets[tuple(path.split("/"))] for path in SUPPLY] == expected


def test_mix_samples_shortest_prefix_that_meets_each_leaf_budget(spark):
    rng = random.Random(9)
    sources = ["hot", "b", None]
    rows = [
        (
            n,
            "word " * rng.randint(1, 30),
            rng.choice(["en", "en", None]),
            *rng.choices(sources, [20, 3, 1]),
        )
        for n in range(1500)
    ]
    docs = literal_rows(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    mixture = Mixture(
        ("lang", "source"),
        {(None,): 0.5, ("*", "b"): 2},
        share=1.6,
        max_epochs=3,
        seed=11,
    )

    docs_by_leaf = defaultdict(list)
    sort_keys = array(
        *(
            xxhash64(lit(11), lit(epoch).cast("long"), xxhash64("doc_id"))
            for epoch in range(3)
        )
    )
    for row in docs.withColumn("draws", sort_keys).collect():
        docs_by_leaf[row.lang, row.source].append(
            (row.doc_id, len(row.text.split()), row.draws)
        )
    remaining = collect_budgets(
        spark,
        [
            (path, sum(doc[1] for doc in leaf_docs))
            for path, leaf_docs in docs_by_leaf.items()
        ],
        mixture,
    )
    expected = []
    for path, leaf_docs in docs_by_leaf.items():
        for epoch in range(3):
            for doc_id, tokens, _ in sorted(leaf_docs, key=lambda doc: doc[2][epoch]):
                expected += [(doc_id, epoch, tokens)] * (remaining[path] > 0)
                remaining[path] -= tokens

    mixed = mix(docs.repartition(5), mixture)
    assert values(mixed, "doc_id", "epoch", "tokens") == sorted(expected)
    assert set(Counter(doc_id for doc_id, *_ in expected).values()) == {1, 2, 3}
    assert "Python" not in final_plan(mixed)


def test_mix_preserves_columns_of_edge_case_rows(spark):
    rows = [
        (None, "a b", "s", "p", 9),
        (1, None, "s", "p", 9),
        *[(2, "c " * 100_000, "s", None, 9)] * 2,
    ]
    docs = literal_rows(
        spark, rows, "doc_id long, text string, source string, path string, epoch int"
    )
    mixed = mix(docs, Mixture(("source",)))
    assert mixed.columns == ["doc_id", "text", "source", "path", "tokens", "epoch"]
    assert values(mixed.drop("text", "source")) == [
        (None, "p", 2, 0),
        (1, "p", 0, 0),
        *[(2, None, 100_000, 0)] * 2,
    ]
    assert mix(docs.limit(0), Mixture(("source",))).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        Mixture(weights={("web",): -1})
