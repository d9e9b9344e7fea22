"""Helpers for building small, fully synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from snapstrata.sources.literal import literal_rows

WORDS = [
    "".join(syllables)
    for syllables in product(["ba", "ke", "mi", "nö", "ru", "st", "tá", "vo"], repeat=3)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "ÄÖ  ß\x0bnon\xa0breaking 😀\r\n\x00",
    "a" * 5000,
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        word + separator
        for word, separator in zip(rng.choices(WORDS, k=num_words), separators)
    ).strip()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return literal_rows(spark, enumerate(texts), "doc_id long, text string")
