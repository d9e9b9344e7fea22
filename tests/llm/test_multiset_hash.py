"""Tests that multiset fingerprints are order-independent, count duplicates and support exact incremental updates."""

import hashlib

import pytest
from pyspark.sql.functions import col

from snapstrata.llm.multiset_hash import MultisetHash
from snapstrata.sources.literal import literal_rows
from tests.llm.corpus import make_documents
from tests.support import values

HASH = MultisetHash()


def lines(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def compute_fingerprints(spark, texts, hasher=HASH):
    return [
        bytes(value)
        for _, value in values(
            make_documents(spark, texts).withColumn("text", hasher.of(col("text")))
        )
    ]


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    fingerprints = compute_fingerprints(
        spark, ["a\nb\na", "b\n\na\na\n", "a\nb", "a\nb\nb", "a b a", None, "", "\n"]
    )
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        5,
    ]
    assert fingerprints[5] == bytes(2 * (64 + 128))


def test_lanes_are_sums_modulo_65536(spark):
    sums = [0] * 10
    for paragraph in lines(range(10_000)).encode().split(b"\n"):
        digest = hashlib.shake_128(paragraph).digest(5)
        signs = (2 * int(bit) - 1 for bit in f"{digest[4]:08b}")
        vector = [int.from_bytes(digest[:2]), int.from_bytes(digest[2:4]), *signs]
        sums = [(total + lane) % 2**16 for total, lane in zip(sums, vector)]
    assert compute_fingerprints(spark, [lines(range(10_000))], MultisetHash(2, 8)) == [
        b"".join(n.to_bytes(2) for n in sums)
    ]


def test_incremental_update_matches_full_recompute(spark):
    edited = lines([99, *range(7), *range(9, 50)])
    edits = [
        (lines(range(50)), lines([7, 8]), lines([99]), edited),
        ("a", "a", None, ""),
    ]
    df = literal_rows(
        spark, edits, "before string, deleted string, inserted string, after string"
    )
    before, deleted, inserted, after = (HASH.of(col(name)) for name in df.columns)
    updated = HASH.plus(HASH.minus(before, deleted), inserted)
    assert values(df.select((updated == after).alias("same"))) == [(True,)] * 2


def test_group_total_matches_fingerprint_of_concatenated_texts(spark):
    hasher = MultisetHash(4, 4)
    df = make_documents(spark, [*(lines([n, n % 7]) for n in range(200)), None])
    df = df.select(
        (col("doc_id") < 200).alias("filled"),
        hasher.of(col("text")).alias("fingerprint"),
    )
    concatenated = lines([*range(200), *(n % 7 for n in range(200))])
    totals = [bytes(total) for _, total in values(hasher.totals(df, ["filled"]))]
    assert totals == compute_fingerprints(spark, ["", concatenated], hasher)
    assert hasher.totals(df.limit(0), ["filled"]).isEmpty()


def test_likeness_estimates_jaccard_similarity(spark):
    pairs = [
        (shift, lines(range(100)), lines(range(shift, shift + 100)))
        for shift in (0, 1, 20, 50, 100)
    ]
    df = literal_rows(
        spark,
        [*pairs, (101, None, ""), (102, "a", None)],
        "shift int, a string, b string",
    )
    similarity = HASH.likeness(HASH.of(col("a")), HASH.of(col("b")))
    scores = [
        value for _, value in values(df.select("shift", similarity.alias("likeness")))
    ]
    assert scores[:5] == pytest.approx(
        [(100 - shift) / (100 + shift) for shift, *_ in pairs], abs=0.15
    )
    assert scores[0] == scores[5] == 1 > scores[1] and scores[6] == 0
