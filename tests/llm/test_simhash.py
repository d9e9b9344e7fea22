"""Tests that SimHash fingerprints and connected components match a brute-force, all-pairs reference."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from snapstrata.llm.gray_index import GrayIndex, gray_rank
from snapstrata.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_components,
)
from snapstrata.sources.literal import literal_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose
from tests.support import values


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    codes = np.array(fingerprints, np.uint64)
    is_near = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(codes))
    while (
        (next_labels := np.where(is_near, labels, len(codes)).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels.tolist()


def generate_clustered_fingerprints(count):
    """Generate dense clusters, chains and near misses by flipping up to six bits of earlier fingerprints."""
    rng = random.Random(count)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(codes) < count:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return np.array(rng.sample(codes, count), np.uint64)


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("max_distance", [0, 4, 9])
def test_index_returns_each_near_pair_within_group_once(max_distance):
    codes = generate_clustered_fingerprints(1500)
    groups = np.arange(1500) % 3 * (np.arange(1500) < 700)
    blocks = GrayIndex(groups, codes.view(np.int64)).near_pairs(max_distance)
    actual = sorted(
        (min(pair), max(pair)) for left, right in blocks for pair in zip(left, right)
    )
    is_near = (np.bitwise_count(codes[:, None] ^ codes) <= max_distance) & (
        groups[:, None] == groups
    )
    assert actual == sorted(zip(*np.nonzero(np.triu(is_near, 1))))


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_prose(rng, 900) for _ in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 40_000),
        *originals,
        *(f"{text.upper()} more" for text in originals[:2]),
    ]
    texts += [f"{text} and a few more words" for text in originals] + originals[:3]
    expected = list(map(fingerprint_by_hand, texts))
    docs = make_documents(spark, texts).selectExpr(
        "*", "1 AS fingerprint", "2 AS component_id"
    )
    actual = values(
        near_duplicate_components(docs), "doc_id", "fingerprint", "component_id"
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == expected
    assert [component for *_, component in actual] == reference_components(expected, 4)
    assert len({component for *_, component in actual}) < len(set(expected))


def test_splitting_oversized_groups_preserves_components(spark):
    codes = generate_clustered_fingerprints(600)
    df = literal_rows(
        spark, enumerate(codes.view(np.int64).tolist()), "doc_id long, fingerprint long"
    )
    actual = values(
        fingerprint_components(df, max_distance=3, max_group=12),
        "doc_id",
        "component_id",
    )
    assert [component for _, component in actual] == reference_components(codes, 3)


def test_components_are_connected_by_fingerprint_regardless_of_id(spark):
    rows = [
        (1, 0b0),
        (5, 0b1),
        (5, 0xFF00),
        (6, 0xFF01),
        (None, 0b11),
        (9, 0b111),
        (None, 0xF0F0F0),
    ]
    components = fingerprint_components(
        literal_rows(spark, rows, "doc_id long, fingerprint long"), max_distance=1
    )
    expected = {0b0: 1, 0b1: 1, 0b11: 1, 0b111: 1, 0xFF00: 5, 0xFF01: 5, 0xF0F0F0: None}
    assert dict(values(components, "fingerprint", "component_id")) == expected


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    rows = [
        (3, "a b", "x"),
        (2, "A  B", "y"),
        (2, "A  B", "y"),
        (5, None, None),
        (6, "", "z"),
        (None, "c", "w"),
    ]
    docs = literal_rows(spark, rows, "doc_id long, text string, number string")
    deduplicated = drop_near_duplicates(docs.selectExpr("*", "map('a', 1) AS row"))
    assert values(deduplicated.filter("row.a = 1").drop("row")) == [
        (None, "c", "w"),
        (2, "A  B", "y"),
        (5, None, None),
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    rows = [
        (1, "a b"),
        (5, "a b"),
        (5, "c d"),
        (5, "C D"),
        (5, "e f"),
        (7, "e f"),
        (8, "a b"),
        (8, "c d"),
    ]
    rows += [(None, "a b"), (None, "g h"), (None, "G H"), (None, "i j")]
    deduplicated = drop_near_duplicates(
        literal_rows(spark, rows, "doc_id long, text string")
    )
    expected = [(None, "g h"), (None, "i j"), (1, "a b"), (5, "c d"), (5, "e f")]
    assert values(deduplicated.selectExpr("doc_id", "lower(text)")) == expected
