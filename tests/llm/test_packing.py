"""Tests for tokenizer parity, bin-packing lower bounds and lossless sequence packing."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapstrata.llm.bin_packing import best_fit_decreasing, lower_bound, repack
from snapstrata.llm.byte_bpe import DEFAULT_FILE, BytePairTokenizer
from snapstrata.llm.packing import assemble_sequences, tokenize_and_split, pack
from snapstrata.sources.literal import literal_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose
from tests.support import values

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "the",
    "'s",
    "é",
    "語",
    "12",
    "<",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.load()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def min_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:n], load + sizes[0], *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(sizes[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def sequence_lengths(packed):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_token_ids_match_tokenizers_library(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_heuristics(items):
    sizes = np.array(items)
    best_fit_loads, repacked_loads = (
        np.bincount(method(sizes, 30), sizes)
        for method in (best_fit_decreasing, repack)
    )
    assert max(*best_fit_loads, *repacked_loads) <= 30
    assert (
        sum(items) / 30
        <= lower_bound(sizes, 30)
        <= min_bin_count(items, 30)
        <= len(repacked_loads)
        <= len(best_fit_loads)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(100, 35), 100) == 50
    assert lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_documents_round_trip_whole_or_in_full_length_chunks(spark, tokenizer, ids_of):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, " the" * 63, " the" * 64, generate_prose(rng, 3000)]
    texts += [generate_prose(rng, rng.randint(1, 20)) for _ in range(150)]
    chunks = tokenize_and_split(
        make_documents(spark, texts).selectExpr("*", "1 AS length"),
        tokenizer,
        64,
        end_id=0,
    )
    packed = pack(chunks.drop("ids"), 64, partition_size=100)
    assert max(sequence_lengths(packed)) == 64

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed, chunks).collect()
    }
    restored = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(restored.values()) == [[*ids_of(text), 0] for text in texts]


def test_exchange_rounds_improve_on_best_fit_decreasing(spark):
    lengths = [51, 27, 26, 23, 23] * 120
    chunks = literal_rows(
        spark, [(length, "taken") for length in lengths], "length long, gap string"
    )
    chunks = chunks.selectExpr("*", "map('a', 1) AS draw", "0 AS pair", "0 AS row")
    baseline, repacked = (
        pack(chunks, 100, partition_size=150, exchanges=rounds) for rounds in (0, 2)
    )
    assert baseline.filter("gap = 0").isEmpty()
    assert sum(sequence_lengths(repacked)) == sum(lengths)
    assert len(sequence_lengths(repacked)) < 0.9 * len(sequence_lengths(baseline))


def test_exchange_rounds_run_until_convergence_with_bounded_partitions(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(340, 490), rng.randint(250, 330)) for _ in range(400)]
    lengths = [length for pair in pairs for length in (*pair, 1000 - sum(pair))]
    chunks = literal_rows(spark, list(enumerate(lengths)), "doc_id long, length long")
    two_rounds = pack(chunks, 1000, partition_size=50, exchanges=2)
    converged = pack(chunks, 1000, partition_size=50)
    assert values(converged, "doc_id", "length") == list(enumerate(lengths))
    assert max(sequence_lengths(converged)) <= 1000
    assert len(sequence_lengths(converged)) < len(sequence_lengths(two_rounds))
    assert (
        max(size for _, size in values(converged.groupBy("partition").count())) < 6 * 50
    )


def test_duplicate_rows_do_not_skew_partitions(spark):
    packed = pack(
        spark.range(25_000).selectExpr("10L AS length"), 100, partition_size=5000
    )
    sizes = [size for _, size in values(packed.groupBy("partition").count())]
    assert sum(sizes) == 25_000 and max(sizes) < 5500


def test_pack_with_null_ids_duplicates_empty_input_and_oversized_chunks(
    spark, tokenizer
):
    docs = literal_rows(
        spark, [(None, "a"), (1, None), (1, None)], "doc_id long, text string"
    )
    chunks = tokenize_and_split(docs, tokenizer, 8, end_id=0).drop("ids")
    assert values(pack(chunks, 8), "doc_id", "length", "sequence_id", "gap") == [
        (None, 2, 0, 0),
        *[(1, 1, 0, 0)] * 2,
    ]
    assert pack(chunks.limit(0), 8).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        pack(chunks, 1)
