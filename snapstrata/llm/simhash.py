"""Near-duplicate detection by SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated and bucketed into candidate
groups of bounded size such that every near-duplicate pair shares a group. Each group is searched
with a Gray-order index. Tasks return a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    some,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from snapstrata.llm.batches import rebatch_by_key
from snapstrata.llm.gray_index import GrayIndex
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.graph import connected_components
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.stacking import union_all
from snapstrata.session import materialize

HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is
    a single shingle; a null text or one without words has fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_group: int = 8192,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``root`` and ``component_id`` for every row of ``(doc_id, text)``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts are matched like any other.
    Other columns are ignored. See ``fingerprint_components`` for null and duplicate ids.
    """
    fingerprints = documents.select(
        "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
    )
    return fingerprint_components(
        materialize(fingerprints, "fingerprints"), max_distance, max_group
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 4, max_group: int = 8192
) -> DataFrame:
    """Add ``root`` and ``component_id`` to rows of ``(doc_id, fingerprint)``, using exact connected components.

    ``max_group`` limits the fingerprints per index tree and has no effect on the result. Duplicate rows
    are preserved. Edges depend only on fingerprints, not ids: a duplicate id may label several components,
    and a component with only null ids has a null ``component_id``. ``root``, the minimum fingerprint, always
    identifies a component uniquely.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    distinct = materialize(distinct, "distinct-fingerprints")
    grouped = (
        _build_candidate_groups(distinct, max_distance, max_group)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    edges = grouped.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), "high long, low long"
    )
    roots = connected_components(edges).withColumnRenamed("high", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("low", "fingerprint")
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = lookup_join(
        members.select("fingerprint", "root"), component_ids, "root"
    )
    return lookup_join(
        fingerprints.select("doc_id", "fingerprint"), components, "fingerprint"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, with all its columns.

    Rows with a unique id are filtered by id alone. Rows that share an id are fingerprinted again, so
    that each is matched to a component by its own text, and a row hash breaks their ties. Null ids
    sort last.
    """
    is_canonical = expr("doc_id <=> component_id")
    components = materialize(
        near_duplicate_components(documents, shingle_words, max_distance), "components"
    )
    id_stats = components.groupBy(col("doc_id").alias("id")).agg(
        count("*").alias("rows"), some(is_canonical).alias("leads")
    )
    ids_to_dedup = materialize(
        id_stats.filter("rows > 1 OR NOT leads"), "contested-ids"
    )

    rows = documents.select("doc_id", struct("*").alias("row"))
    id_matches = expr("doc_id <=> id")
    shared_id_rows = rows.join(ids_to_dedup.filter("leads"), id_matches, "left_semi")
    shared_id_rows = shared_id_rows.withColumn(
        "fingerprint", simhash(col("row.text"), shingle_words)
    )
    component_lookup = components.filter(is_canonical).drop("doc_id").distinct()
    candidates = lookup_join(
        shared_id_rows, component_lookup, "fingerprint", "inner"
    ).filter(is_canonical)
    canonical_rows = first_row_per_group(
        candidates, ["root"], xxhash64(col("row").cast("string"))
    )
    return (
        rows.join(ids_to_dedup, id_matches, "left_anti")
        .select("row.*")
        .union(canonical_rows.select("row.*"))
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(words) - shingle_size + 1,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_candidate_groups(
    distinct_fingerprints: DataFrame, max_distance: int, max_group: int
) -> DataFrame:
    """Replicate fingerprints into groups of at most ``max_group``, so that every near-duplicate pair shares a group.

    If the bits that vary in a group are split into ``max_distance + 1`` blocks, two near-duplicates agree on
    a whole block (pigeonhole principle). So an oversized group can be split into one group per block and
    value, until all are small enough.
    """
    num_blocks = max_distance + 1
    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    members = distinct_fingerprints.withColumns(
        {"group": lit(0), "masks": lit(initial_masks.view(np.int64))}
    )
    finalized = []
    while True:
        members = members.withColumn("mask", explode("masks")).selectExpr(
            "xxhash64(`group`, mask, fingerprint & mask) AS `group`", "fingerprint"
        )
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)")
        group_stats = members.groupBy("group").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = group_stats.filter(
            (col("size") > max_group) & (bit_count("varying") >= num_blocks)
        )
        oversized = materialize(
            oversized.select(
                "group", _split_bit_mask("varying", num_blocks).alias("masks")
            ),
            "crowded",
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        members = materialize(lookup_join(members, oversized, "group"), "groups")
        finalized.append(members.filter("masks IS NULL").drop("masks"))
        members = members.filter("masks IS NOT NULL")


def _split_bit_mask(mask_col: str, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask_col`` round-robin across an array of ``num_blocks`` masks."""
    bits_expr = f"filter(transform(sequence(0, 63), place -> {mask_col} & shiftleft(1L, place)), bit -> bit != 0)"
    mask_expr = f"aggregate(filter({bits_expr}, (bit, turn) -> turn % {num_blocks} = block), 0L, (mask, bit) -> mask | bit)"
    return expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask_expr})")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each fingerprint to the minimum of its connected component within each batch of groups."""
    for table in rebatch_by_key(batches, "group"):
        nodes, node_indices = np.unique(
            table["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        index = GrayIndex(table["group"].to_numpy(), table["fingerprint"].to_numpy())
        for left, right in index.near_pairs(max_distance):
            roots = _union_components(roots, node_indices[left], node_indices[right])
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[roots][is_non_root]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return each node's root, its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
