"""Pack tokenized documents into training sequences without splitting documents that fit into one.

Only the lengths of the pieces are shuffled. They are hash-partitioned into partitions of bounded size,
so each has the corpus's length distribution, and each is packed by best-fit decreasing. Partitions that
reach a lower bound are provably optimal; the others exchange documents and are repacked.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, struct, xxhash64

from snapstrata.llm.batches import byte_ranges, run_starts
from snapstrata.llm.bin_packing import best_fit_decreasing, lower_bound, repack
from snapstrata.llm.byte_bpe import TOKEN_ID, BytePairTokenizer
from snapstrata.operators.ordered import explode_range, number_rows
from snapstrata.operators.stacking import union_all
from snapstrata.session import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "gap")
_SEQUENCES_PER_PARTITION = 1 << 32
_PAIRING_ROUNDS = 2


def tokenize_and_split(
    documents: DataFrame, tokenizer: BytePairTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter than ``capacity``. A null or empty text yields only
    ``end_id``, and invalid UTF-8 is replaced. Every row is treated as a document, even if its id is null
    or duplicated. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and
        ``ids`` as little-endian unsigned 32-bit integers.
    """
    end_token = np.array([end_id], TOKEN_ID).tobytes()
    id_size = TOKEN_ID.itemsize

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        all_ids, offsets = tokenizer.encode(batch["text"])
        pieces = []
        for row in range(len(batch)):
            ids = all_ids[offsets[row] : offsets[row + 1]].tobytes() + end_token
            for piece, end in enumerate(
                reversed(range(len(ids) // id_size, 0, -capacity))
            ):
                start = max(end - capacity, 0)
                pieces.append(
                    (
                        row,
                        piece,
                        start,
                        end - start,
                        ids[start * id_size : end * id_size],
                    )
                )
        row, piece, start, length, ids = zip(*pieces)
        columns = [
            batch["doc_id"].take(row),
            pa.array(piece, pa.int32()),
            *map(pa.array, (start, length, ids)),
        ]
        return pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids"]
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            tokenize_batch(batch[row_range])
            for batch in batches
            for row_range in byte_ranges(batch["text"])
        )

    return documents.selectExpr(
        "CAST(doc_id AS long)", "make_valid_utf8(text) AS text"
    ).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 30_000,
    exchanges: int | None = None,
) -> DataFrame:
    """Assign every row to a sequence. Raise ``ValueError`` unless every ``length`` is between 1 and ``capacity``.

    A partition whose sequence count exceeds its lower bound has an optimality gap. Such partitions are
    regrouped and repacked, and the result is kept only if it is better. The first two rounds merge them in
    pairs; later rounds reshuffle their sequences among them, so a task sees at most about
    ``4 * partition_size`` rows. This repeats until no gap remains, a reshuffle saves no sequences, or
    ``exchanges`` rounds have run. All columns are shuffled, so drop ``ids`` first and let
    ``assemble_sequences`` join them back. Duplicate rows are separate pieces, and the result does not
    depend on row order.

    Returns:
        The rows with ``sequence_id``, their contiguous ``offset`` in it, their final ``partition`` and its
        ``gap``, which is 0 if it is proven optimal. Input columns with these names are replaced.
    """
    pieces = materialize(
        pieces.drop(*_PLACEMENT_COLUMNS).select("length", struct("*").alias("row")),
        "pieces",
    )
    columns = pieces.columns
    count, valid_count = pieces.agg(
        F.count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < count:
        raise ValueError(
            f"{count - valid_count} pieces have no length from 1 to {capacity}"
        )
    schema = pieces.withColumns(
        {name: lit(None).cast("long") for name in _PLACEMENT_COLUMNS}
    ).schema

    def pack_partition(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("length", "ascending")]).select(
            columns
        )
        bins = best_fit_decreasing(table["length"].to_numpy(), capacity)
        return _with_placement(
            table,
            key[0].as_py() * _SEQUENCES_PER_PARTITION + bins,
            key[0].as_py(),
            capacity,
        )

    def repack_partition(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_ids = _repack_sequences(
            table["length"].to_numpy(), table["sequence_id"].to_numpy(), capacity
        )
        return _with_placement(
            table.select(columns), sequence_ids, key[0].as_py(), capacity
        )

    partitioned = _with_shuffle_key(pieces).withColumn(
        "partition", pmod("draw", lit(math.ceil(count / partition_size) or 1))
    )
    packed = materialize(
        partitioned.groupBy("partition").applyInArrow(pack_partition, schema), "packed"
    )
    optimal = []
    for iteration in itertools.islice(itertools.count(), exchanges):
        pending = packed.filter("gap > 0")
        if pending.isEmpty():
            break
        regrouped = (
            _merge_partition_pairs(pending)
            if iteration < _PAIRING_ROUNDS
            else _reshuffle_sequences(pending, iteration)
        )
        repacked = materialize(
            regrouped.groupBy("partition").applyInArrow(repack_partition, schema),
            "packed",
        )
        if (
            iteration >= _PAIRING_ROUNDS
            and repacked.filter("offset = 0").count()
            == pending.filter("offset = 0").count()
        ):
            break
        optimal.append(packed.filter("gap = 0"))
        packed = repacked
    return union_all([*optimal, packed]).select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` of each ``sequence_id`` and its pieces' start ``offsets``, for attention masks.

    The join key is ``(doc_id, piece)``, so document ids must be unique.
    """
    joined = placements.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )
    sequences = joined.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    )
    ids_expr = "reduce(parts.ids, X'', (a, b) -> a || b) AS ids"
    return sequences.selectExpr("sequence_id", ids_expr, "parts.offset AS offsets")


def _with_shuffle_key(pieces: DataFrame) -> DataFrame:
    """Add ``draw``, a row hash salted to differ between duplicates. Heavily duplicated rows are spread across tasks."""
    row_counts = pieces.groupBy("length", "row").count()
    duplicates = explode_range(row_counts, lit(2), col("count"), "repeat")
    occurrences = row_counts.withColumn("repeat", lit(1)).union(duplicates)
    return occurrences.select(
        "length", "row", xxhash64(col("row").cast("string"), "repeat").alias("draw")
    )


def _merge_partition_pairs(packed: DataFrame) -> DataFrame:
    """Merge consecutive partitions in pairs, keeping the lower id. Only one row per partition is sorted."""
    partitions = number_rows(
        packed.select("partition").distinct(), ["partition"], "number"
    )
    pairs = partitions.select(
        "partition",
        expr("min(partition) OVER (PARTITION BY (number - 1) DIV 2) AS pair"),
    )
    return (
        packed.join(pairs, "partition")
        .drop("partition")
        .withColumnRenamed("pair", "partition")
    )


def _reshuffle_sequences(packed: DataFrame, seed: int) -> DataFrame:
    """Redistribute whole sequences across the existing partitions by hash, preserving the average partition size."""
    partitions = number_rows(
        packed.select("partition").distinct(), ["partition"], "number"
    )
    partition_number = (
        pmod(xxhash64("sequence_id", lit(seed)), lit(partitions.count())) + 1
    )
    return (
        packed.drop("partition")
        .withColumn("number", partition_number)
        .join(partitions, "number")
        .drop("number")
    )


def _repack_sequences(
    lengths: np.ndarray, sequence_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Return each piece's sequence id after repacking the underfilled sequences or all of them, whichever saves more.

    The assignment is unchanged if neither reduces the sequence count.
    """
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    best_ids, max_saved = sequence_ids, 0
    for sequence_mask in (
        np.bincount(sequence_indices, lengths) < capacity,
        np.ones(len(unique_ids), bool),
    ):
        piece_mask = sequence_mask[sequence_indices]
        bins = repack(lengths[piece_mask], capacity)
        if (saved := sequence_mask.sum() - bins.max(initial=0) - 1) > max_saved:
            best_ids, max_saved = sequence_ids.copy(), saved
            best_ids[piece_mask] = unique_ids[sequence_mask][bins]
    return best_ids


def _with_placement(
    table: pa.Table, sequence_ids: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    order = np.argsort(sequence_ids, kind="stable")
    table = table.take(order)
    sequence_ids = sequence_ids[order]
    lengths = table["length"].to_numpy().astype(np.int64)
    sequence_starts = run_starts(sequence_ids)
    prefix_sums = np.cumsum(lengths) - lengths
    offsets = prefix_sums - np.repeat(
        prefix_sums[sequence_starts], np.diff(sequence_starts, append=len(table))
    )
    gap = len(sequence_starts) - lower_bound(lengths, capacity)
    for name, values in zip(
        _PLACEMENT_COLUMNS,
        (
            sequence_ids,
            offsets,
            np.full(len(table), partition),
            np.full(len(table), gap),
        ),
    ):
        table = table.append_column(name, pa.array(values))
    return table
