"""Render chat logs as training text, dropping snapshots superseded by later turns.

A chat service that logs the full history with every request stores a conversation once per
exchange, so each snapshot is a prefix of the next. Prefix deduplication shuffles only digests, the
texts are shuffled once for rendering, and everything runs as Spark SQL expressions.

All functions take rows of ``(conv_id, turn, role, text)`` and ignore other columns:

- A null text is treated as empty and a null role as ``unknown``. Rows with a null ``conv_id`` are dropped.
- Turns are ordered by number, nulls first. Distinct messages with the same turn number are all
  kept, ordered by MD5 digest. Identical rows are deduplicated.
- Conversations are processed in segments of ``segment_turns`` turn numbers, so that no task holds
  all of a very long one. A segment with more than ``2 * segment_turns`` messages, for example due to
  a placeholder id, is split further by turn number and digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    length,
    lit,
    max_by,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from snapstrata.operators.joins import lookup_join
from snapstrata.session import materialize

SEGMENT_TURNS = 2048
_RANGE_KEY = ["conv_id", "range"]
_SEGMENT_KEY = ["conv_id", "segment"]
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a message; defaults to ChatML.

    Attributes:
        reserved: Control tokens. Occurrences in a role or text are escaped by inserting a space,
            so that a message cannot spoof another role.
        trained_role: The role whose messages the loss is computed on.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def head(self, role: Column) -> Column:
        """Render the role header that precedes a message's text."""
        return concat(lit(self.before_role), self._escaped(role), lit(self.after_role))

    def body(self, text: Column) -> Column:
        """Render a message's text followed by the end-of-message marker."""
        return concat(self._escaped(text), lit(self.after_text))

    def _escaped(self, text: Column) -> Column:
        for token in self.reserved:
            text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
        return text


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one, one row per segment.

    Returns:
        ``conv_id``; ``part``, zero-based; ``copies``, the number of identical conversations, of which
        only the one with the smallest id is kept; ``n_turns``; ``text``; and ``loss_spans``, the
        zero-based ``(start, end)`` code point offsets of the trained role's message bodies.
    """
    segmented_df = _with_segments(turns_df, segment_turns)
    hashed_df = _hash_segments(segmented_df)
    parts_df = lookup_join(
        hashed_df.select(*_SEGMENT_KEY, "part"),
        _drop_prefix_conversations(hashed_df),
        "conv_id",
        "inner",
    )
    deduplicated_df = _collect_messages(segmented_df, "role", "text").join(
        parts_df, _SEGMENT_KEY
    )

    def render_message(message: Column) -> Column:
        role, text = message["role"], message["text"]
        return struct(
            message["turn"].alias("turn"),
            _message_digest(role, text),
            template.head(role).alias("head"),
            template.body(text).alias("body"),
            (role == template.trained_role).alias("loss"),
        )

    return deduplicated_df.withColumn(
        "messages", sort_array(transform("messages", render_message))
    ).select(
        "conv_id",
        "part",
        "copies",
        size("messages").alias("n_turns"),
        expr(
            "array_join(transform(messages, message -> message.head || message.body), '')"
        ).alias("text"),
        _loss_spans(col("messages")).alias("loss_spans"),
    )


def find_maximal_conversations(
    turns_df: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return ``conv_id`` and ``copies`` for conversations whose roles and texts are not a prefix of a longer one."""
    return _drop_prefix_conversations(
        _hash_segments(_with_segments(turns_df, segment_turns))
    )


def _with_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Add ``digest`` and ``segment`` columns. Sorting by segment preserves message order."""
    df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"greatest(turn, 0) DIV {segment_turns} AS range",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    df = df.select("*", _message_digest(col("role"), col("text")))

    # Count rows first to avoid reading the text column, then count distinct messages only for skewed ranges.
    is_skewed = col("count") > 2 * segment_turns
    skewed_df = materialize(
        df.groupBy(_RANGE_KEY).count().filter(is_skewed), "large-ranges"
    )
    if not skewed_df.isEmpty():
        messages_df = (
            lookup_join(df, skewed_df, _RANGE_KEY, "inner")
            .select(*_RANGE_KEY, "turn", "digest")
            .distinct()
        )
        skewed_df = materialize(
            messages_df.groupBy(_RANGE_KEY).count().filter(is_skewed), "crowded-ranges"
        )
    bucket = expr(
        f"floor(double(conv(hex(substr(digest, 1, 6)), 16, 10)) / pow(2, 48) * count / {segment_turns})"
    )
    segment = struct(
        "range", when(is_skewed, col("turn")).alias("turn"), bucket.alias("cut")
    )
    return lookup_join(df, skewed_df, _RANGE_KEY).withColumn("segment", segment)


def _collect_messages(df: DataFrame, *fields: str) -> DataFrame:
    """Collect each segment's distinct ``messages`` as structs of ``turn`` and the given fields."""
    return df.groupBy(_SEGMENT_KEY).agg(
        collect_set(struct("turn", *fields)).alias("messages")
    )


def _message_digest(role: Column, text: Column) -> Column:
    return unhex(md5(concat_ws(":", length(role), concat(role, text)))).alias("digest")


def _hash_segments(df: DataFrame) -> DataFrame:
    """Compute each segment's ``part`` number and hash ``terms``.

    Each term is a 128-bit hash of a message and its position in the conversation. The rolling hash
    of a prefix is the XOR of its terms.
    """

    def hash_message(message: Column, index: Column) -> Column:
        position = col("earlier_turns") + index
        return struct(
            *(
                xxhash64(lit(half), position, message["digest"]).alias(half)
                for half in _HASH_HALVES
            )
        )

    digests_df = materialize(_collect_messages(df, "digest"), "turn-digests")
    indexed_df = _with_preceding_aggregates(
        digests_df, part=count("*"), earlier_turns=F.sum(size("messages"))
    )
    terms = transform(sort_array("messages"), hash_message)
    return materialize(
        indexed_df.select(*_SEGMENT_KEY, "part", terms.alias("terms")), "turn-hashes"
    )


def _with_preceding_aggregates(segments_df: DataFrame, **aggs: Column) -> DataFrame:
    """Add aggregates over each conversation's preceding segments. An unsplit range 0 skips the join and gets zeros."""
    window = (
        Window.partitionBy("conv_id")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates_df = segments_df.select(
        *_SEGMENT_KEY, *(agg.over(window).alias(name) for name, agg in aggs.items())
    )
    is_first_segment = expr("segment.range = 0 AND segment.cut IS NULL")
    later_df = segments_df.filter(~is_first_segment).join(aggregates_df, _SEGMENT_KEY)
    return (
        segments_df.filter(is_first_segment)
        .unionByName(later_df, allowMissingColumns=True)
        .fillna(0, list(aggs))
    )


def _drop_prefix_conversations(segments_df: DataFrame) -> DataFrame:
    def append_hash(acc: Column, term: Column) -> Column:
        last = element_at(acc, -1)
        return array_append(
            acc,
            struct(
                *(
                    last[half].bitwiseXOR(term[half]).alias(half)
                    for half in _HASH_HALVES
                )
            ),
        )

    xor_aggs = {
        half: expr(f"bit_xor(reduce(terms.{half}, 0L, (a, b) -> a ^ b))")
        for half in _HASH_HALVES
    }
    initial = array(struct(*_HASH_HALVES)).cast("array<struct<high: long, low: long>>")
    hashed_df = _with_preceding_aggregates(segments_df, **xor_aggs).withColumn(
        "prefixes", aggregate("terms", initial, append_hash)
    )

    full_hashes_df = hashed_df.groupBy("conv_id").agg(
        max_by(element_at("prefixes", -1), "segment").alias("prefix")
    )
    unique_df = full_hashes_df.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes_df = hashed_df.select(
        explode(F.slice("prefixes", 1, size("terms"))).alias("prefix")
    ).distinct()
    return unique_df.join(proper_prefixes_df, "prefix", "left_anti").drop("prefix")


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["end"] + length(message["head"])
        end = start + length(message["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("end"),
            when(message["loss"], updated_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(messages, initial, accumulate_spans)["spans"]
