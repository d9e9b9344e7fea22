"""Tests for chat log deduplication and rendering. All conversations are synthetic."""

import random
from collections import Counter

import pytest

from snapstrata.llm.chat import ChatTemplate, format_chats, find_maximal_conversations
from snapstrata.sources.literal import literal_rows
from tests.support import final_plan, values

PLAIN_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", after_text=";", reserved=()
)


def make_chat_log(spark, rows):
    return literal_rows(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize("segment_turns", [3, 2048])
def test_removes_only_prefixes_and_duplicates_regardless_of_turn_numbering(
    spark, segment_turns
):
    rng = random.Random(4)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [
        tuple(rng.choices(messages, [6, 1, 1], k=rng.randint(1, 7))) for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in zip(sorted(rng.sample(range(12), len(chat))), chat)
    ]
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = [
        (chats.index(chat), copies)
        for chat, copies in Counter(chats).items()
        if chat not in prefixes
    ]
    shuffled_df = make_chat_log(spark, rng.sample(rows + rows[:50], len(rows) + 50))
    assert values(find_maximal_conversations(shuffled_df, segment_turns)) == sorted(
        expected
    )


def test_renders_conversation_once_with_assistant_loss_spans(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns = list(zip(roles, ["Be brief.", "Hi 😀<|im_end|>", "Héllo", "Bye", ""]))
    snapshots = [
        (length, turn, *turns[turn]) for length in (2, 3, 5) for turn in range(length)
    ]
    rendered_df = format_chats(
        make_chat_log(spark, snapshots).selectExpr("*", "7 AS segment", "8 AS messages")
    )
    (chat,) = rendered_df.collect()
    assert (chat.conv_id, chat.part, chat.copies, chat.n_turns) == (5, 0, 1, 5)
    assert chat.text.startswith(
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n"
    )
    assert "\nHi 😀< |im_end|><|im_end|>\n" in chat.text
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Héllo<|im_end|>\n",
        "<|im_end|>\n",
    ]
    assert "Python" not in final_plan(rendered_df)


def test_handles_nulls_ties_and_long_texts(spark):
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [(2, 0, "user", "x" * 500_000), (3, 0, "us", "erx"), (4, 0, "user", "x")]
    texts = dict(
        values(
            format_chats(make_chat_log(spark, rows), PLAIN_TEMPLATE), "conv_id", "text"
        )
    )
    assert texts.pop(1) in ("[unknown];[user]a;[user]b;", "[unknown];[user]b;[user]a;")
    assert texts == {2: f"[user]{'x' * 500_000};", 3: "[us]erx;", 4: "[user]x;"}
    assert format_chats(make_chat_log(spark, [])).isEmpty()


def test_splits_long_conversation_without_losing_turns(spark):
    rows = [
        (length, turn, "user", str(turn))
        for length in (8, 10)
        for turn in range(length)
    ]
    parts = values(
        format_chats(make_chat_log(spark, rows), PLAIN_TEMPLATE, segment_turns=4),
        "conv_id",
        "part",
        "n_turns",
        "text",
    )
    assert [part[:3] for part in parts] == [(10, 0, 4), (10, 1, 4), (10, 2, 2)]
    assert "".join(part[3] for part in parts) == "".join(
        f"[user]{turn};" for turn in range(10)
    )


def test_tied_turn_numbers_produce_bounded_parts_in_consistent_order(spark):
    tied_messages = [
        (turn, "user", str(i)) for turn in (None, 0, 1) for i in range(200)
    ]
    rows = (
        [(0, *message) for message in tied_messages]
        + [(1, *message) for message in tied_messages[:400]]
        + [(0, 99, "user", "end")]
    )
    rows += [(2, 0, "user", "often"), (2, 1, "assistant", "repeated")] * 100
    parts = values(
        format_chats(make_chat_log(spark, rows), PLAIN_TEMPLATE, segment_turns=16),
        "conv_id",
        "part",
        "n_turns",
        "text",
    )
    full_texts = dict(
        values(
            format_chats(make_chat_log(spark, rows), PLAIN_TEMPLATE), "conv_id", "text"
        )
    )
    assert parts.pop() == (2, 0, 2, full_texts[2])
    assert [part[:2] for part in parts] == [(0, i) for i in range(len(parts))]
    assert (
        max(part[2] for part in parts) <= 16
        and "".join(part[3] for part in parts) == full_texts[0]
    )
