"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import rand

from wickline.llm.chats import ChatTemplate, format_chats

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("<", ">", ";")


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(1)
    chats = [
        [
            (("user", "assistant")[n % 2], rng.choice("aab"))
            for n in range(rng.randint(1, 7))
        ]
        for _ in range(120)
    ]
    rows = [
        (conv_id, turn * (1 + conv_id % 2), *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    expected = {
        chats.index(chat): "".join(f"<{role}>{text};" for role, text in chat)
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    rendered = defaultdict(str)
    for part in sorted(
        format_chats(
            spark.createDataFrame(rows, CHAT_LOG_SCHEMA), PLAIN_TEMPLATE, part_turns
        ).collect()
    ):
        assert (
            part.first_turn == rendered[part.conv_id].count(";")
            and part.n_turns <= part_turns
        )
        rendered[part.conv_id] += part.text
    assert rendered == expected


def test_turns_with_duplicate_or_null_numbers_are_split_into_parts(spark):
    roles = ("user", "assistant")
    rows = [
        (1, turn, roles[n % 2], f"{turn} {n}")
        for turn in (3, 4, None)
        for n in range(200)
    ]
    rows += [(1, 5, "user", "again")] * 300 + [(2, 0, "user", "only copies")] * 300
    log_df = spark.createDataFrame(rows, CHAT_LOG_SCHEMA)
    *parts, deduplicated_chat = sorted(
        format_chats(log_df, PLAIN_TEMPLATE, part_turns=20).collect()
    )

    def sort_key(row):
        _, turn, role, text = row
        return turn is None, turn, role, hashlib.sha256(text.encode()).digest()

    sorted_rows = sorted({row for row in rows if row[0] == 1}, key=sort_key)
    expected = [f"<{role}>{text};" for _, _, role, text in sorted_rows]
    assert sum(part.n_turns for part in parts) == len(expected) == 601
    for part in parts:
        assert part.n_turns <= 40
        assert part.text == "".join(expected[part.first_turn :][: part.n_turns])
    assert deduplicated_chat[:4] == (2, 0, 1, "<user>only copies;")


def test_trained_spans_cover_assistant_text_and_end_marker(spark):
    answer = "é" * 1_500_000
    turns = [
        ("user", "Hi 🙂"),
        ("assistant", "Hello"),
        ("user", "More"),
        ("assistant", answer),
    ]
    log_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], CHAT_LOG_SCHEMA
    )
    (chat,) = format_chats(log_df).collect()
    assert chat.text.startswith(
        "<|im_start|>user\nHi 🙂<|im_end|>\n<|im_start|>assistant\nHello"
    )
    span_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert span_texts == ["Hello<|im_end|>\n", f"{answer}<|im_end|>\n"]


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 5, "b", "tie"),
        (1, -2, "a", "x"),
    ]
    rows += [
        (1, -2, "a", "x"),
        (2, 0, "a", "x"),
        (3, 0, "", "ax"),
        (None, 0, "user", "stray"),
    ]
    colliding_columns = dict.fromkeys(
        ["chunk", "digest", "place", "first_turn", "end"], rand()
    )
    chats = format_chats(
        spark.createDataFrame(rows, CHAT_LOG_SCHEMA).withColumns(colliding_columns),
        PLAIN_TEMPLATE,
    ).collect()
    assert sorted(chat[:4] for chat in chats) == [
        (1, 0, 1, "<a>x;"),
        (1, 1, 2, "<b>tie;<unknown>;"),
        (1, 3, 1, "<user>last;"),
        (3, 0, 1, "<>ax;"),
    ]


def test_empty_log_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], CHAT_LOG_SCHEMA)).collect() == []
