"""Tests for chat snapshot deduplication and ChatML rendering. All turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from scoreframe.llm.chats import format_chats
from tests.llm.corpus import get_executed_plan, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(spark, like_large_data):
    rng, chats = Random(4), defaultdict(list)
    for conv_id in range(400):
        roles = ["user", "assistant"] * 5
        turns = tuple((role, rng.choice("ab")) for role in roles[: rng.randint(1, 8)])
        chats[turns].append(conv_id)
    rows = [
        (conv_id, 2 * index + conv_id % 3, *turn)
        for turns, ids in chats.items()
        for conv_id in ids
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = [
        (ids[0], len(turns), len(ids), render_chatml(turns))
        for turns, ids in chats.items()
        if not any(other != turns and other[: len(turns)] == turns for other in chats)
    ]
    actual = format_chats(spark.createDataFrame(rows + rows[:50], SCHEMA))
    assert "LeftAnti" in get_executed_plan(
        actual
    ) and "Python" not in get_executed_plan(actual)
    actual = actual.select("conv_id", "n_turns", "n_copies", "text").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_nulls_ties_long_texts_and_assistant_spans(spark):
    long_answer = "😀 yes " * 200_000
    rows = [
        (1, 0, "user", "é?"),
        (1, 1, "assistant", long_answer),
        (1, 1, "user", None),
        (1, None, None, "first"),
        (1, 5, "assistant", ""),
        (None, 0, "user", "lost"),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "part", "digest", "prefix"
    )
    (chat,) = format_chats(turns).collect()
    assert chat.text.startswith(
        "<|im_start|>unknown\nfirst<|im_end|>\n<|im_start|>user\né?"
    )
    span_texts = [chat.text[span.start : span.end] for span in chat.assistant_spans]
    assert (chat.n_turns, span_texts) == (
        5,
        [long_answer + "<|im_end|>\n", "<|im_end|>\n"],
    )


def test_splits_long_conversation_across_rows(spark):
    rows = [
        (conv_id, i, "user", str(i))
        for conv_id, n in ((1, 9), (2, 10))
        for i in range(n)
    ]
    actual = format_chats(
        spark.createDataFrame(rows, SCHEMA), turns_per_row=4
    ).collect()
    assert sorted(row[:3] for row in actual) == [(2, 0, 4), (2, 1, 4), (2, 2, 2)]


@pytest.mark.parametrize("turn", [None, 7])
def test_splits_turns_with_same_number_across_rows(spark, turn):
    rows = [(1, turn, "user", str(i)) for i in range(10)] * 3
    actual = format_chats(
        spark.createDataFrame(rows, SCHEMA), turns_per_row=4
    ).collect()
    assert sorted(row[:3] for row in actual) == [(1, 0, 4), (1, 1, 4), (1, 2, 2)]


def test_sparse_turn_numbers_do_not_split_conversation(spark):
    rows = [(1, 10**i, "user", str(i)) for i in range(12)]
    (chat,) = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert chat.text == render_chatml(row[2:] for row in rows)


def test_deduplicates_snapshots_spanning_multiple_rows(spark):
    chats = ["abcdefghij"[:n] for n in range(1, 11)] + [
        "abcdefghij",
        "xbcdefgh",
        "efgh",
    ]
    rows = [
        (n, i, "user", text)
        for n, chat in enumerate(chats)
        for i, text in enumerate(chat)
    ]
    actual = format_chats(spark.createDataFrame(rows, SCHEMA), turns_per_row=4)
    texts = defaultdict(str)
    for row in actual.orderBy("part").collect():
        texts[row.conv_id, row.n_copies] += row.text
    expected = [(9, 2), (11, 1), (12, 1)]
    assert texts == {
        key: render_chatml(("user", text) for text in chats[key[0]]) for key in expected
    }


def test_empty_input(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
