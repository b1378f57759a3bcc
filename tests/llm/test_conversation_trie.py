"""The trie of conversations, against one built turn by turn. All chat turns are made up for the test."""

from __future__ import annotations

import random

import pytest

from rocznik.llm.conversation_trie import conversation_trie, turn_lists

SCHEMA = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>, depth INT, key STRING"


def conversations(seed: int, count: int, longest: int) -> list[tuple]:
    draw = random.Random(seed)
    made = [(i, [(draw.choice(["user", "assistant", None]), draw.choice(["hi", "żółw", "", None])) for _ in range(draw.randrange(longest))]) for i in range(count)]
    long = [("user", f"line {i}") for i in range(60)]
    return made + [(1000 + i, long[: 30 + i % 31]) for i in range(90)] + [(2000 + i, long) for i in range(40)]


def test_empty_and_turnless_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(3, None, 1, "x"), (2, [], 1, "x"), (2, [], 1, "x")]
    assert [tuple(r)[:7] for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()] == [(2, 0, None, 3, 0, 1, 0)]


def test_turns_are_listed_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (2, 1, "user", "x")]
    lists = turn_lists(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in lists.collect()} == {1: [("", "a"), ("user", ""), ("user", "c")], 2: [("user", "x")]}
