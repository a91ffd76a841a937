"""The conversation trie against nodes counted one by one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comarca.llm.conversation_trie import prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string, id long, path string, key string, record string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    rows = []
    for node, own in members.items():
        below = [k for k in members if k[: len(node)] == node]
        leaves = sum(not children[k] for k in below)
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((own[0], len(node), parent, len(own), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented turns: many equal beginnings, copies, and one conversation far longer than the others."""
    pick = random.Random(5)
    turn = lambda: (pick.choice(["user", "bot", ""]), pick.choice(["", "hi", "yes", "é𝒳", "no way"]))
    found = {7 * i: [turn() for _ in range(pick.randrange(5))] for i in range(120)}
    found |= {1000 + i: [("user", "hi"), ("bot", "hello")] for i in range(60)}
    return found | {5: [("user", "hi")] * 70, 3: [("user", "hi")] * 40, 4: []}


def as_rows(spark, conversations):
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    empty = [None] * 4
    return spark.createDataFrame([(*r, *empty) for r in rows], SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("turns_per_task", [1 << 19, 60, 9])
def test_nodes_equal_plain_counts_however_they_are_dealt(spark, turns_per_task):
    conversations = made_up_conversations()
    turns, everyone = as_rows(spark, conversations)
    got = prefix_nodes(turns, everyone, turns_per_task).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == plain_nodes(conversations)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, None, "", "a"), (2, 1, "user", "b"), (3, 0, "", None), (3, 0, "", None), (None, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, *[None] * 4) for r in rows], SCHEMA)
    want = plain_nodes({1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b")], 3: [("", ""), ("", "")]})
    assert sorted(tuple(r) for r in prefix_nodes(turns).select(COLUMNS).collect()) == want
    assert prefix_nodes(turns.limit(0)).count() == 0
    alone = prefix_nodes(turns.limit(0), spark.createDataFrame([(8,), (8,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in alone] == [(8, 0, 1, 1)]


def test_ids_of_another_type(spark):
    turns = spark.createDataFrame([("b", 0, "user", "x"), ("a", 0, "user", "x"), ("a", 1, "bot", "y")], "conv_id string, turn int, role string, text string")
    got = prefix_nodes(turns).select("conv_id", "depth", "n_convs", "saved_tokens").orderBy(F.col("depth")).collect()
    assert [tuple(r) for r in got] == [("a", 0, 2, 1), ("a", 1, 2, 1), ("a", 2, 1, 0)]
