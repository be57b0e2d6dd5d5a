"""Openings of conversations against brute force; all chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventide.llm import conversation_trie
from eventide.llm.conversation_trie import conversation_openings

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def brute_force(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(
        (c[0], len(p), members[p[:-1]][0] if p else -1, len(c), children[p], leaves[p], saved[p], hashlib.sha256(",".join(str(x) for x in c if conversations[x] == p).encode()).hexdigest())
        for p, c in members.items()
    )


def openings(spark, conversations):
    rows = [(c, i, *turn, "x", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_openings(spark.createDataFrame(rows, SCHEMA), ids).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got)


@pytest.mark.parametrize("turns_held", [5, 200_000])
def test_equals_brute_force(spark, monkeypatch, turns_held):
    monkeypatch.setattr(conversation_trie, "TRIE_TURNS", turns_held)
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
    monkeypatch.setattr(conversation_trie, "MANY_CHILDREN", 2)
    draw = random.Random(turns_held)
    made = {}
    for c in range(400):
        start = made[draw.randrange(c)] if c and draw.random() < 0.8 else ()
        made[c] = start[: draw.randrange(len(start) + 1)] + tuple((draw.choice(["user", "assistant"]), draw.choice(["", "é", "yes", "no"])) for _ in range(draw.randrange(6)))
    made |= {1000 + i: made[7] for i in range(40)}
    assert openings(spark, made) == brute_force(made)


def test_long_conversations_that_part_late(spark):
    long = tuple(("user", str(i % 7)) for i in range(700))
    made = {5: long, 3: long[:650] + (("user", "other"),), 9: long[:650], 4: long + (("assistant", "x" * 100_000),), 8: ()}
    assert openings(spark, made) == brute_force(made)


def test_role_and_text_are_told_apart_and_nulls_are_empty(spark):
    rows = [(1, 0, "ab", "c", None, None), (2, 0, "a", "bc", None, None), (3, None, None, None, None, None), (3, 0, "a", "bc", None, None), (4, 0, "", "", None, None), (None, 0, "a", "b", None, None)]
    got = conversation_openings(spark.createDataFrame(rows, SCHEMA)).collect()
    made = {1: (("ab", "c"),), 2: (("a", "bc"),), 3: (("", ""), ("a", "bc")), 4: (("", ""),)}
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == brute_force(made)


def test_empty_table(spark):
    assert conversation_openings(spark.createDataFrame([], SCHEMA)).collect() == []
