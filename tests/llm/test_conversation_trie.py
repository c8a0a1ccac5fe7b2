"""The prefix tree against a plain one, in one shard and in many."""

import hashlib
import random

import pytest

from opsframe.llm.conversation_trie import gather_turns, prefix_tree

CHATS = "conv_id long, turns array<struct<role string, text string>>, key string, n_convs int"


def plain_tree(chats):
    nodes = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        out.add((min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs), len(children),
                 sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                 sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_chats():
    """Invented chats: few distinct turns, so that openings and whole chats repeat."""
    draw = random.Random(5)
    words = [("user", "hi"), ("user", "hé ho"), ("assistant", ""), ("", "hi"), ("user1", ":x"), ("user", "1:x")]
    chats = {i: [draw.choice(words[:2 + i % 5]) for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))] for i in range(0, 300, 2)}
    chats.update({i: [("user", "hi"), ("assistant", "")] for i in range(1, 120, 2)})
    chats[7001] = [("user", "hi")] * 60
    return chats


@pytest.mark.parametrize("shard_turns", [1, 7, 50, 1 << 18])
def test_tree_equals_a_plain_one(spark, shard_turns):
    chats = made_up_chats()
    rows = [(c, t or None, "clashing", 3) for c, t in chats.items()]
    found = prefix_tree(spark.createDataFrame(rows, CHATS).repartition(5), shard_turns)
    assert {tuple(r) for r in found.collect()} == plain_tree(chats)


def test_no_conversations_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], CHATS)).count() == 0


def test_a_long_text_and_a_single_conversation(spark):
    text = "é" * 3_000_000
    rows = prefix_tree(spark.createDataFrame([(4, [("user", text)], "", 0)], CHATS)).orderBy("depth").collect()
    assert [(r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows] == [(4, 1, 1, 1, 0), (4, 1, 0, 1, 0)]


def test_turns_are_gathered_in_order_with_nulls_as_empty(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, "first"), (1, 2, "a", None), (2, 0, "a", "x")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {
        1: [("", "first"), ("a", ""), ("b", "z")], 2: [("a", "x")]}
