"""The conversation trie against prefixes counted in plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from centroidal.llm.conversation_trie import conversation_trie
from centroidal.llm.double_array import DoubleArrayTrie

TURN = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected_nodes(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = len(node) and (len(members[node]) - 1) * len(node[-1][1])
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + own
        if node:
            for total, more in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                total[node[:-1]] = total.get(node[:-1], 0) + more
    return {
        (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children.get(node, 0), leaves[node],
            saved[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


def found_nodes(df):
    rows = [tuple(r) for r in df.select(*COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_nodes_equal_counted_prefixes(spark):
    draw = random.Random(11)
    # Made-up turns: few different ones, so that openings are shared across all shards; a crowd of equal conversations.
    say = [("user", "é" * n) for n in range(3)] + [("assistant", "b"), ("", "")]
    conversations = {c: [draw.choice(say) for _ in range(draw.randrange(6))] for c in range(-5, 400)}
    conversations |= {c: [say[1], say[3], say[2]] for c in range(1000, 1300)}
    conversations[2000] = [draw.choice(say) for _ in range(130)]
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, TURN).withColumn("depth", F.lit("x")).withColumn("said", F.lit(0))
    assert found_nodes(conversation_trie(turns, ids)) == expected_nodes(conversations)


def test_odd_turns(spark):
    # Made-up turns: nulls, no number, equal numbers, a very long text.
    rows = [(1, 5, "user", None), (1, None, None, "first"), (2, 0, "", "first"), (2, 1, "user", ""), (3, 1, "user", "x" * 300_000), (None, 0, "user", "lost")]
    expected = {1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "x" * 300_000)]}
    turns = spark.createDataFrame(rows, TURN)
    assert found_nodes(conversation_trie(turns)) == expected_nodes(expected)
    assert conversation_trie(turns.limit(0)).count() == 0
    repeated = conversation_trie(spark.createDataFrame([(7, 1, "user", "a")] * 3, TURN)).agg(F.max("depth")).first()[0]
    assert repeated == 3


def test_double_array_keeps_crowded_nodes_apart():
    draw = random.Random(2)
    # Many nodes share one popular child beside their own one, so their slots must interleave.
    sequences = sorted({(0,)} | {(i, s) for i in range(1, 600) for s in (0, i, draw.randrange(600))} | {(9, i, 0, i) for i in range(300)})
    lengths = np.array([len(s) for s in sequences])
    symbols = np.array([x for s in sequences for x in s])
    trie = DoubleArrayTrie(symbols, np.cumsum(lengths) - lengths, lengths)
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    node = {(): 0}
    for prefix in sorted(prefixes - {()}, key=len):
        node[prefix] = int(trie.step(np.array([node[prefix[:-1]]]), np.array([prefix[-1]]))[0])
    assert len(set(node.values())) == len(prefixes) and min(node.values()) == 0
    assert trie.step(np.array([node[0,], 0, 0]), np.array([5, 10**6, -5])).tolist() == [-1, -1, -1]
    assert len(trie.check) < 8 * len(prefixes)
