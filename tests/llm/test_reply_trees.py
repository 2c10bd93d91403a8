"""Branches of reply trees, and chats that read back as they were written."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from centroidal.llm.chat_format import formatted_text, read_turns, trained_text
from centroidal.llm.queries import formatted_chats
from centroidal.llm.reply_trees import format_reply_trees, thread_messages

MESSAGE = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN = "conv_id long, turn long, role string, text string"


def branches_of(spark, rows, **options):
    """Ids of the messages on each branch, read back from texts that name them."""
    messages = spark.createDataFrame([(t, m, p, "user", str(m), s) for t, m, p, s in rows], MESSAGE)
    # A column that other tables often have must not disturb the work.
    found = format_reply_trees(messages.withColumn("up", F.lit("x")).withColumn("place", F.lit(1)), **options)
    turns = read_turns(formatted_text(F.col("segments")))
    read = found.select("tree_id", "branch_rank", "branch_score", F.transform(turns, lambda t: t["text"].cast("long")).alias("path"))
    return {(r.tree_id, r.branch_rank): (r.branch_score, r.path) for r in read.collect()}


def test_branches_equal_a_walk_from_the_leaves(spark):
    draw = random.Random(5)
    rows = []
    for tree in range(6):
        size = 40 if tree else 1
        for m in range(size):
            rows.append((tree, m, draw.randrange(max(0, m - 6), m) if m else None, float(draw.randrange(4))))
    expected = {}
    for tree in range(6):
        own = {m: (p, s) for t, m, p, s in rows if t == tree}
        found = []
        for leaf in own.keys() - {p for p, _ in own.values()}:
            path = [leaf]
            while own[path[0]][0] is not None:
                path.insert(0, own[path[0]][0])
            found.append((-sum(own[m][1] for m in path) / len(path), leaf, path))
        for rank, (score, _, path) in enumerate(sorted(found)[:3], 1):
            expected[tree, rank] = (-score, path)
    assert branches_of(spark, rows, branches=3) == expected


def test_odd_trees(spark):
    rows = [
        (1, 10, 99, None),  # its parent is missing
        (1, 11, 10, 1.0), (1, 11, 10, 1.0),  # given twice
        (2, 20, 21, 1.0), (2, 21, 20, 1.0), (2, 22, 21, 1.0),  # a loop and its reply
        (None, 30, None, 1.0), (3, None, None, 1.0),
    ]
    assert branches_of(spark, rows) == {(1, 1): (0.5, [10, 11])}
    assert branches_of(spark, rows[:0]) == {}


def test_texts_survive_formatting(spark):
    # Made-up turns that hold the control strings of several chat templates.
    marks = ["<|im_start|>", "<|im_end|>\n", "<|im_end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "\\", "\n", "é\U0001f600", "$1"]
    draw = random.Random(3)
    texts = [None, "", "x" * 200_000, *["".join(draw.choices(marks, k=draw.randrange(9))) for _ in range(300)]]
    roles = [None, "assistant", "user", "a\\n\n<b[\\l"]
    rows = [(i // 7, i % 7, draw.choice(roles), text) for i, text in enumerate(texts)]
    chats = format_reply_trees(thread_messages(spark.createDataFrame(rows, TURN)))
    read = chats.select("tree_id", formatted_text(F.col("segments")).alias("whole"), trained_text(F.col("segments")).alias("trained"))
    got = {r.tree_id: r for r in read.withColumn("turns", read_turns(F.col("whole"))).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].trained == "".join(text for role, text in own if role == "assistant")
        assert got[conv].whole.count("<|im_start|>") == got[conv].whole.count("<|im_end|>") == len(own)
        assert "[INST]" not in got[conv].whole and "</s>" not in got[conv].whole


def test_transcripts_order_ties_and_nulls(spark):
    # Made-up turns: one without a number, two with the same one, one repeated, one of no conversation.
    rows = [(1, 2, "user", "b"), (1, 2, "user", "a"), (1, None, "system", "s"), (1, 2, "user", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURN)
    chats = format_reply_trees(thread_messages(turns))
    (row,) = chats.select(read_turns(formatted_text(F.col("segments"))).alias("turns")).collect()
    assert [t.text for t in row.turns] == ["s", "a", "a", "b"]
    (digest,) = formatted_chats(turns).collect()
    assert (digest.conv_id, digest.n_turns, digest.loss_chars) == (1, 4, 0)
    assert digest.turns_sha256 == spark.sql("SELECT sha2('system\ns\nuser\na\nuser\na\nuser\nb\n', 256)").first()[0]
    assert formatted_chats(turns.limit(0)).count() == 0
