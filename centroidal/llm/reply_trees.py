"""Conversations from trees of replies: enumerate the branches, rank them, format the best.

A branch is a path from a tree's first message to one without replies.
Paths are found by joining the table of parents with itself: after i joins
every message knows the one 2**i above it, so a thread of n messages takes
log2(n) rounds, and no round moves a text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.chat_format import turn_segments
from centroidal.llm.frames import saved

_PLACE = ["tree_id", "message_id"]


def thread_messages(turns: DataFrame) -> DataFrame:
    """Transcripts ``conv_id, turn, role, text`` as trees in which each turn answers the one before.

    Turns without a number come first; equal numbers are ordered by role and
    text, so repeated rows stay side by side and each is a turn of its own.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").alias("tree_id"),
        place.cast("long").alias("message_id"),
        F.when(place > 1, place - 1).cast("long").alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """For i = 0, 1, ...: the message 2**i above each one (``up``), and ``total`` and ``steps`` of those passed.

    A message leaves the tables after the first one without ``up``, so only
    long threads take part in late rounds.  Those whose parents form a loop
    never get there.
    """
    lean = messages.select(*_PLACE, "parent_id", "score")
    known = lean.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    first = lean.join(known, ["tree_id", "parent_id"], "left")
    up = F.when(F.col("known"), F.col("parent_id"))
    tables = [saved(first.select(*_PLACE, up.alias("up"), score.alias("total"), F.lit(1).cast("long").alias("steps")), "ancestors")]
    below = None
    while (left := tables[-1].where("up IS NOT NULL").count()) and left != below:
        below = left
        above = reduce(DataFrame.union, [tables[-1], *[t.where("up IS NULL") for t in tables[:-1]]])
        above = above.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("steps").alias("further"))
        joined = tables[-1].where("up IS NOT NULL").join(above, ["tree_id", "up"])
        tables.append(saved(joined.select(*_PLACE, F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("further")).alias("steps")), "ancestors"))
    return tables


def format_reply_trees(messages: DataFrame, branches: int = 4) -> DataFrame:
    """The best branches of every tree, each formatted as one conversation.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``;
    other columns are ignored.  A branch ranks by the mean score of its
    messages (null: 0), then by the smaller id of its last one; the first
    ``branches`` of each tree are returned: ``tree_id, leaf_id, branch_rank,
    branch_score, n_turns, segments`` (see ``chat_format``).

    A message whose parent is null or not there starts a tree's conversation.
    One that is given twice counts once (the smallest row).  Messages without
    ``tree_id`` or ``message_id``, and those whose parents form a loop, are on
    no branch.  No messages give no rows.
    """
    rest = F.struct("parent_id", "score", "role", "text")
    named = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    once = saved(named.groupBy(*_PLACE).agg(F.min(rest).alias("rest")).select(*_PLACE, "rest.*"), "messages")

    ancestors = _ancestors(once)
    answered = once.select("tree_id", F.col("parent_id").alias("message_id"))
    whole = reduce(DataFrame.union, [t.where("up IS NULL") for t in ancestors])
    leaves = whole.join(answered, _PLACE, "left_anti")
    ranked = leaves.withColumn("branch_score", F.col("total") / F.col("steps"))
    order = Window.partitionBy("tree_id").orderBy(F.col("branch_score").desc(), "message_id")
    best = ranked.withColumn("branch_rank", F.row_number().over(order)).where(F.col("branch_rank") <= branches)

    branch = ["tree_id", "leaf_id", "branch_rank", "branch_score"]
    leaf = best.select("tree_id", F.col("message_id").alias("leaf_id"), "branch_rank", "branch_score", "message_id", F.lit(0).cast("long").alias("back"))
    path = saved(leaf, "branches")
    for i, table in reversed(list(enumerate(ancestors))):
        higher = path.join(table.where("up IS NOT NULL").select(*_PLACE, "up"), _PLACE)
        path = path.union(saved(higher.select(*branch, F.col("up").alias("message_id"), (F.col("back") + 2**i).alias("back")), "branches"))

    turns = path.join(once, _PLACE).select(*branch, (-F.col("back")).alias("place"), turn_segments(F.col("role"), F.col("text")).alias("turn"))
    whole = turns.groupBy(*branch).agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"))
    return whole.select(*branch, F.size("turns").cast("long").alias("n_turns"), F.flatten("turns.turn").alias("segments"))
