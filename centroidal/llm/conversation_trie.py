"""Shared openings of conversations, as a trie with totals for every node.

The conversations are sorted by their turns and cut into even shards, so that
an opening shared by any number of them is spread over many tasks.  A task
packs its shard into a double-array trie and counts by walking it.  Only the
nodes above the two ends of a shard can go on in another one; their parts are
added up globally afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.llm.double_array import DoubleArrayTrie
from centroidal.llm.frames import saved

#: Turns in a shard, about; a task holds some hundred bytes for each.
SHARD_TURNS = 500_000
#: Bytes of a turn's digest.
DIGEST = 16

_RESULT = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Of nodes that go on in other shards: their digest, and the ids that end there, from first_end on.
_OPEN = "node binary, parent binary, chars long, first_end long, ends string"
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _turn_digest(role: Column, text: Column) -> Column:
    """32 hex digits that only equal turns share."""
    return F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, chars``: digests of all turns in order, joined, and the length of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", _turn_digest(role, text).alias("digest"), F.length(text).cast("long").alias("chars")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    whole = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said.alias("said"))
    return whole.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("turns"), F.col("said.chars").alias("chars"))


def _pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a sorted shard; those above its first and last conversation as open parts."""
    said: list[bytes] = []
    chars: list[list[int]] = []
    ids: list[list[int]] = []
    for batch in batches:
        for conv_id, turns, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if said and said[-1] == turns:
                ids[-1].append(conv_id)
            else:
                said.append(turns)
                chars.append(sizes)
                ids.append([conv_id])
    if not said:
        return

    lengths = np.array([len(s) // DIGEST for s in said])
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(said), f"S{DIGEST}")
    _, first, symbols = np.unique(digests, return_index=True, return_inverse=True)
    dense = np.empty(len(first), np.int64)  # numbered as they appear, so that siblings are close
    dense[np.argsort(first)] = np.arange(len(first))
    symbols = dense[symbols]
    trie = DoubleArrayTrie(symbols, starts, lengths)

    size = len(trie.check)
    n, low = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    depth, length = np.zeros(size, np.int64), np.zeros(size, np.int64)
    copies, lowest = np.array([len(i) for i in ids]), np.array([i[0] for i in ids])
    sizes = np.fromiter((x for c in chars for x in c), np.int64, len(symbols))
    last = np.zeros(len(said), np.int64)  # the node where each conversation is, at its end at last
    on_edge: list[list[int]] = [[0], [0]]
    alive = np.arange(len(said))
    for level in range(len(trie.levels)):
        if level:
            alive = alive[lengths[alive] >= level]
            place = starts[alive] + level - 1
            last[alive] = trie.step(last[alive], symbols[place])
            length[last[alive]] = sizes[place]
            for edge, path in zip((0, len(said) - 1), on_edge, strict=True):
                if lengths[edge] >= level:
                    path.append(int(last[edge]))
        depth[last[alive]] = level
        np.add.at(n, last[alive], copies[alive])
        np.minimum.at(low, last[alive], lowest[alive])

    is_open = np.zeros(size, bool)
    is_open[on_edge[0] + on_edge[1]] = True
    children, leaves, saved_tokens = (np.zeros(size, np.int64) for _ in range(3))
    for nodes in reversed(trie.levels):
        nodes = nodes[~is_open[nodes]]  # an open node's total is known only when all its parts are
        leaves[nodes] += children[nodes] == 0
        saved_tokens[nodes] += (n[nodes] - 1) * length[nodes]
        above = trie.check[nodes]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[nodes])
        np.add.at(saved_tokens, above, saved_tokens[nodes])

    digest: dict[int, bytes] = {}
    for edge, path in zip((0, len(said) - 1), on_edge, strict=True):
        for level, node in enumerate(path):
            digest[node] = hashlib.sha256(said[edge][: level * DIGEST]).digest()
    ends = {int(node): ",".join(map(str, own)) for node, own in zip(last, ids, strict=True)}
    first_end = dict(zip(last.tolist(), lowest.tolist(), strict=True))

    nodes = np.concatenate(trie.levels)
    above = np.where(nodes > 0, trie.check[nodes], 0)
    opened, below_open = is_open[nodes], is_open[above] & (nodes > 0)
    listed = nodes.tolist()
    columns = [low[nodes], depth[nodes], pa.array(low[above], mask=is_open[above]), n[nodes], children[nodes], leaves[nodes], saved_tokens[nodes]]
    columns += [
        [None if o else hashlib.sha256(ends[x].encode()).hexdigest() if x in ends else _NO_ENDS for x, o in zip(listed, opened, strict=True)],
        [digest[x] if o else None for x, o in zip(listed, opened, strict=True)],
        [digest[x] if o else None for x, o in zip(above.tolist(), below_open, strict=True)],
        length[nodes],
        [first_end.get(x) if o else None for x, o in zip(listed, opened, strict=True)],
        [ends.get(x) if o else None for x, o in zip(listed, opened, strict=True)],
    ]
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in f"{_RESULT}, {_OPEN}".split(", "))])
    table = pa.table([pa.array(c, t.type) for c, t in zip(columns, schema, strict=True)], schema)
    yield from table.to_batches(max_chunksize=20_000)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its parts, which come side by side and in order."""
    node, total = None, None
    done: list[tuple[bytes, str]] = []
    for batch in batches:
        for key, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key == node:
                total.update(b"," + part.encode())
                continue
            if node is not None:
                done.append((node, total.hexdigest()))
            node, total = key, hashlib.sha256(part.encode())
    if node is not None:
        done.append((node, total.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])


def _add_up(parts: DataFrame) -> DataFrame:
    """Whole open nodes from their parts in all shards, with totals over their subtrees."""
    ends = parts.where("ends IS NOT NULL").select("node", "first_end", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends")
    ends = ends.mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("parent", "depth", "chars")]
    nodes = saved(parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same).join(ends, "node", "left"), "shared-nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("open_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0)))
    nodes = nodes.withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
    nodes = saved(nodes.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")), "shared-nodes")

    # Totals over descendants fewer than 1, 2, 4, ... levels down, until none is left out.
    totals = nodes.select("node", F.col("parent").alias("up"), "n_leaves", "saved_tokens")
    while totals.where("up IS NOT NULL").limit(1).count():
        gains = totals.groupBy(F.col("up").alias("node")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        above = totals.select(F.col("node").alias("up"), F.col("up").alias("next"))
        joined = totals.join(gains, "node", "left").join(above, "up", "left")
        totals = saved(
            joined.select(
                "node",
                F.col("next").alias("up"),
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            ),
            "shared-totals",
        )
    return saved(nodes.drop("n_leaves", "saved_tokens", "open_children").join(totals.drop("up"), "node"), "shared-nodes")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text`` (other columns are ignored).
    Turns are ordered by number, those without one first, equal numbers by
    their content; a null role or text counts as empty, and rows without
    ``conv_id`` are left out.  ``conversations`` (``conv_id``) names
    conversations that may have no turn.  A node of depth d stands for the
    first d turns of its members, down from the root, which stands for no
    turn and has all as members:

    ``conv_id`` smallest member; ``depth``; ``parent_conv_id`` (null at the
    root); ``n_convs`` members; ``n_children``; ``n_leaves`` childless nodes
    at or below it; ``saved_tokens`` characters of turns at or below it that
    a cache of openings need not read again; ``ends_sha256`` digest of the
    ascending ids of members that end there, joined by commas.

    A node's text is turn ``depth`` of conversation ``conv_id``.  Without
    conversations there are no nodes.  A task holds the digests of its shard
    and of its longest conversation, never texts.
    """
    spark = turns.sparkSession
    sequences = saved(_sequences(turns, conversations), "sequences")
    n_turns = sequences.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // SHARD_TURNS))
    dealt = sequences.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = saved(dealt.mapInArrow(_pack_shard, f"{_RESULT}, {_OPEN}"), "nodes")

    whole = _add_up(nodes.where("node IS NOT NULL"))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = [c.split()[0] for c in _RESULT.split(", ")]
    found = F.coalesce("parent_conv_id", "above").alias("parent_conv_id")
    closed = nodes.where("node IS NULL")
    below = closed.where("parent IS NOT NULL").join(parents, "parent", "left")
    shared = whole.withColumn("parent_conv_id", F.lit(None).cast("long")).join(parents, "parent", "left")
    shared = shared.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    filled = [found if c == "parent_conv_id" else F.col(c) for c in columns]
    return closed.where("parent IS NULL").select(*columns).union(below.select(*filled)).union(shared.select(*filled))
