"""Exact nearest neighbours, region by region.

Space is cut into regions that hold about equally many entries, by halving a
small sample of them.  Every asking point first looks in its own region.  The
distance of its k-th entry there shows which other regions can hold nearer
ones: mostly none, and only these are asked in a second round.  So each entry
travels once a round, and each point asks a few regions however large the
tables are.  Within a region, groups of neighbouring points are compared with
the small cells of entries around them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.lloyd import squared_distances
from centroidal.operators.regions import Regions, cut_space, whole_space
from centroidal.sources.sinks import written

#: Most entries or asking points in a packed block.
BLOCK_POINTS = 1 << 16
#: Entries in a region, about.
CROWD = 1 << 14
#: Sampled entries per region; they only decide where regions end.
SAMPLED = 64
#: Most halvings of space, which bounds the sample; beyond, regions hold more entries.
MOST_HALVINGS = 14
#: Most points in a cell within a region.
CELL_POINTS = 32


def _cut_space(entries: DataFrame, axes: Sequence[str]) -> Regions:
    total = entries.count()
    halvings = min(MOST_HALVINGS, max(0, math.ceil(math.log2(max(total, 1) / CROWD))))
    if not halvings:
        return whole_space(0, len(axes))
    sample = entries.select(*axes).sample(min(1.0, SAMPLED * 2**halvings / total), seed=1).toArrow()
    return cut_space(np.column_stack([c.to_numpy() for c in sample.columns]), halvings)


def _packed(rows: DataFrame, numbers: Sequence[str], block: str) -> DataFrame:
    """Rows ``region, numbers..., tag`` in blocks of a region: ``region, number, <block>, <block>_tags``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        own, number, room = None, 0, BLOCK_POINTS

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            x = np.column_stack([c.to_numpy() for c in table.columns[1:-1]])
            tags = table.column(len(numbers) + 1).combine_chunks()
            tags = pa.ListArray.from_arrays(pa.array([0, len(tags)], pa.int32()), tags.chunk(0) if isinstance(tags, pa.ChunkedArray) else tags)
            return pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([number], pa.int32()), pa.array([x.tobytes()], pa.binary()), tags], names)

        for batch in batches:
            regions = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(regions)) + 1).tolist(), len(regions)]
            for start, end in zip(edges, edges[1:], strict=False):
                while start < end:
                    if held and (not room or regions[start] != own):
                        yield packed()
                        number = number + 1 if regions[start] == own else 0
                        held, room = [], BLOCK_POINTS
                    taken = min(room, end - start)
                    held.append(batch.slice(start, taken))
                    own, room, start = int(regions[start]), room - taken, start + taken
        if held:
            yield packed()

    names = ["region", "number", block, f"{block}_tags"]
    schema = f"region int, number int, {block} binary, {block}_tags array<{dict(rows.dtypes)['tag']}>"
    return rows.select("region", *numbers, "tag").repartition("region").sortWithinPartitions("region").mapInArrow(pack, schema)


def _placed(rows: DataFrame, axes: Sequence[str], regions: Regions) -> DataFrame:
    """``rows`` with the ``region`` of each."""
    names = [*rows.columns, "region"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(a).to_numpy() for a in axes])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions.of(x).astype(np.int32))], names)

    return rows.mapInArrow(place, ", ".join([*[f"`{c}` {t}" for c, t in rows.dtypes], "region int"]))


def _in_cells(x: np.ndarray) -> np.ndarray:
    """Places of neighbouring points, a cell in each row; places beyond the last point repeat the first ones."""
    halvings = max(0, math.ceil(math.log2(len(x) / CELL_POINTS)))
    place = np.arange(-(-len(x) // 2**halvings) << halvings)
    for done in range(halvings):
        cells = place.reshape(1 << done, -1)
        own = x[cells % len(x)]
        side = np.take_along_axis(own, (own.max(axis=1) - own.min(axis=1)).argmax(axis=1)[:, None, None], axis=2)[:, :, 0]
        place = np.take_along_axis(cells, np.argpartition(side, cells.shape[1] // 2, axis=1), axis=1)
    return place.reshape(1 << halvings, -1)


def _gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distances from a box to others, rounded down amply."""
    return np.square(np.maximum(np.maximum(lows - high, low - highs), 0)).sum(axis=-1) * (1 - 1e-12)


def _search(x: np.ndarray, limit: np.ndarray, y: np.ndarray, rank: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of asking points: their places, and row, entry and squared distance of the ``k`` nearest within the limit."""
    groups, cells = _in_cells(x), _in_cells(y)
    entries = y[cells % len(y)]
    low, high = entries.min(axis=1), entries.max(axis=1)
    repeated = np.where(cells < len(y), 0.0, np.inf)
    # enough cells for k entries, and a few more for a close bound
    enough = min(len(cells), -(-k // max(1, cells.shape[1] - 1)) + 3)
    for group in groups:
        group = group[group < len(x)]
        own, bound = x[group], limit[group]
        gap = _gaps(own.min(axis=0), own.max(axis=0), low, high)
        first = np.argpartition(gap, enough - 1)[:enough]
        away = squared_distances(own, entries[first].reshape(-1, x.shape[1])) + repeated[first].ravel()
        if away.shape[1] >= k:
            bound = np.minimum(bound, np.partition(away, k - 1, axis=1)[:, k - 1])
        near = np.flatnonzero(gap <= bound.max())
        away = squared_distances(own, entries[near].reshape(-1, x.shape[1]))
        row, column = np.nonzero(away <= bound[:, None])
        away, entry = away[row, column], cells[near].ravel()[column]
        order = np.lexsort((rank[entry % len(y)], away, row))
        order = order[entry[order] < len(y)]
        ranked = row[order]
        order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
        yield group, row[order], entry[order], away[order]


def _found_in_blocks(pairs: DataFrame, axes: Sequence[str], k: int, kinds: tuple[str, str], regions: Regions | None = None, crowded: frozenset[int] = frozenset()) -> DataFrame:
    """``id, axes..., reach, found, visits`` for every asking point of ``region, asking, asking_tags, entries, entries_tags``.

    ``found`` holds its nearest entries there, ``reach`` the squared distance
    of the k-th, and ``visits`` the other regions within it (its own, as
    ``-1 - region``, if that has more blocks); without ``regions`` it stays empty.
    """
    dim = len(axes)
    names = ["id", *axes, "reach", "found", "visits"]

    def others(home: int, x: np.ndarray, reach: np.ndarray) -> list[list[int]]:
        near = np.flatnonzero(_gaps(x.min(axis=0), x.max(axis=0), regions.low, regions.high) <= reach.max())
        near = near[near != home]
        again = [-1 - home] if home in crowded else []
        within = _gaps(x[:, None], x[:, None], regions.low[near], regions.high[near]) <= reach[:, None]
        return [again + near[w].tolist() for w in within] if again or within.any() else [[]] * len(x)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region, asking, ids, block, tags in zip(*batch.columns, strict=True):
                home = region.as_py()
                x = np.frombuffer(asking.as_buffer(), float).reshape(-1, dim + 1)
                x, limit = x[:, :dim], x[:, dim]
                places, sizes, entries, distances, reaches, visits = [], [], [], [], [], []
                if block.is_valid:
                    y = np.frombuffer(block.as_buffer(), float).reshape(-1, dim)
                    rank = pc.rank(tags.values, tiebreaker="dense").to_numpy()
                    found = _search(x, limit, y, rank, k)
                else:
                    none = np.zeros(0, np.int64)
                    found = iter([(np.arange(len(x)), none, none, np.zeros(0))])
                for group, row, entry, away in found:
                    size = np.bincount(row, minlength=len(group))
                    reach = limit[group].copy()
                    full = size == k
                    reach[full] = away[np.cumsum(size)[full] - 1]
                    visits += others(home, x[group], reach) if regions else [[]] * len(group)
                    for held, part in zip((places, sizes, entries, distances, reaches), (group, size, entry, away, reach), strict=True):
                        held.append(part)
                place = np.concatenate(places)
                tag = tags.values.take(pa.array(np.concatenate(entries))) if block.is_valid else pa.nulls(0, batch.column(4).type.value_type)
                hits = pa.StructArray.from_arrays([pa.array(np.concatenate(distances)), tag], ["distance_sq", "tag"])
                hits = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.concatenate(sizes)]), pa.int32()), hits)
                columns = [ids.values.take(pa.array(place)), *[pa.array(c) for c in x[place].T], pa.array(np.concatenate(reaches)), hits, pa.array(visits, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join([f"id {kinds[0]}", *[f"{a} double" for a in axes], "reach double", f"found array<struct<distance_sq: double, tag: {kinds[1]}>>", "visits array<int>"])
    return pairs.select("region", "asking", "asking_tags", "entries", "entries_tags").mapInArrow(search, schema)


def nearest_lists(asking: DataFrame, entries: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """``id, found`` for every asking point: its ``k`` nearest entries as ``distance_sq, tag``, the nearest first.

    See ``nearest_entries``.
    """
    kinds = dict(asking.dtypes)["id"], dict(entries.dtypes)["tag"]
    regions = _cut_space(entries, axes)
    blocks = written(_packed(_placed(entries.select(*axes, "tag"), axes, regions), axes, "entries"), "entries")
    crowded = frozenset(r["region"] for r in blocks.where("number > 0").select("region").distinct().collect())

    asked = _placed(asking.select(*axes, F.col("id").alias("tag"), F.lit(math.inf).alias("reach")), axes, regions)
    pairs = _packed(asked, [*axes, "reach"], "asking").drop("number").join(blocks.where("number = 0"), "region", "left")
    near = written(_found_in_blocks(pairs, axes, k, kinds, regions, crowded), "neighbours")

    visits = near.select(*axes, "reach", F.col("id").alias("tag"), F.explode("visits").alias("region"))
    again = _packed(visits, [*axes, "reach"], "asking").select(F.col("region").alias("visit"), "asking", "asking_tags")
    again = again.withColumn("region", F.when(F.col("visit") < 0, -1 - F.col("visit")).otherwise(F.col("visit")))
    pairs = again.join(blocks, "region").where("visit >= 0 OR number > 0")
    more = _found_in_blocks(pairs, axes, k, kinds).where(F.size("found") > 0)
    open_lists = near.where(F.size("visits") > 0).select("id", "found").union(more.select("id", "found"))
    merged = open_lists.groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return near.where(F.size("visits") == 0).select("id", "found").union(merged)


def nearest_entries(asking: DataFrame, entries: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """The ``k`` nearest entries of every asking point: ``id, place, distance_sq, tag`` (all entries, if fewer).

    ``asking`` has ``id`` (unique) and ``entries`` has ``tag``, both with
    finite coordinates ``axes``.  Distances are squared Euclidean ones; of
    equally distant entries the smaller tag comes first.
    """
    found = nearest_lists(asking, entries, axes, k).select("id", F.posexplode("found").alias("place", "entry"))
    return found.select("id", (F.col("place") + 1).alias("place"), "entry.distance_sq", "entry.tag")
