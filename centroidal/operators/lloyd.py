"""Lloyd's k-means over a distributed point set, for one model or many at once.

The points are packed once into blocks of doubles and persisted, each with the
points of one region of space.  A block is divided into nested cells of
neighbouring points, each with its box and the sums of its points.  The largest
cells of every block are also known to the Spark driver: a block whose cells are
each nearest one centre of every model is added by their sums and not read.
Each iteration is one Spark job over the other blocks, those near the borders of
clusters, whose share falls as points and blocks become more:

1. a NumPy kernel labels every point with its nearest centre of every active
   model (squared Euclidean distance, ties to the lowest cluster id) and
   sums coordinates, counts and squared distances per centre; a task returns
   one row per centre, however many points it holds.  A cell whose whole box is
   nearest one centre is added by its sums, so only points near the borders of
   clusters are compared one by one;
2. those rows are added up by ``(model, cluster)``, so only
   ``tasks x sum(k)`` rows cross the shuffle, however skewed the clusters are;
3. the Spark driver collects the ``sum(k)`` totals (never the points), moves
   each centre with points to the mean of its points, keeps empty centres
   where they are, and sums the squared centre shifts into ``delta``.

A model stops after the first iteration whose ``delta <= tol`` (or after
``max_iter``); it then leaves the active set and no longer changes, while the
others go on in the same passes.  Every pass starts again from the persisted
points, so lineage stays flat; lost cache blocks are recomputed from the
source.  With a state directory, each iteration's centres and delta are
written out, and a restarted run resumes from the last complete iteration.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import coord_names
from centroidal.operators.regions import cut_space, whole_space
from centroidal.session import default_parallelism, join_path, list_dir, persist

DEFAULT_TOL = 1e-3
DEFAULT_MAX_ITER = 300
#: Points taken together when they are packed; in a region, about; and, at most, in a smallest cell.
BLOCK_POINTS = 1 << 18
REGION_POINTS = 1 << 13
CELL_POINTS = 32
#: Distances that a task holds at once.
DISTANCES_AT_ONCE = 1 << 20
#: Sampled points per region, which only decide where regions end, and most halvings of space.
SAMPLED = 64
MOST_HALVINGS = 14
#: Corner coordinates that the Spark driver compares with centres at once.
CORNERS_AT_ONCE = 1 << 17
#: Packed bytes that one task of a pass reads, about: at most, and at least if cores are free.
TASK_BYTES = 32 << 20
LEAST_TASK_BYTES = 1 << 20

Vector = tuple[float, ...]

#: Smaller cells in a cell, as a power of two.
_FAN = 3
#: Share of a squared distance by which rounding can change a comparison, amply.
_ROUNDING = 1e-12

_BLOCKS = "block binary, part int, n long, weight double, shortest int, longest int, bad long, mark long"


def in_cells(points: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Points (coordinates and weight) put in order of nested cells, and these cells, largest first.

    A cell is halved at the median of its widest side.  Its row holds the low and high
    corner of its box, how many points it has, their weight, their weighted
    coordinates and their squared distances from their mean.
    """
    halvings = max(0, math.ceil(math.log2(len(points) / CELL_POINTS)))
    size = -(-len(points) // 2**halvings)
    # Places beyond the last point repeat the first ones without weight, so that all cells are equally large.
    place = np.arange(size << halvings)
    for done in range(halvings):
        cells = place.reshape(1 << done, -1)
        x = points[cells % len(points), :dim]
        widest = (x.max(axis=1) - x.min(axis=1)).argmax(axis=1)
        side = np.take_along_axis(x, widest[:, None, None], axis=2)[:, :, 0]
        place = np.take_along_axis(cells, np.argpartition(side, cells.shape[1] // 2, axis=1), axis=1).ravel()
    real = place < len(points)
    ordered = points[place % len(points)]
    levels = []
    for left in range(halvings % _FAN, halvings + 1, _FAN):
        x = ordered.reshape(1 << left, -1, dim + 1)
        own = real.reshape(1 << left, -1)
        weight = np.where(own, x[:, :, dim], 0.0)
        x = x[:, :, :dim]
        total = weight.sum(axis=1)
        sums = np.einsum("ij,ijd->id", weight, x)
        mean = sums / np.where(total > 0, total, 1.0)[:, None]
        scatter = np.einsum("ij,ijd->i", weight, np.square(x - mean[:, None]))
        levels.append(np.column_stack([x.min(axis=1), x.max(axis=1), own.sum(axis=1), total, sums, scatter]))
    return ordered[real], np.concatenate(levels)


def _pack(dim: int):
    """Turn batches of coordinates and a weight into blocks, with what the checks need."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        x = np.column_stack([c.to_numpy().astype(float) for c in rows.columns[: dim + 1]])
        size = rows.column(dim + 1).to_numpy()
        # adding 0.0 makes the two zeros one; the sum does not depend on the order of the rows
        mixed = (x + 0.0).view(np.uint64) * np.arange(1, 2 * dim + 3, 2, dtype=np.uint64)
        mixed = np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(29)), axis=1) * np.uint64(0x9E3779B97F4A7C15)
        bad = int((~np.isfinite(x[:, :dim]).all(axis=1)).sum())
        row = [x.tobytes(), rows.column(dim + 2)[0].as_py(), len(x), float(x[:, dim].sum())]
        row += [int(size.min()), int(size.max()), bad, int((mixed >> np.uint64(40)).sum())]
        kinds = [pa.binary(), pa.int32(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], schema_names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        room, own = BLOCK_POINTS, None
        for batch in batches:
            parts = batch.column(dim + 2).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:], strict=False):
                while start < end:
                    if held and (not room or parts[start] != own):
                        yield block(pa.Table.from_batches(held))
                        held, room = [], BLOCK_POINTS
                    taken = min(room, end - start)
                    held.append(batch.slice(start, taken))
                    room, own, start = room - taken, parts[start], start + taken
        if held:
            yield block(pa.Table.from_batches(held))

    schema_names = [c.split()[0] for c in _BLOCKS.split(", ")]
    return pack


def _by_region(packed: DataFrame, rows: int, dim: int, partitions: int) -> DataFrame:
    """Packed points dealt into blocks ``block, part, cells`` of one part and one region of space."""
    halvings = min(MOST_HALVINGS, max(0, math.ceil(math.log2(rows / REGION_POINTS))))
    most = max(2 * REGION_POINTS, 4 * rows >> halvings)
    step = max(1, rows // (SAMPLED << halvings))

    def placed(block: pa.Scalar, part: int) -> np.ndarray:
        x = np.frombuffer(block.as_buffer(), float).reshape(-1, dim + 1)
        return np.column_stack([x[:, :dim], np.full(len(x), float(part))])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([placed(block, part)[step // 2 :: step].tobytes()], pa.binary())], ["x"])

    regions, apart = whole_space(0, dim + 1), 1.0
    if halvings:
        drawn = np.frombuffer(b"".join(r["x"] for r in packed.select("block", "part").mapInArrow(sample, "x binary").collect())).reshape(-1, dim + 1).copy()
        # Parts lie farther from each other than any of their points, so they are told apart first.
        apart = 2 * float(np.ptp(drawn[:, :dim], axis=0).max(initial=0.0)) + 1
        drawn[:, dim] *= apart
        regions = cut_space(drawn, halvings)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                region = regions.of(placed(block, part * apart))
                order = np.argsort(region, kind="stable")
                x, region = np.frombuffer(block.as_buffer(), float).reshape(-1, dim + 1)[order], region[order]
                edges = [0, *(np.flatnonzero(np.diff(region)) + 1).tolist(), len(region)]
                cuts = [(i, min(i + most, b)) for a, b in zip(edges, edges[1:], strict=False) for i in range(a, b, most)]
                columns = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()), pa.array([part] * len(cuts), pa.int32())]
                columns += [pa.array([region[a] for a, _ in cuts], pa.int32()), pa.array([2 * (b - a) > most for a, b in cuts])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "part", "region", "large"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        own = None

        def block() -> pa.RecordBatch:
            with np.errstate(all="ignore"):
                ordered, cells = in_cells(np.concatenate(held), dim)
            return pa.RecordBatch.from_arrays([pa.array([ordered.tobytes()]), pa.array([own[0]], pa.int32()), pa.array([cells.tobytes()])], ["block", "part", "cells"])

        for batch in batches:
            for packed_rows, *key in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                x = np.frombuffer(packed_rows.as_buffer(), float).reshape(-1, dim + 1)
                if held and (key != own or sum(map(len, held)) + len(x) > most):
                    yield block()
                    held = []
                held.append(x)
                own = key
        if held:
            yield block()

    dealt = packed.select("block", "part").mapInArrow(deal, "block binary, part int, region int, large boolean")
    # Large pieces go their own ways, so a region full of equal points fills no task.
    dealt = dealt.withColumn("way", F.when(F.col("large"), F.monotonically_increasing_id()).otherwise(F.lit(-1)))
    dealt = dealt.repartition(partitions, "part", "region", "way").sortWithinPartitions("part", "region", "way", "block")
    return dealt.select("block", "part", "region").mapInArrow(gather, "block binary, part int, cells binary")


class PointSet:
    """Points packed for repeated passes, persisted and checked.

    ``features_col`` holds the vectors; an optional ``weight_col`` is a count
    of identical rows, and an optional ``part_col`` (int) divides the points:
    a model can be fitted on one part only, in the same passes as the others.
    Rows are sorted within their partition first, so that blocks that were lost
    are rebuilt with the same rows in whatever order these arrive.  Building the set runs one aggregate that fills the
    cache and checks every vector: empty input, a vector whose length is not
    ``dim`` or a null or non-finite element raises ``ValueError``.  ``mark``
    is a checksum of the points that does not depend on their order.
    """

    def __init__(self, df: DataFrame, dim: int, features_col: str = "features", weight_col: str | None = None, part_col: str | None = None) -> None:
        self.dim = dim
        feats = F.col(features_col)
        coords = [F.get(feats, i).cast("double").alias(n) for i, n in enumerate(coord_names(dim))]
        weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
        part = F.col(part_col).cast("int") if part_col else F.lit(0)
        rows = df.select(*coords, weight.alias("_weight"), F.coalesce(F.size(feats), F.lit(-1)).alias("_size"), part.alias("_part"))
        rows = rows.sortWithinPartitions("_part", *coord_names(dim), "_weight", "_size")
        packed = persist(rows.mapInArrow(_pack(dim), _BLOCKS))
        try:
            check = packed.agg(
                F.sum("n").alias("rows"), F.sum("weight").alias("weight"), F.min("shortest").alias("shortest"),
                F.max("longest").alias("longest"), F.sum("bad").alias("bad"), F.sum("mark").alias("mark"),
            ).first()
            if not check["rows"]:
                raise ValueError("no points to cluster")
            if check["shortest"] != dim or check["longest"] != dim:
                raise ValueError(
                    f"point dimension {check['shortest']}..{check['longest']} differs from the centres' {dim}"
                )
            if check["bad"]:
                raise ValueError(f"{check['bad']} points hold a null, NaN or infinite coordinate")
            self.rows, self.total_weight, self.mark = int(check["rows"]), int(check["weight"]), int(check["mark"])
            # Even tasks for all passes to come: one exchange of packed blocks.
            size = self.rows * (dim + 1) * 8
            useful = min(default_parallelism(df.sparkSession), -(-size // LEAST_TASK_BYTES))
            self.partitions = max(useful, -(-size // TASK_BYTES))
            self.keep(_by_region(packed, self.rows, dim, self.partitions))
        finally:
            packed.unpersist()

    def keep(self, blocks: DataFrame) -> None:
        """Persist the blocks ``block, part, cells``, and note the largest cells of each."""
        self.df = persist(blocks.withColumn("id", F.monotonically_increasing_id()))
        width = 3 * self.dim + 3
        first = F.substring("cells", 1, 8 * width << _FAN - 1).alias("first")
        found = self.df.select("id", "part", F.length("cells").alias("size"), first).toArrow()
        roots = [1 << ((size // (8 * width)).bit_length() - 1) % _FAN for size in found["size"].to_pylist()]
        cells = [np.frombuffer(c, float, n * width) for c, n in zip(found["first"].to_pylist(), roots, strict=True)]
        cells = np.concatenate(cells).reshape(-1, width)
        # Neighbouring cells form groups with a common box, which mostly settles them together.
        middle = cells[:, : self.dim] / 2 + cells[:, self.dim : 2 * self.dim] / 2
        group = cut_space(middle, max(0, math.ceil(math.log2(len(cells) / CELL_POINTS)))).of(middle)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        self.cells = cells[order]
        self.group_of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(cells)))
        low, high = self.cells[:, : self.dim], self.cells[:, self.dim : 2 * self.dim]
        self.groups = np.column_stack([np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)])
        self.ids = found["id"].to_numpy()
        self.block_of = np.repeat(np.arange(len(roots)), roots)[order]
        self.part_of = found["part"].to_numpy()[self.block_of]

    def unpersist(self) -> None:
        self.df.unpersist()


@dataclass
class ModelRun:
    """Progress and result of one model."""

    key: int
    centers: list[Vector]
    part: int | None = None
    iterations: int = 0
    converged: bool = False
    last_delta: float | None = None
    previous: list[Vector] | None = None
    last_counts: list[int] | None = None
    trace: list[tuple[int, float, float]] = field(default_factory=list)
    final_counts: list[int] | None = None
    final_sse: float | None = None

    @property
    def k(self) -> int:
        return len(self.centers)


@dataclass
class PassStats:
    counts: list[int]
    sums: list[Vector]
    sse: float


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """From every point to every centre, summed in the order of the dimensions."""
    distance = np.square(points[:, :1] - centers[:, 0])
    for i in range(1, centers.shape[1]):
        distance += np.square(points[:, i : i + 1] - centers[:, i])
    return distance


def _add(totals: np.ndarray, label: np.ndarray, values: np.ndarray) -> None:
    """Add rows of values to the totals of their labels."""
    for i, column in enumerate(values.T):
        totals[:, i] += np.bincount(label, column, len(totals))


def _owners(cells: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The centre that is nearest to every place in a cell's box, or -1 if there is none."""
    dim = centers.shape[1]
    # by corner (low, high), side, cell and centre
    away = np.square(cells[:, : 2 * dim].T.reshape(2, dim, -1, 1) - centers.T[:, None])
    farthest = away.max(axis=0).sum(axis=0)
    nearest = farthest.argmin(axis=1)
    # How much farther than another centre the nearest can be, at most, from a place in the box.
    behind = (np.take_along_axis(away, nearest[None, None, :, None], axis=3) - away).max(axis=0).sum(axis=0)
    settled = np.count_nonzero(behind < -_ROUNDING * farthest, axis=1) == len(centers) - 1
    return np.where(settled, nearest, -1)


def _add_whole(totals: np.ndarray, cells: np.ndarray, label: np.ndarray, centers: np.ndarray) -> None:
    """Add cells to the totals of their centres by their sums."""
    sums = cells[:, 2 * centers.shape[1] + 1 :]
    weight = sums[:, :1]
    mean = sums[:, 1:-1] / np.where(weight > 0, weight, 1.0)
    error = sums[:, -1:] + weight * np.square(mean - centers[label]).sum(axis=1, keepdims=True)
    _add(totals, label, np.concatenate([sums[:, :-1], error], axis=1))


def _add_cells(totals: np.ndarray, cells: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Add up the cells that lie wholly nearest one centre; returns the places of all other points."""
    dim = centers.shape[1]
    halvings = len(cells).bit_length() - 1
    first, left = 0, np.arange(1 << halvings % _FAN)
    for level in range(halvings % _FAN, halvings + 1, _FAN):
        if first:
            left = (left[:, None] * 2**_FAN + np.arange(2**_FAN)).ravel()
        own = cells[first + left]
        label = _owners(own, centers)
        settled = label >= 0
        if settled.any():
            _add_whole(totals, own[settled], label[settled], centers)
            left = left[~settled]
        if not len(left):
            return left
        first += 1 << level
    counts = cells[-(1 << halvings) :, 2 * dim].astype(np.int64)
    ends, counts = np.cumsum(counts)[left], counts[left]
    return np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())


def _distinct(models: Sequence[Sequence[Vector]]) -> tuple[list[list[int]], list[np.ndarray]]:
    """Cluster ids and centres of every model; of equal centres only the first can be a point's own."""
    clusters = [sorted({tuple(c): i for i, c in reversed(list(enumerate(cs)))}.values()) for cs in models]
    return clusters, [np.array([cs[i] for i in ids], float) for cs, ids in zip(models, clusters, strict=True)]


def _kernel(dim: int, models: Sequence[Sequence[Vector]], parts: Sequence[int | None]):
    """Per-centre totals of the blocks of a task, for every model over its part of the points (None: all)."""
    clusters, centers = _distinct(models)
    names = ["g", "c", "n", *[f"s{i}" for i in range(dim)], "sse"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(cs), dim + 2)) for cs in centers]  # weight, coordinates, squared distances
        for batch in batches:
            for block, own_part, packed in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2), strict=True):
                points = np.frombuffer(block.as_buffer(), float).reshape(-1, dim + 1)
                cells = np.frombuffer(packed.as_buffer(), float).reshape(-1, 3 * dim + 3)
                for total, own, wanted in zip(totals, centers, parts, strict=True):
                    if wanted is not None and wanted != own_part:
                        continue
                    with np.errstate(all="ignore"):
                        left = _add_cells(total, cells, own)
                    step = max(1, DISTANCES_AT_ONCE // len(own))
                    for start in range(0, len(left), step):
                        part = points[left[start : start + step]]
                        weight = part[:, dim:]
                        away = squared_distances(part, own)
                        label = away.argmin(axis=1)
                        nearest = np.take_along_axis(away, label[:, None], axis=1)
                        _add(total, label, np.concatenate([weight, part[:, :dim] * weight, nearest * weight], axis=1))
        for model, (total, ids) in enumerate(zip(totals, clusters, strict=True)):
            used = np.flatnonzero(total[:, 0])
            columns = [np.full(len(used), model, np.int32), np.array(ids, np.int32)[used], total[used, 0].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*columns, *total[used, 1:].T]], names)

    return run, "g int, c int, n long, " + ", ".join(f"{n} double" for n in names[3:])


def _add_blocks(points: PointSet, models: Sequence[ModelRun]) -> tuple[list[np.ndarray], np.ndarray]:
    """Totals of the blocks whose largest cells have one nearest centre in every model, and the ids of the others."""
    clusters, centers = _distinct([m.centers for m in models])
    labels, near_border = [], np.zeros(len(points.ids), bool)
    for model, own in zip(models, centers, strict=True):
        cells = np.arange(len(points.cells)) if model.part is None else np.flatnonzero(points.part_of == model.part)
        step = max(1, CORNERS_AT_ONCE // own.size)
        by_group = [_owners(points.groups[i : i + step], own) for i in range(0, len(points.groups), step)]
        label = np.concatenate(by_group)[points.group_of[cells]]
        unsure = np.flatnonzero(label < 0)
        for i in range(0, len(unsure), step):
            label[unsure[i : i + step]] = _owners(points.cells[cells[unsure[i : i + step]]], own)
        near_border[points.block_of[cells[label < 0]]] = True
        labels.append((cells, label))
    totals = []
    for model, ids, own, (cells, label) in zip(models, clusters, centers, labels, strict=True):
        whole = ~near_border[points.block_of[cells]]
        total = np.zeros((model.k, points.dim + 2))
        found = np.zeros((len(own), points.dim + 2))
        _add_whole(found, points.cells[cells[whole]], label[whole], own)
        total[ids] = found
        totals.append(total)
    return totals, points.ids[near_border]


def _pass(points: PointSet, models: Sequence[ModelRun]) -> dict[int, PassStats]:
    """One labelling-and-aggregation job for a set of models, over the blocks near borders."""
    with np.errstate(all="ignore"):
        totals, near_border = _add_blocks(points, models)
    if len(near_border):
        run, schema = _kernel(points.dim, [m.centers for m in models], [m.part for m in models])
        sums = [f"s{i}" for i in range(points.dim)]
        clusters = sum(m.k for m in models)
        blocks = points.df
        if len(near_border) < len(points.ids):
            blocks = blocks.where(f"id IN ({', '.join(map(str, near_border.tolist()))})")
        with _loop_settings(points.df.sparkSession, clusters, points.partitions):
            partial = blocks.select("block", "part", "cells").mapInArrow(run, schema)
            rows = partial.groupBy("g", "c").agg(*[F.sum(n).alias(n) for n in ("n", *sums, "sse")]).collect()
        for r in rows:
            totals[r["g"]][r["c"]] += r[2:]
    return {
        i: PassStats([int(n) for n in t[:, 0]], [tuple(v) for v in t[:, 1:-1].tolist()], float(t[:, -1].sum()))
        for i, t in enumerate(totals)
    }


# Partial rows (one per map task and cluster) that one reducer of a pass takes.
ROWS_PER_REDUCER = 200_000


@contextmanager
def _loop_settings(spark: SparkSession, clusters: int, map_tasks: int) -> Iterator[None]:
    """Settings for one pass's aggregate, restored afterwards.

    The pass always has the same shape (cached scan, projection, partial
    aggregate, exchange of at most ``tasks x clusters`` rows, final aggregate),
    so adaptive re-planning only adds latency to every iteration.  The
    reducer count follows the partial rows to merge: one reducer for a
    small job, more as the map tasks multiply, never more than the clusters.
    """
    reducers = max(1, min(clusters, -(-map_tasks * clusters // ROWS_PER_REDUCER)))
    wanted = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(reducers),
        # The blocks to read change with every pass; as a set they leave the generated code the same.
        "spark.sql.optimizer.inSetConversionThreshold": "0",
        "spark.sql.optimizer.inSetSwitchThreshold": "0",
    }
    saved = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _update(centers: Sequence[Vector], stats: PassStats) -> tuple[list[Vector], float]:
    """New centres (means; empty clusters stay) and the summed squared shift."""
    new: list[Vector] = []
    delta = 0.0
    for c, n, s in zip(centers, stats.counts, stats.sums, strict=True):
        if n > 0:
            m = tuple(v / n for v in s)
            delta += sum((a - b) * (a - b) for a, b in zip(c, m, strict=True))
            new.append(m)
        else:
            new.append(tuple(c))
    return new, delta


class IterationStore:
    """Per-iteration centres and deltas of a run, as one small JSON file per pass.

    The Spark driver writes ``pass-00007.json`` (a row per model and cluster:
    start and new centre, count, delta, SSE, convergence) through the Hadoop
    file system, to a temporary name first and then renamed, so a file that
    exists is complete.  A restarted run reads the files back and resumes
    after the last complete pass.  These files hold centres only (``k x d``
    numbers per model), never points.  ``run.json`` says which run they belong
    to; another tolerance, other seeds or other points are refused.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(root)

    def _file(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(join_path(self.path, name))

    def completed_passes(self) -> list[str]:
        return [n for n in list_dir(self.spark, self.path) if n.startswith("pass-") and n.endswith(".json")]

    def identify(self, identity: dict) -> None:
        """Claim the folder for a run, or check that it belongs to the same one."""
        known = "run.json" in list_dir(self.spark, self.path)
        if known and self._read("run.json") != json.loads(json.dumps(identity)):
            raise ValueError(f"the state in {self.path} belongs to a run with another tolerance, seeds or points")
        if not known:
            if self.completed_passes():
                raise ValueError(f"the state in {self.path} does not say which run it belongs to")
            self._write("run.json", identity)

    def save(self, pass_no: int, rows: list[dict]) -> None:
        self._write(f"pass-{pass_no:05d}.json", rows)

    def _write(self, name: str, rows: list[dict] | dict) -> None:
        tmp = self._file(f"_tmp-{uuid.uuid4().hex}-{name}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(rows).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._file(name)):
            raise OSError(f"could not commit iteration state {name} in {self.path}")

    def _read(self, name: str) -> list[dict] | dict:
        stream = self._fs.open(self._file(name))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads("\n".join(iter(reader.readLine, None)))
        finally:
            stream.close()

    def load(self) -> tuple[int, list[dict]]:
        passes = self.completed_passes()
        return len(passes), [row for name in passes for row in self._read(name)]


def _restore(runs: dict[int, ModelRun], rows: list, tol: float) -> None:
    by_model: dict[int, dict[int, list]] = {}
    for r in rows:
        by_model.setdefault(int(r["model"]), {}).setdefault(int(r["iteration"]), []).append(r)
    for key, iters in by_model.items():
        run = runs.get(key)
        if run is None:
            continue
        for it in sorted(iters):
            rs = sorted(iters[it], key=lambda r: r["cluster_id"])
            run.previous = [tuple(r["start"]) for r in rs]
            run.centers = [tuple(r["center"]) for r in rs]
            run.last_counts = [int(r["n"]) for r in rs]
            run.last_delta = float(rs[0]["delta"])
            run.trace.append((it, run.last_delta, float(rs[0]["sse"])))
            run.iterations = it + 1
            run.converged = run.last_delta <= tol


def lloyd(
    points: PointSet,
    initial: Mapping[int, Sequence[Sequence[float]]],
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    state_dir: str | None = None,
    parts: Mapping[int, int] | None = None,
) -> dict[int, ModelRun]:
    """Run Lloyd's algorithm for every model in ``initial`` over one point set.

    ``initial`` maps a model key to its starting centres (cluster ids are the
    list positions), and ``parts`` to the part of the points that it is fitted
    on (all points if not named).  Returns each model's run with final centres, centres at
    the start of the last iteration, counts under both, the per-iteration
    trace ``(iteration, delta, sse at the start of the iteration)``, the
    iteration count and whether it converged.
    """
    if tol is None or math.isnan(tol) or tol < 0:
        raise ValueError(f"tol must be a non-negative number, got {tol}")
    if max_iter < 1:
        raise ValueError(f"max_iter must be at least 1, got {max_iter}")
    runs: dict[int, ModelRun] = {}
    for key, centers in initial.items():
        cs = [tuple(float(v) for v in c) for c in centers]
        if not cs:
            raise ValueError(f"model {key}: k must be at least 1")
        for c in cs:
            if len(c) != points.dim:
                raise ValueError(f"model {key}: centre dimension {len(c)} differs from the points' {points.dim}")
            if not all(math.isfinite(v) for v in c):
                raise ValueError(f"model {key}: centres must be finite")
        runs[int(key)] = ModelRun(key=int(key), centers=cs, part=(parts or {}).get(key))

    store = IterationStore(points.df.sparkSession, state_dir) if state_dir else None
    pass_no = 0
    if store is not None:
        seeds = {str(key): [list(c) for c in run.centers] for key, run in runs.items()}
        if parts:
            seeds["parts"] = {str(key): part for key, part in parts.items()}
        store.identify({"tol": tol, "seeds": seeds, "points": points.rows, "weight": points.total_weight, "mark": points.mark})
        pass_no, rows = store.load()
        _restore(runs, rows, tol)

    while True:
        active = [r for r in runs.values() if not r.converged and r.iterations < max_iter]
        if not active:
            break
        stats = _pass(points, active)
        saved = []
        for i, run in enumerate(active):
            st = stats[i]
            new, delta = _update(run.centers, st)
            run.trace.append((run.iterations, delta, st.sse))
            run.previous = run.centers
            run.last_counts = list(st.counts)
            run.centers = new
            run.last_delta = delta
            run.iterations += 1
            run.converged = delta <= tol
            if store is not None:
                stopped = run.converged or run.iterations >= max_iter
                for cid, (start, c, n) in enumerate(zip(run.previous, new, st.counts, strict=True)):
                    saved.append(
                        {"model": run.key, "iteration": run.iterations - 1, "cluster_id": cid,
                         "start": list(start), "center": list(c), "n": int(n), "delta": float(delta),
                         "sse": float(st.sse), "stopped": stopped, "converged": run.converged}
                    )
        if store is not None:
            store.save(pass_no, saved)
        pass_no += 1

    final = _pass(points, list(runs.values()))
    for i, run in enumerate(runs.values()):
        run.final_counts = list(final[i].counts)
        run.final_sse = final[i].sse
    return runs


# ---------------------------------------------------------------------------
# Results as DataFrames


def _center_schema(key_name: str | None, key_type: T.DataType) -> T.StructType:
    fields = []
    if key_name:
        fields.append(T.StructField(key_name, key_type, False))
    fields += [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("n", T.LongType(), False),
    ]
    return T.StructType(fields)


def centers_frame(
    spark: SparkSession,
    runs: Mapping[int, ModelRun],
    key_name: str | None = None,
    key_type: T.DataType = T.LongType(),
    labels: str = "final",
    extra: Mapping[str, tuple[T.DataType, object]] | None = None,
) -> DataFrame:
    """Final centres with counts, one row per model and cluster.

    ``labels='final'`` counts points under the final centres; ``'last_step'``
    under the centres in force at the start of the last iteration.
    """
    schema = _center_schema(key_name, key_type)
    extra = extra or {}
    for name, (dtype, _) in extra.items():
        schema.add(T.StructField(name, dtype, True))
    rows = []
    for key in sorted(runs):
        run = runs[key]
        counts = run.final_counts if labels == "final" else run.last_counts
        for cid, (c, n) in enumerate(zip(run.centers, counts, strict=True)):
            row = ([key] if key_name else []) + [cid, [float(v) for v in c], int(n)]
            for _, (_, fn) in extra.items():
                row.append(fn(run) if callable(fn) else fn)
            rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)


def trace_frame(spark: SparkSession, runs: Mapping[int, ModelRun], key_name: str, key_type: T.DataType) -> DataFrame:
    """``(model, iteration, delta, sse)``: one row per iteration actually run."""
    schema = T.StructType(
        [
            T.StructField(key_name, key_type, False),
            T.StructField("iteration", T.IntegerType(), False),
            T.StructField("delta", T.DoubleType(), False),
            T.StructField("sse", T.DoubleType(), False),
        ]
    )
    rows = [(key, it, float(d), float(s)) for key in sorted(runs) for it, d, s in runs[key].trace]
    return spark.createDataFrame(rows, schema)


def summary_frame(spark: SparkSession, runs: Mapping[int, ModelRun], key_name: str, key_type: T.DataType) -> DataFrame:
    """One row per model: iterations, converged, last delta and final SSE."""
    schema = T.StructType(
        [
            T.StructField(key_name, key_type, False),
            T.StructField("iterations", T.IntegerType(), False),
            T.StructField("converged", T.BooleanType(), False),
            T.StructField("last_delta", T.DoubleType(), True),
            T.StructField("sse", T.DoubleType(), True),
        ]
    )
    rows = [
        (key, r.iterations, bool(r.converged), r.last_delta, r.final_sse)
        for key, r in sorted(runs.items())
    ]
    return spark.createDataFrame(rows, schema)
