"""Bisecting k-means: a tree of clusters, grown by cutting the one of most error in two.

All clusters that may be cut next are fitted ahead, in shared passes over the
packed points, so a tree of many cuts takes few rounds.  The points of each
cluster are packed apart, so a pass computes distances for those that need it
only.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import coord_names, md5_rank
from centroidal.operators.lloyd import PointSet, Vector, in_cells, lloyd, squared_distances
from centroidal.operators.seeding import DEFAULT_SEED, RANK_DIGITS
from centroidal.sources.sinks import written


@dataclass
class Cluster:
    """Rows, mean and error of a cluster; its two halves by ``part``, once it was tried."""

    n: int
    center: Vector
    sse: float
    halves: tuple[int, int] | None = None
    single: bool = False


@dataclass
class Node:
    node_id: int
    parent_id: int | None
    part: int
    split: int | None = None


#: ``(part, two centres, part near the first, part near the second)``
Cut = tuple[int, Sequence[Vector], int, int]


def route(x: np.ndarray, part: np.ndarray, cuts: Sequence[Cut]) -> np.ndarray:
    """The part of every point after all cuts, in order; ties go to the first centre."""
    part = part.copy()
    for own, centers, first, second in cuts:
        here = np.flatnonzero(part == own)
        part[here] = np.where(squared_distances(x[here], np.array(centers)).argmin(axis=1) == 0, first, second)
    return part


def _cut_blocks(points: PointSet, cuts: Sequence[Cut]) -> PointSet:
    """The same points, packed by the parts that the cuts make."""
    dim = points.dim

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, own in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                rows = np.frombuffer(block.as_buffer(), float).reshape(-1, dim + 1)
                parts = route(rows, np.full(len(rows), own), cuts)
                for p in np.unique(parts):
                    ordered, cells = in_cells(rows[parts == p], dim)
                    yield pa.RecordBatch.from_arrays([pa.array([ordered.tobytes()]), pa.array([p], pa.int32()), pa.array([cells.tobytes()])], ["block", "part", "cells"])

    after = copy.copy(points)
    after.keep(points.df.mapInArrow(run, "block binary, part int, cells binary"))
    points.unpersist()
    return after


def _first_two(vectors: DataFrame, dim: int, cuts: Sequence[Cut], parts: Sequence[int]) -> dict[int, list[Vector]]:
    """The two distinct vectors of lowest rank in each part (one, if it has no other)."""
    names = coord_names(dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            part = route(x, np.ones(len(x), np.int64), cuts)
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            best = np.concatenate([order[part[order] == p][:2] for p in parts])
            yield pa.RecordBatch.from_arrays([pa.array(part[best]), *[c.take(pa.array(best)) for c in batch.columns]], ["part", "rank", *names])

    schema = ", ".join(["part long, rank long", *[f"{n} double" for n in names]])
    best = F.slice(F.sort_array(F.collect_list(F.struct("rank", F.array(*names).alias("v")))), 1, 2)
    rows = vectors.mapInArrow(run, schema).groupBy("part").agg(best.alias("best")).collect()
    return {r["part"]: [tuple(b["v"]) for b in r["best"]] for r in rows}


class ClusterTree:
    """Nodes of a bisecting fit in order of their id, and the cuts between them."""

    def __init__(self, nodes: list[Node], clusters: dict[int, Cluster], cuts: list[Cut]):
        self.nodes, self.clusters = nodes, clusters
        by_part = {node.part: node.node_id for node in nodes}
        self.cuts = [(by_part[p], c, by_part[a], by_part[b]) for p, c, a, b in cuts if a in by_part]

    def frame(self, like: DataFrame) -> DataFrame:
        """``node_id, parent_id, split, n, center, sse``."""
        own = [(node, self.clusters[node.part]) for node in self.nodes]
        rows = [(node.node_id, node.parent_id, node.split, c.n, list(c.center), c.sse) for node, c in own]
        return like.sparkSession.createDataFrame(rows, "node_id int, parent_id int, split int, n bigint, center array<double>, sse double")

    def transform(self, points: DataFrame, id_col: str = "point_id") -> DataFrame:
        """``id_col, node_id``: the undivided node that every row ends in."""
        cuts, kind = self.cuts, dict(points.dtypes)[id_col]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(route(x, np.ones(len(x), np.int32), cuts), pa.int32())], [id_col, "node_id"])

        coordinates = [F.get("features", i).alias(f"x{i}") for i in range(len(self.clusters[1].center))]
        return points.select(id_col, *coordinates).mapInArrow(run, f"{id_col} {kind}, node_id int")


def bisecting_kmeans(points: DataFrame, splits: int = 19, dim: int = 3, tol: float = 1e-3, max_iter: int = 300, seed: int = DEFAULT_SEED) -> ClusterTree:
    """Cut the points (``point_id, features``) in two, ``splits`` times at most.

    Each time the undivided cluster with the largest error is cut, ties to the
    lowest node, by two-means from its first two distinct vectors by rank.
    Split s makes node 2s of the rows nearest the first centre and 2s+1 of the
    others.  Clusters of one distinct vector are not cut.
    """
    names = coord_names(dim)
    coordinates = [(F.get("features", i) + 0.0).alias(n) for i, n in enumerate(names)]
    rank = F.conv(F.substring(md5_rank(seed, F.col("point_id")), 1, RANK_DIGITS), 16, 10).cast("long")
    vectors = written(points.select(rank.alias("rank"), *coordinates).groupBy(*names).agg(F.min("rank").alias("rank")).select("rank", *names), "vectors")
    packed = PointSet(points.withColumn("part", F.lit(1)), dim, part_col="part")

    clusters: dict[int, Cluster] = {}
    nodes, cuts = [Node(1, None, 1)], []

    def measure(near: dict[int, Vector]) -> None:
        """Rows, mean and error of new parts, from a point near each mean."""
        found = lloyd(packed, {p: [c] for p, c in near.items()}, tol=0.0, max_iter=2, parts={p: p for p in near})
        clusters.update({p: Cluster(run.final_counts[0], run.centers[0], run.final_sse) for p, run in found.items()})

    try:
        measure({1: _first_two(vectors, dim, [], [1])[1][0]})
        for split in range(1, splits + 1):
            leaves = [node for node in nodes if node.split is None and not clusters[node.part].single]
            best = max(leaves, key=lambda node: (clusters[node.part].sse, -node.node_id), default=None)
            if best and not clusters[best.part].halves:
                untried = [node.part for node in leaves if not clusters[node.part].halves]
                seeds = _first_two(vectors, dim, cuts, untried)
                for part in untried:
                    clusters[part].single = len(seeds[part]) < 2
                seeds = {part: own for part, own in seeds.items() if len(own) == 2}
                if seeds:
                    runs = lloyd(packed, seeds, tol=tol, max_iter=max_iter, parts={p: p for p in seeds})
                    new = [(part, run.centers, len(clusters) + 2 * i + 1, len(clusters) + 2 * i + 2) for i, (part, run) in enumerate(runs.items())]
                    packed = _cut_blocks(packed, new)
                    cuts += new
                    measure({p: c for _, centers, *halves in new for p, c in zip(halves, centers, strict=True)})
                    for part, _, first, second in new:
                        clusters[part].halves = first, second
                leaves = [node for node in leaves if not clusters[node.part].single]
                best = max(leaves, key=lambda node: (clusters[node.part].sse, -node.node_id), default=None)
            if not best:
                break
            best.split = split
            nodes += [Node(2 * split + i, best.node_id, part) for i, part in enumerate(clusters[best.part].halves)]
    finally:
        packed.unpersist()
    return ClusterTree(nodes, clusters, cuts)
