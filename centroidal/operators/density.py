"""Clusters of any shape: dense areas joined through their neighbours, the rest noise.

Space is cut into cells so small that all points of a cell are neighbours.  A
cell with enough points needs no comparison within: all are core points of one
cluster.  Only the few points of sparse cells are compared one by one, with
packed blocks of the cells around them, so a crowded cell is read in pieces by
a bounded number of points.  Whether two cells touch is decided by the boxes of
their parts, and by points only where the boxes leave it open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.operators.components import connected_components
from centroidal.sources.sinks import written

CELL = ["cx", "cy", "cz"]
XYZ = ["x", "y", "z"]
#: Points in a packed block of a cell.
BLOCK_POINTS = 4096
#: Parts of a cell along each side, for the boxes that show which cells touch.
PARTS = 8
#: Cell numbers beyond this lose precision.
MOST_CELLS = 2.0**50


def _around(points: DataFrame, width: float, radius_sq: float) -> DataFrame:
    """Every point once for each cell, its own included, that may hold a neighbour."""
    i = F.col("i")
    steps = [i % 5 - 2, F.floor(i / 5) % 5 - 2, F.floor(i / 25) - 2]
    near = points.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(124))))
    near = near.select(*points.drop(*CELL).columns, *[(F.col(c) + s).cast("long").alias(c) for c, s in zip(CELL, steps, strict=True)])
    gaps = [F.greatest(F.col(c) * width - F.col(x), F.col(x) - (F.col(c) + 1) * width, F.lit(0.0)) for c, x in zip(CELL, XYZ, strict=True)]
    return near.where(sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= radius_sq * (1 + 1e-9))


def _packed(vectors: DataFrame) -> DataFrame:
    """``CELL, block``: coordinates and counts of a cell's vectors, at most ``BLOCK_POINTS`` in a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.column_stack([c.to_numpy() for c in batch.columns[:3]])
            rows = np.column_stack([c.to_numpy().astype(float) for c in batch.columns[3:]])
            edges = [0, *(np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1).tolist(), len(cells)]
            cuts = [(i, min(i + BLOCK_POINTS, b)) for a, b in zip(edges, edges[1:], strict=False) for i in range(a, b, BLOCK_POINTS)]
            blocks = pa.array([rows[a:b].tobytes() for a, b in cuts], pa.binary())
            yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in cells[[a for a, _ in cuts]].T], blocks], [*CELL, "block"])

    order = [*CELL, *XYZ]
    rows = vectors.select(*order, "n").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(rows.mapInArrow(pack, "cx long, cy long, cz long, block binary"), "cells")


def _count_near(asking: DataFrame, packed: DataFrame, width: float, radius_sq: float) -> DataFrame:
    """``id, CELL, near``: how many points of each cell around are neighbours of the asking ones (none: no row).

    At most as many points ask a cell as the sparse cells around it hold.
    """
    asked = _around(asking.select("id", *XYZ, *CELL), width, radius_sq).groupBy(*CELL).agg(F.collect_list(F.struct("id", *XYZ)).alias("asking"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, block in enumerate(batch.column(3)):
                own = batch.column(4)[row].values
                ids = own.field(0).to_numpy()
                x = np.column_stack([own.field(i).to_numpy() for i in (1, 2, 3)])
                rows = np.frombuffer(block.as_buffer(), float).reshape(-1, 4)
                away = sum(np.square(x[:, i : i + 1] - rows[:, i]) for i in range(3))
                near = (away <= radius_sq) @ rows[:, 3]
                hit = np.flatnonzero(near)
                found.append([ids[hit], *[np.full(len(hit), batch.column(i)[row].as_py()) for i in range(3)], near[hit]])
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", *CELL, "near"])

    pairs = packed.join(asked, CELL).select(*CELL, "block", "asking").mapInArrow(count, "id long, cx long, cy long, cz long, near long")
    return pairs.groupBy("id", *CELL).agg(F.sum("near").alias("near"))


def _touching(core: DataFrame, width: float, radius_sq: float) -> DataFrame:
    """Links ``a, b`` between the nodes of cells that hold neighbouring core points; ``core`` has ``node``."""
    part = F.lit(0)
    for x, c in zip(XYZ, CELL, strict=True):
        part = part * PARTS + F.least(F.greatest(F.floor((F.col(x) / width - F.col(c)) * PARTS), F.lit(0)), F.lit(PARTS - 1))
    core = core.withColumn("part", part)
    ends = [f(x).alias(f"{name}_{x}") for name, f in (("low", F.min), ("high", F.max)) for x in XYZ]
    box = ["part", *[f"{name}_{x}" for name in ("low", "high") for x in XYZ]]
    boxes = core.groupBy(*CELL, "node", "part").agg(*ends).groupBy(*CELL, "node").agg(F.collect_list(F.struct(*box)).alias("boxes"))
    boxes = written(boxes, "boxes")
    i = F.col("i")
    steps = [i % 5 - 2, F.floor(i / 5) % 5 - 2, F.floor(i / 25) - 2]
    # Half of the cells around: the other half looks back.
    others = boxes.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(61)))).select(
        *[(F.col(c) + s).cast("long").alias(c) for c, s in zip(CELL, steps, strict=True)], F.col("node").alias("b"), F.col("boxes").alias("theirs")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(boxes: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            own = boxes.values
            sides = np.column_stack([own.field(i).to_numpy() for i in range(1, 7)])
            return own.field(0).to_numpy(), sides[:, :3], sides[:, 3:]

        for batch in batches:
            out = []
            for a, own, b, theirs in zip(*batch.columns, strict=True):
                (part_a, low_a, high_a), (part_b, low_b, high_b) = read(own), read(theirs)
                gap = np.maximum(np.maximum(low_a[:, None] - high_b, low_b - high_a[:, None]), 0)
                span = np.maximum(high_a[:, None] - low_b, high_b - low_a[:, None])
                least, most = (np.square(d[..., 0]) + np.square(d[..., 1]) + np.square(d[..., 2]) for d in (gap, span))
                if (most <= radius_sq).any():
                    out.append((a.as_py(), b.as_py(), None, None))
                else:
                    out += [(a.as_py(), b.as_py(), int(part_a[i]), int(part_b[j])) for i, j in np.argwhere(least <= radius_sq)]
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "part_a", "part_b"])

    pairs = boxes.select(*CELL, F.col("node").alias("a"), "boxes").join(others, CELL).select("a", "boxes", "b", "theirs")
    pairs = written(pairs.mapInArrow(compare, "a long, b long, part_a long, part_b long"), "touching")
    own = core.select(F.col("node").alias("a"), F.col("part").alias("part_a"), *XYZ)
    other = core.select(F.col("node").alias("b"), F.col("part").alias("part_b"), *[F.col(x).alias(f"{x}2") for x in XYZ])
    square: list[Column] = [(F.col(x) - F.col(f"{x}2")) * (F.col(x) - F.col(f"{x}2")) for x in XYZ]
    open_pairs = pairs.where("part_a IS NOT NULL").join(own, ["a", "part_a"]).join(other, ["b", "part_b"])
    close = open_pairs.where(square[0] + square[1] + square[2] <= radius_sq).select("a", "b")
    return pairs.where("part_a IS NULL").select("a", "b").union(close).distinct()


def density_clusters(points: DataFrame, radius_sq: float = 7.0, least: int = 10) -> DataFrame:
    """``point_id, cluster_id, is_core`` for points ``point_id, features`` in three dimensions.

    Points at a squared distance up to ``radius_sq`` are neighbours, each also
    of itself; one with ``least`` neighbours is a core point.  Core points that
    are linked by neighbouring ones share a cluster, named by the lowest id
    among them.  Other points join the lowest cluster of a neighbouring core
    point; those without one are noise (null).  Repeated rows count once.
    """
    width = math.sqrt(radius_sq / 3) * (1 - 1e-9)
    coordinates = [(F.get("features", i) + 0.0).alias(x) for i, x in enumerate(XYZ)]
    rows = written(points.select("point_id", *coordinates).distinct(), "points")
    cell = [F.floor(F.col(x) / width).alias(c) for x, c in zip(XYZ, CELL, strict=True)]
    far = rows.agg(*[F.max(F.abs(F.col(x))) for x in XYZ]).first()
    if max(v or 0.0 for v in far) / width > MOST_CELLS:
        raise ValueError("coordinates are too large for this radius")

    vectors = rows.groupBy(*XYZ).agg(F.count("*").alias("n"), F.min("point_id").alias("id")).select("id", "n", *XYZ, *cell)
    vectors = written(vectors, "vectors")
    sizes = vectors.groupBy(*CELL).agg(F.sum("n").alias("size"))
    vectors = written(vectors.join(sizes, CELL), "vectors")
    sparse = vectors.where(F.col("size") < least)
    near = _count_near(sparse, _packed(vectors), width, radius_sq).groupBy("id").agg((F.sum("near") >= least).alias("enough"))
    judged = written(vectors.join(near, "id", "left").withColumn("is_core", (F.col("size") >= least) | F.coalesce("enough", F.lit(False))), "judged")

    core = judged.where("is_core").select("id", "n", *XYZ, *CELL)
    nodes = written(core.groupBy(*CELL).agg(F.min("id").alias("node")), "nodes")
    links = _touching(core.join(nodes, CELL), width, radius_sq)
    roots = connected_components(links.union(nodes.select("node", F.col("node").alias("b"))))
    clusters = written(nodes.join(roots, "node").select(*CELL, F.col("root").alias("cluster_id")), "clusters")

    edge = judged.where("NOT is_core")
    joined = _count_near(edge, _packed(core), width, radius_sq).join(clusters, CELL).groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))
    labelled = core.join(clusters, CELL).select(*XYZ, "cluster_id", F.lit(True).alias("is_core"))
    labelled = labelled.union(edge.join(joined, "id", "left").select(*XYZ, "cluster_id", F.lit(False)))
    return rows.join(labelled, XYZ).select("point_id", "cluster_id", "is_core")
