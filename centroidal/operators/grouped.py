"""One k-means model per group (station, customer, ...), for any number of groups.

Most groups fit in a task: their points meet their seeds there, and the whole
fit runs at once, so thousands of models take one Spark job.  A group too large
for that is packed into blocks over many tasks and fitted in shared passes with
the other large ones.  Of these alone the Spark driver holds the centres.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import coord_names
from centroidal.operators.lloyd import DISTANCES_AT_ONCE, PointSet, lloyd, squared_distances
from centroidal.sources.sinks import written

#: Rows of a group that one task fits alone.
GROUP_ROWS = 1_000_000
#: Large groups that are fitted in the same passes.
LARGE_AT_ONCE = 5_000


def _totals(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows nearest each centre, and the sums of their coordinates."""
    counts, sums = np.zeros(len(centers), np.int64), np.zeros(centers.shape)
    step = max(1, DISTANCES_AT_ONCE // len(centers))
    for start in range(0, len(x), step):
        part = x[start : start + step]
        label = squared_distances(part, centers).argmin(axis=1)
        counts += np.bincount(label, minlength=len(centers))
        sums += np.column_stack([np.bincount(label, column, len(centers)) for column in part.T])
    return counts, sums


def fit_in_memory(x: np.ndarray, centers: np.ndarray, tol: float, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Final centres and the rows nearest each; empty clusters stay where they are."""
    for _ in range(max_iter):
        counts, sums = _totals(x, centers)
        moved = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
        shift = float(np.square(moved - centers).sum())
        centers = moved
        if shift <= tol:
            break
    return centers, _totals(x, centers)[0]


def kmeans_fit_per_group(
    points: DataFrame,
    seeds: DataFrame,
    group_col: str,
    dim: int,
    features_col: str = "features",
    tol: float = 1e-3,
    max_iter: int = 300,
) -> DataFrame:
    """Fit every group's model from its seeds: ``group, cluster_id, center, n``.

    ``seeds`` holds ``group, cluster_id, center`` (ids from 0 per group);
    groups without seeds, and rows without a group, are left out.  ``n``
    counts the group's rows nearest each final centre (0 for an empty one).
    """
    if tol < 0:
        raise ValueError(f"tol must be non-negative, got {tol}")
    names = coord_names(dim)
    rows = points.where(F.col(group_col).isNotNull()).select(group_col, *[F.get(features_col, i).cast("double").alias(n) for i, n in enumerate(names)])
    seeds = written(seeds.where(F.col(group_col).isNotNull()).select(group_col, F.col("cluster_id").cast("int").alias("cluster_id"), "center"), "group-seeds")
    kind = dict(seeds.dtypes)[group_col]
    schema = f"{group_col} {kind}, cluster_id int, center array<double>, n long"
    large = [r[0] for r in rows.groupBy(group_col).count().where(F.col("count") > GROUP_ROWS).select(group_col).collect()]

    def fit(own: pa.Table, start: pa.Table) -> pa.Table:
        start = start.sort_by("cluster_id")
        centers = np.array(start.column("center").to_pylist(), float).reshape(-1, dim)
        counts = np.zeros(0, np.int64)
        if len(centers) and len(own):
            centers, counts = fit_in_memory(np.column_stack([own.column(n).to_numpy() for n in names]), centers, tol, max_iter)
        start = start.slice(0, len(counts))
        columns = [start.column(group_col), start.column("cluster_id"), pa.array(list(centers[: len(counts)]), pa.list_(pa.float64())), pa.array(counts)]
        return pa.table(columns, [group_col, "cluster_id", "center", "n"])

    small_rows, small_seeds = rows, seeds
    if large:
        spark = points.sparkSession
        listed = written(spark.createDataFrame([(g,) for g in large], f"{group_col} {kind}"), "large-groups")
        small_rows, small_seeds = (df.join(listed, group_col, "left_anti") for df in (rows, seeds))
    fitted = [small_rows.groupBy(group_col).cogroup(small_seeds.groupBy(group_col)).applyInArrow(fit, schema)]
    fitted += [_fit_large(rows, seeds, large[i : i + LARGE_AT_ONCE], group_col, dim, tol, max_iter, schema) for i in range(0, len(large), LARGE_AT_ONCE)]
    return written(reduce(DataFrame.union, fitted), "group-models")


def _fit_large(rows: DataFrame, seeds: DataFrame, groups: Sequence, group_col: str, dim: int, tol: float, max_iter: int, schema: str) -> DataFrame:
    """Groups of many rows each, fitted over blocks in shared passes."""
    spark = rows.sparkSession
    kind = dict(seeds.dtypes)[group_col]
    numbered = F.broadcast(spark.createDataFrame(list(zip(groups, range(len(groups)), strict=True)), f"{group_col} {kind}, part int"))
    start: dict[int, list] = {}
    for row in seeds.join(numbered, group_col).orderBy("part", "cluster_id").collect():
        start.setdefault(row["part"], []).append(row["center"])
    if not start:
        return spark.createDataFrame([], schema)
    packed = PointSet(rows.join(numbered, group_col).select(F.array(*coord_names(dim)).alias("features"), "part"), dim, part_col="part")
    try:
        runs = lloyd(packed, start, tol=tol, max_iter=max_iter, parts={part: part for part in start})
    finally:
        packed.unpersist()
    found = [(groups[p], i, list(c), n) for p, run in runs.items() for i, (c, n) in enumerate(zip(run.centers, run.final_counts, strict=True))]
    return spark.createDataFrame(found, schema)
