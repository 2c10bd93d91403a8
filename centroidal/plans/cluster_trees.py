"""Nested clusters of the observations, from one tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centroidal.operators.bisecting import ClusterTree, bisecting_kmeans
from centroidal.operators.validation import valid_points
from centroidal.plans.common import DIM, load_points
from centroidal.session import join_path, new_work_dir
from centroidal.sources.sinks import write_table, write_whole


def run_bisecting_kmeans_job(points: DataFrame, out_dir: str, splits: int = 19) -> ClusterTree:
    """Grow a tree over the valid rows; write each row's undivided node under ``out_dir``, which must be new."""
    valid = valid_points(points, "features", DIM)
    tree = bisecting_kmeans(valid, splits, DIM)
    write_whole(points.sparkSession, out_dir, lambda attempt: write_table(tree.transform(valid), attempt))
    return tree


def bisecting_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """A tree with up to 20 undivided clusters: ``node_id, parent_id, split, n, center, sse``."""
    points = load_points(spark, folder)
    return run_bisecting_kmeans_job(points, join_path(new_work_dir(spark, "cluster-tree"), "nodes")).frame(points)
