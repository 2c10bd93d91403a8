"""Fits straight from headerless number files, whose lines have no ids.

A line is told apart from equal ones by a running number, which gives every
point the same reproducible rank however the files are laid out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.operators.kmeans import KMeansResult, kmeans_fit, kmeans_sweep
from centroidal.operators.seeding import distinct_seed_rows, sample_rows
from centroidal.plans.common import MAX_ITER, parse_k_values
from centroidal.session import join_path
from centroidal.sources.sinks import read_text, write_partitioned, write_table, write_whole, written
from centroidal.sources.text import parse_point_lines, read_points

TOL = 1e-3
#: Equal lines numbered at once.
COPIES_AT_ONCE = 10_000


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Points with ``line_key``, ``<j>:<line>`` for the j-th of equal lines.

    Equal lines are counted first and numbered from their count, so no task
    sorts or gathers the copies of a frequent line.
    """
    counts = lines.groupBy("value").agg(F.count("*").alias("copies"))
    runs = counts.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("copies"), F.lit(COPIES_AT_ONCE))))
    last = F.least(F.col("copies"), F.col("start") + COPIES_AT_ONCE - 1)
    keyed = runs.select("value", F.explode(F.sequence("start", last)).alias("copy"))
    return parse_point_lines(keyed, keep={"line_key": F.concat_ws(":", "copy", "value")})


def _dimension(points: DataFrame) -> int:
    first = points.select(F.size("features").alias("n")).first()
    if first is None:
        raise ValueError("no points to cluster")
    return first["n"]


def run_fit_text_job(spark: SparkSession, points_path: str, k: int, out_dir: str, seed: int = 42, tol: float = TOL) -> KMeansResult:
    """Fit k-means to the points in text files; write each point with its cluster.

    Fails on a token that is no number, on lines of differing length, on
    fewer points than ``k`` and on an output folder that is already there.
    """
    points = read_points(spark, points_path)
    seeds = [r["_features"] for r in sample_rows(numbered_lines(read_text(spark, points_path)), k, seed, "line_key")]
    model = kmeans_fit(points, seeds, tol=tol, max_iter=MAX_ITER)
    members = model.transform(points).select("features", "cluster_id")
    write_whole(spark, out_dir, lambda attempt: write_partitioned(members, attempt, ["cluster_id"], spread=True))
    return model


def run_sweep_text_job(
    spark: SparkSession, points_path: str, k_path: str, out_dir: str, seed: int = 42, tol: float = TOL
) -> KMeansResult:
    """Fit every k of a text file to the points in text files; write the membership under ``k=<k>``.

    Raises when a k exceeds the distinct vectors, and as ``run_fit_text_job`` does.
    """
    ks = sorted(r["k"] for r in parse_k_values(read_text(spark, k_path)).collect())
    if not ks:
        raise ValueError("the list of cluster counts is empty")
    # The text is parsed once, not for every k.
    points = written(read_points(spark, points_path), "text-points")
    lines = numbered_lines(read_text(spark, points_path))
    seeds = [v for _, v in distinct_seed_rows(lines, ks[-1], seed, "line_key", dim=_dimension(points))]
    if len(seeds) < ks[-1]:
        raise ValueError(f"k={ks[-1]} exceeds the {len(seeds)} distinct vectors")
    result = kmeans_sweep(points, {k: seeds[:k] for k in ks}, key_name="k", key_type=T.IntegerType(), tol=tol, max_iter=MAX_ITER)

    def write(attempt: str) -> None:
        for k in ks:
            write_table(result.transform(points, key=k).select("features", "cluster_id"), join_path(attempt, f"k={k}"))

    write_whole(spark, out_dir, write)
    return result
