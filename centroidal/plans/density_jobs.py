"""Jobs that look at how densely observations lie, without any centres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.density import density_clusters
from centroidal.operators.neighbours import nearest_lists
from centroidal.operators.validation import invalid_points, valid_points
from centroidal.plans.common import DIM, load_points, load_valid_points
from centroidal.session import join_path, new_work_dir
from centroidal.sources.sinks import write_table, write_whole, written


def run_density_clusters_job(points: DataFrame, out_dir: str) -> str:
    """Label every valid point with its dense area and write all under ``out_dir``.

    ``points`` holds the labelled points, noise included, ``invalid`` the rows
    set aside with their reason.  A folder that exists fails the job.
    """

    def write(attempt: str) -> None:
        write_table(invalid_points(points, "features", DIM), join_path(attempt, "invalid"))
        write_table(density_clusters(valid_points(points, "features", DIM)), join_path(attempt, "points"))

    return write_whole(points.sparkSession, out_dir, write)


def density_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense areas of the observations, written and read back: ``point_id, cluster_id, is_core``."""
    out = run_density_clusters_job(load_points(spark, folder), join_path(new_work_dir(spark, "density"), "result"))
    return spark.read.parquet(join_path(out, "points"))


def isolation_scores(points: DataFrame, neighbour: int = 10) -> DataFrame:
    """``point_id, isolation``: distance of every point to its ``neighbour``-th nearest other one.

    Null where there are fewer others.  Points with equal features are others
    at distance 0; repeated rows count once.
    """
    axes = [f"x{i}" for i in range(DIM)]
    coordinates = [(F.get("features", i) + 0.0).alias(x) for i, x in enumerate(axes)]
    rows = written(points.select("point_id", *coordinates).distinct(), "points")
    vectors = written(rows.groupBy(*axes).agg(F.min("point_id").alias("id"), F.count("*").alias("n")), "vectors")
    # Each vector stands for n points, itself for n - 1 others.
    nearest = nearest_lists(vectors.select("id", *axes), vectors.select(*axes, F.col("n").alias("tag")), axes, neighbour + 1)
    start = F.struct(F.lit(-1).cast("long").alias("others"), F.lit(None).cast("double").alias("reached"))

    def add(so_far: Column, entry: Column) -> Column:
        others = so_far["others"] + entry["tag"]
        reached = F.coalesce(so_far["reached"], F.when(others >= neighbour, entry["distance_sq"]))
        return F.struct(others.alias("others"), reached.alias("reached"))

    reached = nearest.select("id", F.sqrt(F.aggregate("found", start, add)["reached"]).alias("isolation"))
    scores = vectors.join(reached, "id", "left")
    return rows.join(scores.select(*axes, "isolation"), axes).select("point_id", "isolation")


def isolation_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far every observation is from its tenth nearest neighbour."""
    return isolation_scores(load_valid_points(spark, folder))
