"""Soft clusters: a Gaussian mixture fitted, its memberships and history written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from centroidal.operators.gaussian_mixture import Mixture, fit_mixture, with_memberships
from centroidal.operators.lloyd import PointSet
from centroidal.operators.validation import valid_points
from centroidal.plans.common import DIM, load_model, load_points
from centroidal.session import join_path, new_work_dir
from centroidal.sources.sinks import write_table, write_whole


def run_gaussian_mixture_job(points: DataFrame, centers: Sequence[Sequence[float]], out_dir: str) -> Mixture:
    """Fit the valid rows from starting centres and write the outcome under ``out_dir``.

    ``memberships`` holds every valid row's share in each cluster,
    ``likelihood`` the mean log-likelihood of every iteration.  The folder
    appears when both are complete; one that exists fails the job.
    """
    spark = points.sparkSession
    valid = valid_points(points, "features", DIM)
    packed = PointSet(valid, DIM)
    try:
        mixture = fit_mixture(packed, centers)
    finally:
        packed.unpersist()
    trace = spark.createDataFrame(list(enumerate(mixture.trace)), "iteration int, log_likelihood double")

    def write(attempt: str) -> None:
        write_table(with_memberships(valid, mixture), join_path(attempt, "memberships"))
        write_table(trace.coalesce(1), join_path(attempt, "likelihood"))

    write_whole(spark, out_dir, write)
    return mixture


def gaussian_mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture started from saved set 2: ``cluster_id, weight, center, covariance``."""
    out = join_path(new_work_dir(spark, "mixture"), "result")
    found = run_gaussian_mixture_job(load_points(spark, folder), load_model(spark, folder, 2), out)
    rows = zip(found.ids, found.weights.tolist(), found.centers.tolist(), found.covariances.tolist(), strict=True)
    return spark.createDataFrame(list(rows), "cluster_id int, weight double, center array<double>, covariance array<array<double>>")
