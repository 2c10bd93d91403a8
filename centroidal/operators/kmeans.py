"""Public k-means API: fit one model, or many in one shared pass.

    result = kmeans_fit(points, initial_centers, tol=1e-3)
    result.centers()      # cluster_id, center, n
    result.trace()        # iteration, delta, sse
    result.transform(df)  # df + cluster_id, distance_sq

``kmeans_sweep`` takes ``{model key: starting centres}`` and fits every
model over the same points, one Spark job per iteration for all of them;
each model stops on its own and then stays fixed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.operators.assign import assign_clusters
from centroidal.operators.lloyd import (
    DEFAULT_MAX_ITER,
    DEFAULT_TOL,
    ModelRun,
    PointSet,
    centers_frame,
    lloyd,
    summary_frame,
    trace_frame,
)


class KMeansResult:
    """Fitted centres of one or more models, with their history."""

    def __init__(
        self,
        spark: SparkSession,
        runs: Mapping[int, ModelRun],
        dim: int,
        key_name: str | None,
        key_type: T.DataType = T.LongType(),
    ) -> None:
        self.spark = spark
        self.runs = dict(runs)
        self.dim = dim
        self.key_name = key_name
        self.key_type = key_type

    # -- model access -------------------------------------------------------
    def keys(self) -> list[int]:
        return sorted(self.runs)

    def run(self, key: int | None = None) -> ModelRun:
        if key is None:
            if len(self.runs) != 1:
                raise ValueError("several models: name the one you want")
            return next(iter(self.runs.values()))
        return self.runs[key]

    def cluster_centers(self, key: int | None = None) -> list[tuple[float, ...]]:
        return list(self.run(key).centers)

    # -- results as DataFrames ----------------------------------------------
    def centers(self, labels: str = "final", with_status: bool = False) -> DataFrame:
        """``[key,] cluster_id, center, n``; optionally ``iterations, converged``."""
        extra = {}
        if with_status:
            extra = {
                "iterations": (T.IntegerType(), lambda r: r.iterations),
                "converged": (T.BooleanType(), lambda r: bool(r.converged)),
            }
        return centers_frame(self.spark, self.runs, self.key_name, self.key_type, labels, extra)

    def trace(self) -> DataFrame:
        """``key, iteration, delta, sse``: every iteration run, numbered from 0."""
        return trace_frame(self.spark, self.runs, self.key_name or "model", self.key_type)

    def summary(self) -> DataFrame:
        """``key, iterations, converged, last_delta, sse`` per model."""
        return summary_frame(self.spark, self.runs, self.key_name or "model", self.key_type)

    def center_values(self, id_base: int = 0) -> DataFrame:
        """Final centres in long form: ``[key,] cluster_id, dim, value``.

        ``id_base=1`` numbers clusters from 1 instead of 0.
        """
        keys = [self.key_name] if self.key_name else []
        return self.centers().select(*keys, "cluster_id", F.posexplode("center").alias("dim", "value")).select(
            *keys,
            (F.col("cluster_id") + F.lit(id_base)).cast("int").alias("cluster_id"),
            F.col("dim").cast("int").alias("dim"),
            "value",
        )

    # -- labelling ------------------------------------------------------------
    def transform(
        self,
        df: DataFrame,
        features_col: str = "features",
        key: int | None = None,
        labels: str = "final",
    ) -> DataFrame:
        """``df`` with ``cluster_id`` and ``distance_sq`` under one model."""
        run = self.run(key)
        centers = run.centers if labels == "final" else run.previous
        return assign_clusters(df, centers, features_col)


def _fit(points, initial, dim, features_col, weight_col, tol, max_iter, state_dir, key_name, key_type):
    ps = PointSet(points, dim, features_col=features_col, weight_col=weight_col)
    try:
        for key, centers in initial.items():
            if weight_col is None and len(centers) > ps.rows:
                raise ValueError(f"model {key}: k={len(centers)} exceeds the {ps.rows} points")
        runs = lloyd(ps, initial, tol=tol, max_iter=max_iter, state_dir=state_dir)
    finally:
        ps.unpersist()
    return KMeansResult(points.sparkSession, runs, dim, key_name, key_type)


def kmeans_fit(
    points: DataFrame,
    initial_centers: Sequence[Sequence[float]],
    *,
    features_col: str = "features",
    weight_col: str | None = None,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    state_dir: str | None = None,
) -> KMeansResult:
    """Lloyd's k-means for one model from given starting centres.

    ``weight_col`` makes each row stand for that many identical points, so a
    fit over distinct vectors with their counts equals the fit over all rows.
    ``state_dir`` saves every iteration and lets a restarted fit resume.
    """
    centers = [tuple(float(v) for v in c) for c in initial_centers]
    if not centers:
        raise ValueError("k must be at least 1")
    return _fit(points, {0: centers}, len(centers[0]), features_col, weight_col, tol, max_iter, state_dir, None,
                T.LongType())


def kmeans_sweep(
    points: DataFrame,
    models: Mapping[int, Sequence[Sequence[float]]],
    *,
    key_name: str = "k",
    key_type: T.DataType = T.IntegerType(),
    features_col: str = "features",
    weight_col: str | None = None,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    state_dir: str | None = None,
) -> KMeansResult:
    """Fit several models over the same points in shared passes.

    Each model equals a separate ``kmeans_fit`` from its own starting centres.
    """
    if not models:
        raise ValueError("no models to fit")
    initial = {int(k): [tuple(float(v) for v in c) for c in cs] for k, cs in models.items()}
    dims = {len(c) for cs in initial.values() for c in cs}
    if len(dims) != 1:
        raise ValueError(f"models have mixed dimensions {sorted(dims)}")
    return _fit(points, initial, dims.pop(), features_col, weight_col, tol, max_iter, state_dir, key_name, key_type)
