"""Gaussian mixtures by expectation-maximisation over packed points.

An iteration is one Spark job: every task adds up memberships, means and
covariances of its points about the current centres (so that large coordinates
cancel no digits) and returns one row per cluster.  The Spark driver holds the
parameters only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.lloyd import DISTANCES_AT_ONCE, PointSet, squared_distances

#: Added to every variance, so that no cluster collapses to a point or a plane.
LEAST_VARIANCE = 0.01


@dataclass
class Mixture:
    """``ids``, ``weights``, ``centers`` and ``covariances`` of the clusters; mean log-likelihood per iteration."""

    ids: list[int]
    weights: np.ndarray
    centers: np.ndarray
    covariances: np.ndarray
    trace: list[float] = field(default_factory=list)

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """Log of weight times normal density, one column per cluster.  Far points do not underflow."""
        out = np.empty((len(x), len(self.ids)))
        for k, (weight, center, covariance) in enumerate(zip(self.weights, self.centers, self.covariances, strict=True)):
            root = np.linalg.cholesky(covariance)
            scaled = np.linalg.solve(root, (x - center).T)
            constant = x.shape[1] / 2 * math.log(2 * math.pi) + np.log(np.diag(root)).sum()
            out[:, k] = (math.log(weight) if weight > 0 else -math.inf) - constant - np.square(scaled).sum(axis=0) / 2
        return out

    def memberships(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each cluster's share of every point, and the log of the summed densities."""
        logs = self.log_densities(x)
        top = logs.max(axis=1, keepdims=True)
        shares = np.exp(logs - top)
        total = shares.sum(axis=1, keepdims=True)
        return shares / total, (top + np.log(total))[:, 0]


def _sums(points: PointSet, centers: np.ndarray, shares: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Per cluster: membership, first and second moments about its centre, and its part of the log-likelihood."""
    dim, size = points.dim, 2 + points.dim + points.dim**2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centers), size))
        step = max(1, DISTANCES_AT_ONCE // len(centers))
        for batch in batches:
            for block in batch.column(0):
                rows = np.frombuffer(block.as_buffer(), float).reshape(-1, dim + 1)
                for start in range(0, len(rows), step):
                    x, weight = rows[start : start + step, :dim], rows[start : start + step, dim]
                    member, log = shares(x)
                    member = member * weight[:, None]
                    totals[0, -1] += log @ weight
                    for k, center in enumerate(centers):
                        away = x - center
                        own = member[:, k : k + 1] * away
                        totals[k, :-1] += np.concatenate([[member[:, k].sum()], own.sum(axis=0), (own.T @ away).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centers))), pa.array(totals.tolist())], ["k", "sums"])

    each = [F.sum(F.get("sums", i)).alias(f"s{i}") for i in range(size)]
    rows = points.df.mapInArrow(run, "k long, sums array<double>").groupBy("k").agg(*each).orderBy("k").collect()
    return np.array([r[1:] for r in rows])


def _update(before: Mixture, sums: np.ndarray) -> Mixture:
    """Parameters from summed memberships; a cluster that has lost all its members stays where it is."""
    dim = before.centers.shape[1]
    size = sums[:, 0]
    used = size > 0
    centers, covariances = before.centers.copy(), before.covariances.copy()
    shift = sums[used, 1 : dim + 1] / size[used, None]
    centers[used] += shift
    second = sums[used, dim + 1 : -1].reshape(-1, dim, dim) / size[used, None, None]
    covariances[used] = second - shift[:, :, None] * shift[:, None, :] + LEAST_VARIANCE * np.eye(dim)
    return Mixture(before.ids, size / size.sum(), centers, covariances, before.trace)


def fit_mixture(points: PointSet, centers: Sequence[Sequence[float]], tol: float = 1e-3, max_iter: int = 300) -> Mixture:
    """Fit one Gaussian per starting centre that is nearest to some point.

    Starts from whole memberships in the nearest centre (ties to the lowest
    id) and stops when the mean log-likelihood rises by at most ``tol``.
    """
    start = np.array(centers, float)

    def nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.eye(len(start))[squared_distances(x, start).argmin(axis=1)], np.zeros(len(x))

    sums = _sums(points, start, nearest)
    used = np.flatnonzero(sums[:, 0])
    dim = points.dim
    mixture = _update(Mixture(used.tolist(), np.ones(len(used)), start[used], np.zeros((len(used), dim, dim))), sums[used])
    for _ in range(max_iter):
        sums = _sums(points, mixture.centers, mixture.memberships)
        mixture.trace.append(float(sums[:, -1].sum() / sums[:, 0].sum()))
        if len(mixture.trace) > 1 and mixture.trace[-1] - mixture.trace[-2] <= tol or len(mixture.trace) == max_iter:
            break
        mixture = _update(mixture, sums)
    return mixture


def with_memberships(points: DataFrame, mixture: Mixture, id_col: str = "point_id") -> DataFrame:
    """``id_col, memberships``: for every row its share in each cluster, summing to 1."""
    kind = dict(points.dtypes)[id_col]
    ids = pa.array(mixture.ids, pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            shares = mixture.memberships(x)[0]
            own = pa.StructArray.from_arrays([pa.concat_arrays([ids] * len(x)), pa.array(shares.ravel())], ["cluster_id", "share"])
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(ids), own)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_col, "memberships"])

    coordinates = [F.get("features", i).alias(f"x{i}") for i in range(mixture.centers.shape[1])]
    return points.select(id_col, *coordinates).mapInArrow(run, f"{id_col} {kind}, memberships array<struct<cluster_id: int, share: double>>")
