"""Gaussian mixtures against expectation-maximisation written plainly in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from centroidal.operators.gaussian_mixture import fit_mixture
from centroidal.operators.lloyd import PointSet
from centroidal.plans.mixtures import gaussian_mixture_job, run_gaussian_mixture_job
from tests import numpy_lloyd
from tests.helpers import assert_close, sql_rows


def plain_mixture(x, centers, tol=1e-3):
    shares = np.eye(len(centers))[numpy_lloyd.nearest(x, np.array(centers))[0]]
    ids = np.flatnonzero(shares.sum(axis=0))
    shares, trace = shares[:, ids], []
    while True:
        weights = shares.mean(axis=0)
        means = (shares.T @ x) / shares.sum(axis=0)[:, None]
        covs = [((x - m).T * s) @ (x - m) / s.sum() + 0.01 * np.eye(x.shape[1]) for m, s in zip(means, shares.T, strict=True)]
        logs = np.column_stack([
            np.log(w) - 0.5 * (np.log(2 * np.pi) * x.shape[1] + np.linalg.slogdet(c)[1] + np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m))
            for w, m, c in zip(weights, means, covs, strict=True)
        ])
        whole = np.logaddexp.reduce(logs, axis=1)
        trace.append(whole.mean())
        if len(trace) > 1 and trace[-1] - trace[-2] <= tol or len(trace) == 300:
            return ids.tolist(), weights, means, np.array(covs), trace
        shares = np.exp(logs - whole[:, None])


def test_job_equals_plain_fit(spark, sf0001):
    valid = "len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])"
    x = np.array([r[0] for r in sql_rows(sf0001, f"SELECT features FROM points WHERE {valid}")[1]])
    centers = [r[1] for r in sql_rows(sf0001, "SELECT DISTINCT cluster_id, center FROM center_sets WHERE set_id = 2 ORDER BY 1")[1]]
    ids, weights, means, covs, _ = plain_mixture(x, centers)
    got = [tuple(r) for r in gaussian_mixture_job(spark, sf0001).orderBy("cluster_id").collect()]
    assert_close(got, list(zip(ids, weights.tolist(), means.tolist(), covs.tolist(), strict=True)), rel=1e-6, abs_tol=1e-6)


def test_written_memberships_and_likelihood(spark, tmp_path):
    draw = np.random.default_rng(0)
    # Two stretched groups that overlap, and a reading far from both.
    x = np.vstack([draw.normal(size=(400, 3)) * [5, 1, 1], draw.normal(size=(200, 3)) * [1, 1, 9] + 3, [[0, 0, 2.5e6]]])
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, [1.0, float("nan"), 0.0]), (901, None)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>")
    out, start = str(tmp_path / "out"), [[0.0] * 3, [3.0] * 3, [1e9] * 3]
    found = run_gaussian_mixture_job(points, start, out)
    ids, weights, means, _, trace = plain_mixture(x, start)
    assert found.ids == ids == [0, 1]
    assert_close([found.weights.tolist(), found.centers.tolist(), found.trace], [weights.tolist(), means.tolist(), trace], rel=1e-7)
    written = spark.read.parquet(f"{out}/memberships").collect()
    assert sorted(r.point_id for r in written) == list(range(601))
    assert all([m.cluster_id for m in r.memberships] == [0, 1] and sum(m.share for m in r.memberships) == pytest.approx(1) for r in written)
    trace = [r.log_likelihood for r in spark.read.parquet(f"{out}/likelihood").orderBy("iteration").collect()]
    assert trace == found.trace and all(b >= a - 1e-9 for a, b in zip(trace, trace[1:], strict=False))
    with pytest.raises(FileExistsError):
        run_gaussian_mixture_job(points, start, out)


def test_equal_points(spark):
    points = PointSet(spark.createDataFrame([([1.0, 2.0],)] * 5, "features array<double>"), 2)
    found = fit_mixture(points, [[0.0, 0.0], [1.0, 2.0]])
    assert (found.ids, found.weights.tolist(), found.centers.tolist()) == ([1], [1.0], [[1.0, 2.0]])
    assert_close(found.covariances.tolist(), [[[0.01, 0.0], [0.0, 0.01]]])
    points.unpersist()
