"""Density clusters against all pairwise distances."""

from __future__ import annotations

import numpy as np
import pytest

from centroidal.operators import density
from centroidal.operators.density import density_clusters
from tests.helpers import sql_rows


def expected_clusters(ids, x, radius_sq=7.0, least=10):
    away = np.square(x[:, None, 0] - x[None, :, 0])
    for i in (1, 2):
        away += np.square(x[:, None, i] - x[None, :, i])
    near = away <= radius_sq
    core = near.sum(axis=1) >= least
    cluster = {}
    for i in np.argsort(ids):
        if core[i] and i not in cluster:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in cluster:
                    cluster[j] = int(ids[i])
                    todo += np.flatnonzero(near[j] & core).tolist()
    out = {}
    for i, own in enumerate(ids):
        around = [cluster[j] for j in np.flatnonzero(near[i] & core)]
        out[int(own)] = (cluster[i] if core[i] else min(around, default=None), bool(core[i]))
    return out


def found(df):
    rows = df.collect()
    assert len({r.point_id for r in rows}) == len(rows)
    return {r.point_id: (r.cluster_id, r.is_core) for r in rows}


def test_observations(spark, sf0001):
    valid = "len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])"
    rows = sql_rows(sf0001, f"SELECT DISTINCT point_id, features FROM points WHERE {valid}")[1]
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    points = spark.read.parquet(f"{sf0001}/points.parquet").where("size(features) = 3 AND forall(features, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    assert found(density_clusters(points)) == expected_clusters(ids, x)


@pytest.mark.parametrize("block", [4096, 7])
def test_chains_crowds_and_edges(spark, monkeypatch, block):
    monkeypatch.setattr(density, "BLOCK_POINTS", block)
    draw = np.random.default_rng(3)
    crowds = [draw.normal(size=(150, 3)) * s + c for s, c in ((0.3, 0), (0.3, [2.9, 0, 0]), (1.2, [9, 9, -9]), (2.5, [-12, 0, 0]))]
    chain = np.column_stack([np.arange(60) * 0.5 + 20, np.zeros(60), np.zeros(60)])
    equal = np.repeat([[0.0, 40.0, 0.0], [-0.0, 40.0, 2.0], [50.0, 50.0, 50.0]], [9, 1, 9], axis=0)
    x = np.vstack([*crowds, chain, equal])
    ids = draw.permutation(len(x)) - 20
    rows = list(zip(ids.tolist(), x.tolist(), strict=True))
    points = spark.createDataFrame(rows + rows[::3], "point_id long, features array<double>")
    assert found(density_clusters(points)) == expected_clusters(ids, x)


def test_no_points_and_far_points(spark):
    points = spark.createDataFrame([(1, [0.0, 0.0, 0.0])], "point_id long, features array<double>")
    assert found(density_clusters(points)) == {1: (None, False)}
    assert found(density_clusters(points, least=1)) == {1: (1, True)}
    assert density_clusters(points.limit(0)).count() == 0
    with pytest.raises(ValueError, match="too large"):
        density_clusters(spark.createDataFrame([(1, [1e300, 0.0, 0.0])], points.schema))
