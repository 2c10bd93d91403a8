"""Nearest neighbours and isolation scores against all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from centroidal.operators import neighbours
from centroidal.operators.neighbours import nearest_entries
from centroidal.plans.density_jobs import isolation_scores, isolation_scores_job, run_density_clusters_job
from tests.helpers import assert_close, sql_rows

POINT = "point_id long, features array<double>"


def expected_scores(ids, x, neighbour=10):
    away = sum(np.square(x[:, None, i] - x[None, :, i]) for i in range(3))
    away.sort(axis=1)  # the first is the point itself
    return {int(i): math.sqrt(row[neighbour]) if len(x) > neighbour else None for i, row in zip(ids, away, strict=True)}


def test_observations(spark, sf0001):
    valid = "len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])"
    rows = sql_rows(sf0001, f"SELECT DISTINCT point_id, features FROM points WHERE {valid}")[1]
    expected = expected_scores([i for i, _ in rows], np.array([v for _, v in rows]))
    got = [tuple(r) for r in isolation_scores_job(spark, sf0001).collect()]
    assert_close(sorted(got), sorted(expected.items()), rel=1e-12)


def test_crowds_loners_and_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWD", 20)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 50)
    draw = np.random.default_rng(8)
    x = np.vstack([draw.normal(size=(500, 3)) * 0.01, draw.normal(size=(60, 3)) * 100, [[0, 0, 2.5e6], [0, 0, -9e8]], np.repeat([[5.0, 5, 5], [7, 7, 7]], [11, 4], axis=0)])
    rows = list(enumerate(x.tolist()))
    got = {r.point_id: r.isolation for r in isolation_scores(spark.createDataFrame(rows + rows[::2], POINT)).collect()}
    expected = expected_scores(range(len(x)), x)
    assert_close(sorted(got.items()), sorted(expected.items()), rel=1e-12)


def test_few_points(spark):
    rows = [(i, [float(i), 0.0, 0.0]) for i in range(11)]
    points = spark.createDataFrame(rows, POINT)
    assert {r.isolation for r in isolation_scores(points.where("point_id < 10")).collect()} == {None}
    assert {r.point_id: r.isolation for r in isolation_scores(points).collect()} == {i: max(i, 10.0 - i) for i in range(11)}
    assert isolation_scores(points.limit(0)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 1.0, 1.0]) for i in range(11)], POINT)
    assert {r.isolation for r in isolation_scores(same).collect()} == {0.0}


def test_ties_go_to_the_smaller_tag(spark):
    asking = spark.createDataFrame([("a", 0.0, 0.0), ("b", 50.0, 0.0)], "id string, x double, y double")
    entries = spark.createDataFrame([("n", 1.0, 0.0), ("m", 0.0, 1.0), ("z", -1.0, 0.0), ("far", 40.0, 0.0)], "tag string, x double, y double")
    got = {(r.id, r.place): (r.tag, r.distance_sq) for r in nearest_entries(asking, entries, ["x", "y"], 2).collect()}
    assert got == {("a", 1): ("m", 1.0), ("a", 2): ("n", 1.0), ("b", 1): ("far", 100.0), ("b", 2): ("n", 2401.0)}


def test_many_regions_in_as_few_rounds_as_one(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(neighbours, "written", lambda df, purpose, write=neighbours.written: steps.append(purpose) or write(df, purpose))
    monkeypatch.setattr(neighbours, "CROWD", 15)
    draw = np.random.default_rng(9)
    y = np.vstack([draw.integers(0, 12, size=(300, 2)), [[1e7, 0], [0, -1e7]]]).astype(float)
    x = np.vstack([draw.integers(-3, 15, size=(80, 2)), [[9e6, 5]]]).astype(float)
    asking = spark.createDataFrame([(i, *v) for i, v in enumerate(x.tolist())], "id long, x double, y double")
    entries = spark.createDataFrame([(f"t{i}", *v) for i, v in enumerate(y.tolist())], "tag string, x double, y double")
    got = sorted(tuple(r) for r in nearest_entries(asking, entries, ["x", "y"], 3).collect())
    away = [sorted((float(np.square(a - b).sum()), f"t{j}") for j, b in enumerate(y))[:3] for a in x]
    assert got == [(i, place, *entry) for i, own in enumerate(away) for place, entry in enumerate(own, 1)]
    assert steps == ["entries", "neighbours"]


def test_density_job_writes_all_points(spark, tmp_path):
    rows = [(i, [i / 10, 0.0, 0.0]) for i in range(12)] + [(50, [99.0, 0.0, 0.0]), (60, [1.0]), (61, [None, 1.0, 1.0])]
    out = run_density_clusters_job(spark.createDataFrame(rows, POINT), str(tmp_path / "out"))
    assert {r.point_id: r.cluster_id for r in spark.read.parquet(f"{out}/points").collect()} == {**dict.fromkeys(range(12), 0), 50: None}
    assert {r.point_id: r.reason for r in spark.read.parquet(f"{out}/invalid").collect()} == {60: "wrong_length", 61: "null_element"}
    with pytest.raises(FileExistsError):
        run_density_clusters_job(spark.createDataFrame(rows, POINT), out)
