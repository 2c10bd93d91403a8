"""Lloyd's k-means: hand-worked cases, error cases and a NumPy cross-check."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from centroidal import kmeans_fit, kmeans_sweep
from centroidal.operators import lloyd as lloyd_module
from centroidal.operators.lloyd import PointSet, lloyd
from tests import numpy_lloyd
from tests.helpers import assert_close


def frame(spark, points):
    rows = [(i, [float(v) for v in (p if isinstance(p, (list, tuple)) else [p])]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "point_id long, features array<double>")


HAND_CASES = [
    # points, initial centres, tol, final centres, deltas, final labels, sse
    ("two groups", [(0, 0), (0, 2), (10, 0), (10, 2)], [(0, 0), (10, 0)], 0.001,
     [(0, 1), (10, 1)], [2, 0], [0, 0, 1, 1], 4),
    ("local optimum", [(0, 0), (0, 2), (10, 0), (10, 2)], [(0, 0), (0, 2)], 0.001,
     [(5, 0), (5, 2)], [50, 0], [0, 1, 0, 1], 100),
    ("tie goes to lowest id", [0, 1, 2], [0, 2], 0.001, [0.5, 2], [0.25, 0], [0, 0, 1], 0.5),
    ("shifts are summed", [0, 1, 10, 11], [0, 10], 0.3, [0.5, 10.5], [0.5, 0], [0, 0, 1, 1], 1),
    ("equal to tol stops", [0, 1, 10, 11], [0, 10], 0.5, [0.5, 10.5], [0.5], [0, 0, 1, 1], 1),
    ("large tol still runs once", [0, 1, 10, 11], [0, 10], 5, [0.5, 10.5], [0.5], [0, 0, 1, 1], 1),
    ("empty cluster keeps its centre", [0, 1], [0, 100], 0.001, [0.5, 100], [0.25, 0], [0, 0], 0.5),
    ("label timing", [0, 0.25, 0.375, 1.25], [0, 0.375], 0.5, [0, 0.625], [0.0625], [0, 0, 1, 1], 0.515625),
    ("k=1, duplicates count", [1, 1, 1, 5], [5], 0.001, [2], [9, 0], [0, 0, 0, 0], 12),
]


def _vec(v):
    return [float(x) for x in (v if isinstance(v, (list, tuple)) else [v])]


@pytest.mark.parametrize("case", HAND_CASES, ids=[c[0] for c in HAND_CASES])
def test_hand_worked_fits(spark, case):
    _, points, init, tol, final, deltas, labels, sse = case
    df = frame(spark, points)
    result = kmeans_fit(df, [_vec(c) for c in init], tol=tol)
    run = result.run()
    assert_close([list(c) for c in run.centers], [_vec(c) for c in final])
    assert_close([d for _, d, _ in run.trace], [float(d) for d in deltas])
    got = {r["point_id"]: r["cluster_id"] for r in result.transform(df).collect()}
    assert [got[i] for i in range(len(points))] == labels
    assert_close(run.final_sse, float(sse))


def test_label_timing_last_step(spark):
    df = frame(spark, [0, 0.25, 0.375, 1.25])
    result = kmeans_fit(df, [[0.0], [0.375]], tol=0.5)
    got = {r["point_id"]: r["cluster_id"] for r in result.transform(df, labels="last_step").collect()}
    assert [got[i] for i in range(4)] == [0, 1, 1, 1]
    counts = {r["cluster_id"]: r["n"] for r in result.centers(labels="last_step").collect()}
    assert counts == {0: 1, 1: 3}


@pytest.mark.parametrize(
    "points,init,tol",
    [
        ([], [[0.0]], 0.001),
        ([1, 2], [[0.0]], -1.0),
        ([(1, 2), (3, 4)], [[0.0]], 0.001),
    ],
    ids=["empty input", "negative tol", "dimension mismatch"],
)
def test_rejects_bad_input(spark, points, init, tol):
    df = frame(spark, points) if points else spark.createDataFrame([], "point_id long, features array<double>")
    with pytest.raises(ValueError):
        kmeans_fit(df, init, tol=tol)


def test_rejects_non_finite_points(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [float("nan")])], "point_id long, features array<double>")
    with pytest.raises(ValueError):
        kmeans_fit(df, [[0.0]])


def test_rejects_k_above_rows(spark):
    with pytest.raises(ValueError):
        kmeans_fit(frame(spark, [1, 2]), [[0.0], [1.0], [2.0]])


def _valid(sf001, spark):
    from centroidal.plans.common import load_valid_points

    return load_valid_points(spark, sf001)


def _numpy_points(df):
    rows = df.select("features").collect()
    return np.array([r["features"] for r in rows], dtype=float)


def test_fit_matches_numpy(spark, sf001):
    from centroidal.plans.common import load_model

    points = _valid(sf001, spark)
    init = load_model(spark, sf001, 1)
    result = kmeans_fit(points, init, tol=1e-3)
    ref = numpy_lloyd.fit(_numpy_points(points), init, tol=1e-3)
    run = result.run()
    assert run.iterations == ref["iterations"]
    assert run.converged == ref["converged"]
    assert_close([list(c) for c in run.centers], ref["centers"].tolist(), rel=1e-9)
    assert run.final_counts == ref["counts"].tolist()
    assert run.last_counts == ref["last_counts"].tolist()
    assert_close([d for _, d, _ in run.trace], [d for _, d, _ in ref["trace"]], rel=1e-6, abs_tol=1e-9)
    sse = [s for _, _, s in run.trace]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(sse, sse[1:]))


def test_sweep_equals_separate_fits(spark, sf001):
    from centroidal.sources.tables import center_sets, collect_models

    points = _valid(sf001, spark)
    models = collect_models(center_sets(spark, sf001))
    sweep = kmeans_sweep(points, models, key_name="set_id")
    x = _numpy_points(points)
    for key, init in models.items():
        ref = numpy_lloyd.fit(x, init, tol=1e-3)
        run = sweep.run(key)
        assert run.iterations == ref["iterations"], key
        assert_close([list(c) for c in run.centers], ref["centers"].tolist(), rel=1e-9)
        assert run.final_counts == ref["counts"].tolist()


def test_weighted_fit_equals_plain_fit(spark, sf001):
    from centroidal.plans.common import load_model
    from centroidal.plans.fitting import distinct_vectors

    points = _valid(sf001, spark)
    init = load_model(spark, sf001, 1)
    plain = kmeans_fit(points, init).run()
    weighted = kmeans_fit(distinct_vectors(points), init, weight_col="weight").run()
    assert weighted.iterations == plain.iterations
    assert_close([list(c) for c in weighted.centers], [list(c) for c in plain.centers], rel=1e-9)
    assert weighted.final_counts == plain.final_counts


def test_resume_from_saved_iterations(spark, tmp_path):
    x = [(float(i % 7), float(i % 5) * 3.0) for i in range(200)]
    df = frame(spark, x)
    init = [list(x[0]), list(x[1]), list(x[2])]
    state = str(tmp_path / "state")
    first = kmeans_fit(df, init, tol=1e-9, max_iter=2, state_dir=state).run()
    assert first.iterations == 2
    resumed = kmeans_fit(df, init, tol=1e-9, max_iter=300, state_dir=state).run()
    fresh = kmeans_fit(df, init, tol=1e-9, max_iter=300).run()
    assert resumed.iterations == fresh.iterations
    assert_close([list(c) for c in resumed.centers], [list(c) for c in fresh.centers])
    assert [round(d, 12) for _, d, _ in resumed.trace] == [round(d, 12) for _, d, _ in fresh.trace]


def test_repartitioning_changes_nothing(spark, sf001):
    from centroidal.plans.common import load_model

    points = _valid(sf001, spark)
    init = load_model(spark, sf001, 1)
    a = kmeans_fit(points, init).run()
    b = kmeans_fit(points.repartition(13, F.col("point_id")), init).run()
    assert a.iterations == b.iterations
    assert_close([list(c) for c in a.centers], [list(c) for c in b.centers], rel=1e-9)


def test_rows_in_another_order_give_the_same_blocks(spark):
    rows = [([float(i % 7), float(i % 11)], i % 2) for i in range(30_000)]
    packed = []
    for order in (rows, rows[::-1], rows[9_000:] + rows[:9_000]):
        points = PointSet(spark.createDataFrame(order, "features array<double>, half int").coalesce(1), 2, part_col="half")
        packed.append(sorted((r.part, bytes(r.block)) for r in points.df.collect()))
        points.unpersist()
    assert packed[0] == packed[1] == packed[2]


def test_models_on_parts_equal_separate_fits(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(900, 2)).round(1)
    part = draw.integers(0, 3, 900)
    df = spark.createDataFrame([(v.tolist(), int(p)) for v, p in zip(x, part, strict=True)], "features array<double>, part int")
    seeds = {10 * p + k: x[part == p][:k].tolist() for p in range(3) for k in (2, 4)} | {99: x[:3].tolist()}
    points = PointSet(df, 2, part_col="part")
    runs = lloyd(points, seeds, parts={key: key // 10 for key in seeds if key != 99})
    for key, run in runs.items():
        expected = numpy_lloyd.fit(x if key == 99 else x[part == key // 10], seeds[key])
        assert_close([list(c) for c in run.centers], expected["centers"].tolist())
        assert (run.iterations, run.final_counts) == (expected["iterations"], expected["counts"].tolist())
    points.unpersist()


def test_only_points_near_borders_are_compared(monkeypatch):
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.normal(size=(30_001, 3)) * [1, 5, 50], draw.normal(size=(9_000, 3)) + [0, 0, 900]])
    points, cells = lloyd_module.in_cells(np.column_stack([x, draw.integers(1, 4, len(x))]), 3)
    assert sorted(map(tuple, points[:, :3])) == sorted(map(tuple, x))
    centers = [(0.0, 0.0, -40.0), (0.0, 0.0, 40.0), (0.0, 0.0, 40.0), (0.0, 0.0, 900.0)]
    compared = []

    def counted(part, own):
        compared.append(len(part))
        return squared_distances(part, own)

    squared_distances = lloyd_module.squared_distances
    monkeypatch.setattr(lloyd_module, "squared_distances", counted)
    run, _ = lloyd_module._kernel(3, [centers], [None])
    block = pa.RecordBatch.from_pydict({"block": [points.tobytes()], "part": [0], "cells": [cells.tobytes()]})
    found = [row for batch in run(iter([block])) for row in batch.to_pylist()]
    assert sum(compared) < len(x) / 4

    away = squared_distances(points[:, :3], np.array(centers))
    label, weight = away.argmin(axis=1), points[:, 3]
    assert [row["c"] for row in found] == [0, 1, 3]
    for row in found:
        own = label == row["c"]
        assert row["n"] == weight[own].sum()
        sums = (points[own, :3] * weight[own, None]).sum(axis=0)
        np.testing.assert_allclose([row["s0"], row["s1"], row["s2"], row["sse"]], [*sums, (away.min(axis=1) * weight)[own].sum()], rtol=1e-9, atol=1e-6)


def test_a_pass_reads_only_blocks_near_borders(spark, monkeypatch):
    monkeypatch.setattr(lloyd_module, "REGION_POINTS", 64)
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=(4_000, 3)), draw.normal(size=(4_000, 3)) + [9, 0, 0], np.ones((1_000, 3))])
    rows = spark.createDataFrame([(v, i % 2) for i, v in enumerate(x.tolist())], "features array<double>, half int").repartition(3)
    centers = [(0.0, 0.0, 0.0), (5.0, 1.0, 0.0), (9.0, 0.0, 0.0)]
    points = PointSet(rows, 3, part_col="half")
    read = []
    kernel = lloyd_module._add_blocks

    def noted(*given):
        totals, near_border = kernel(*given)
        read.append(len(near_border))
        return totals, near_border

    monkeypatch.setattr(lloyd_module, "_add_blocks", noted)
    try:
        found = lloyd(points, {0: centers, 1: centers, 2: centers[:1]}, tol=1e-3, max_iter=5, parts={0: 0, 1: 1})
        assert len(points.ids) > 100
        assert 0 < max(read) < len(points.ids) / 2
    finally:
        points.unpersist()
    for key, own in {0: x[::2], 1: x[1::2]}.items():
        now = np.array(centers)
        for _ in range(found[key].iterations):
            label = lloyd_module.squared_distances(own, now).argmin(axis=1)
            now = np.array([own[label == c].mean(axis=0) for c in range(3)])
        np.testing.assert_allclose(found[key].centers, now, rtol=1e-9, atol=1e-9)
        away = lloyd_module.squared_distances(own, now)
        assert found[key].final_counts == np.bincount(away.argmin(axis=1)).tolist()
        assert found[key].final_sse == pytest.approx(away.min(axis=1).sum())
    np.testing.assert_allclose(found[2].centers[0], x.mean(axis=0), rtol=1e-9, atol=1e-9)
