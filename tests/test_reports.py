"""Reports without a SQL statement, checked by brute force on the driver."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from centroidal.plans import fitting, model_reports, quality
from centroidal.plans.common import load_model, load_valid_points
from tests import numpy_lloyd
from tests.helpers import assert_close


def _labelled(spark, folder):
    rows = model_reports.labelled_points(spark, folder).select("point_id", "features", "cluster_id", "distance_sq")
    return rows.collect()


def test_member_chunks_are_sorted_and_bounded(spark, sf0001):
    labelled = model_reports.labelled_points(spark, sf0001)
    got = model_reports.chunked_members(labelled, chunk=7).collect()
    by_cluster = {}
    for r in labelled.collect():
        by_cluster.setdefault(r["cluster_id"], []).append(list(r["features"]))
    for members in by_cluster.values():
        members.sort()
    rebuilt = {}
    for r in sorted(got, key=lambda r: (r["cluster_id"], r["chunk"])):
        assert len(r["members"]) <= 7
        rebuilt.setdefault(r["cluster_id"], []).extend(r["members"])
    assert rebuilt == by_cluster
    for r in got:
        full = by_cluster[r["cluster_id"]]
        assert r["members"] == full[r["chunk"] * 7 : r["chunk"] * 7 + 7]


def test_distance_quantiles_within_rank_error(spark, sf001):
    rows = _labelled(spark, sf001)
    dist = {}
    for r in rows:
        dist.setdefault(r["cluster_id"], []).append(math.sqrt(r["distance_sq"]))
    for r in model_reports.distance_quantiles_approx(spark, sf001).collect():
        ds = sorted(dist[r["cluster_id"]])
        n = len(ds)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, d in enumerate(ds) if d == v]
            assert positions, f"{v} is not a distance of cluster {r['cluster_id']}"
            assert min(abs(p - exact) for p in positions) <= 0.01 * n + 1


def test_distinct_vector_estimate_within_five_percent(spark, sf001):
    got = fitting.distinct_point_weights(spark, sf001).count()
    row = __import__("centroidal.plans.landing", fromlist=["x"]).approx_distinct_vectors(spark, sf001).first()
    assert row["rows"] == load_valid_points(spark, sf001).count()
    assert abs(row["distinct_vectors"] - got) <= 0.05 * got


def test_davies_bouldin_matches_numpy(spark, sf001):
    rows = _labelled(spark, sf001)
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster_id"], []).append(r["features"])
    means = {c: np.mean(np.array(v), axis=0) for c, v in groups.items()}
    spread = {c: float(np.mean(np.linalg.norm(np.array(v) - means[c], axis=1))) for c, v in groups.items()}
    ids = sorted(groups)
    worst = []
    for i in ids:
        worst.append(max((spread[i] + spread[j]) / np.linalg.norm(means[i] - means[j]) for j in ids if j != i))
    got = quality.davies_bouldin_index(spark, sf001).first()
    assert got["clusters"] == len(ids)
    assert_close(got["db"], float(np.mean(worst)), rel=1e-9)


def _rank(seed, pid):
    return hashlib.md5(f"{seed}:{pid}".encode()).hexdigest()


def test_best_of_seeds_keeps_the_lowest_sse(spark, sf001):
    valid = [(r["point_id"], list(r["features"])) for r in load_valid_points(spark, sf001).collect()]
    x = np.array([f for _, f in valid])
    best = None
    for seed in range(42, 47):
        order = sorted(valid, key=lambda r: (_rank(seed, r[0]), r[0]))[:10]
        ref = numpy_lloyd.fit(x, [f for _, f in order], tol=0.5)
        if best is None or ref["sse"] < best[1]["sse"]:
            best = (seed, ref)
    got = sorted(fitting.kmeans_best_of_seeds(spark, sf001).collect(), key=lambda r: r["cluster_id"])
    assert {r["seed"] for r in got} == {best[0]}
    assert_close([list(r["center"]) for r in got], best[1]["centers"].tolist(), rel=1e-9)
    assert [r["n"] for r in got] == best[1]["counts"].tolist()
    assert_close(got[0]["sse"], best[1]["sse"], rel=1e-9)


def test_sample_then_refine_matches_numpy(spark, sf001):
    valid = [(r["point_id"], list(r["features"])) for r in load_valid_points(spark, sf001).collect()]
    sample = [r for r in valid if _rank(7, r[0])[:2] in ("00", "01", "02")]
    init = [f for _, f in sorted(sample, key=lambda r: (_rank(42, r[0]), r[0]))[:10]]
    stage1 = numpy_lloyd.fit(np.array([f for _, f in sample]), init, tol=1e-3)
    stage2 = numpy_lloyd.fit(np.array([f for _, f in valid]), stage1["centers"], tol=1e-3)
    got = sorted(fitting.kmeans_sample_then_refine(spark, sf001).collect(), key=lambda r: r["cluster_id"])
    assert_close([list(r["center"]) for r in got], stage2["centers"].tolist(), rel=1e-8)
    assert [r["n"] for r in got] == stage2["counts"].tolist()


def test_saved_models_have_the_points_dimension(spark, sf001):
    for set_id in range(1, 7):
        assert {len(c) for c in load_model(spark, sf001, set_id)} == {3}


def test_standardized_fit_matches_numpy(spark, sf001):
    valid = [(r["point_id"], list(r["features"])) for r in load_valid_points(spark, sf001).collect()]
    x = np.array([f for _, f in valid])
    mean, sd = x.mean(axis=0), x.std(axis=0)
    z = np.where(sd == 0, 0.0, (x - mean) / np.where(sd == 0, 1.0, sd))
    ids = [pid for pid, _ in valid]
    order = sorted(range(len(ids)), key=lambda i: (_rank(42, ids[i]), ids[i]))[:10]
    ref = numpy_lloyd.fit(z, z[order], tol=1e-3)
    got = sorted(fitting.kmeans_fit_standardized(spark, sf001).collect(), key=lambda r: r["cluster_id"])
    assert_close([list(r["center"]) for r in got], ref["centers"].tolist(), rel=1e-6, abs_tol=1e-9)
    assert [r["n"] for r in got] == ref["counts"].tolist()
