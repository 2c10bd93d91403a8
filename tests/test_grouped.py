"""Per-group fits equal an independent fit of every group on its own."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from centroidal.operators import grouped as grouped_fits
from centroidal.operators.grouped import kmeans_fit_per_group
from centroidal.operators.seeding import distinct_seeds_per_group
from tests import numpy_lloyd
from tests.helpers import assert_close


def _rank(i):
    return hashlib.md5(f"42:{i}".encode()).hexdigest()


def _expected(rows, k):
    groups = defaultdict(list)
    for pid, g, f in rows:
        if g is not None:
            groups[g].append((pid, f))
    out = {}
    for g, members in groups.items():
        best = {}
        for pid, f in members:
            key = (_rank(pid), pid)
            if tuple(f) not in best or key < best[tuple(f)]:
                best[tuple(f)] = key
        if len(best) < k:
            continue
        seeds = [list(v) for v, _ in sorted(best.items(), key=lambda kv: kv[1])][:k]
        out[g] = numpy_lloyd.fit([f for _, f in members], seeds, tol=1e-3)
    return out


@pytest.mark.parametrize("task_rows", [1_000_000, 100, 10])
def test_small_groups_with_a_hot_group(spark, monkeypatch, task_rows):
    monkeypatch.setattr(grouped_fits, "GROUP_ROWS", task_rows)
    # Made-up observations: group "hot" holds most rows, "tiny" has too few distinct vectors.
    rows = []
    for i in range(600):
        rows.append((i, "hot", [float(i % 17), float((i * 7) % 11), float(i % 5)]))
    for i in range(600, 660):
        rows.append((i, "cold", [float(i % 4) * 10, 1.0, 2.0]))
    for i in range(660, 670):
        rows.append((i, "tiny", [1.0, 1.0, 1.0] if i % 2 else [2.0, 2.0, 2.0]))
    rows.append((700, None, [0.0, 0.0, 0.0]))
    df = spark.createDataFrame(rows, "point_id long, source_code string, features array<double>")
    grouped = df.filter("source_code is not null")
    seeds = distinct_seeds_per_group(grouped, "source_code", 3, 42)
    got = kmeans_fit_per_group(grouped, seeds, "source_code", 3).collect()
    expected = _expected(rows, 3)
    assert {r["source_code"] for r in got} == set(expected) == {"hot", "cold"}
    for r in got:
        ref = expected[r["source_code"]]
        assert_close(list(r["center"]), ref["centers"][r["cluster_id"]].tolist(), rel=1e-9)
        assert r["n"] == ref["counts"][r["cluster_id"]]


def test_per_source_query_matches_numpy(spark, sf001):
    from centroidal.plans.common import load_valid_points
    from centroidal.plans.fitting import kmeans_fit_per_source

    rows = [
        (r["point_id"], r["source_code"], list(r["features"]))
        for r in load_valid_points(spark, sf001).select("point_id", "source_code", "features").collect()
    ]
    expected = _expected(rows, 3)
    got = kmeans_fit_per_source(spark, sf001).collect()
    assert {r["source_code"] for r in got} == set(expected)
    assert len(got) == 3 * len(expected)
    for r in got:
        ref = expected[r["source_code"]]
        assert_close(list(r["center"]), ref["centers"][r["cluster_id"]].tolist(), rel=1e-9, abs_tol=1e-9)
        assert r["n"] == ref["counts"][r["cluster_id"]]
