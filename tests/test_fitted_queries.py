"""Fitted jobs down to single labels and lines, against a NumPy fit over the same rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from centroidal.plans import fitting, jobs
from tests import numpy_lloyd
from tests.helpers import assert_close, sql_rows

VALID_SQL = """
SELECT point_id, features FROM points
WHERE len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])"""


def rank(key) -> str:
    return hashlib.md5(f"42:{key}".encode()).hexdigest()


@pytest.fixture(scope="module")
def observations(sf0001):
    rows = sql_rows(sf0001, VALID_SQL)[1]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


@pytest.fixture(scope="module")
def saved_fit(sf0001, observations):
    """The fit from saved set 1, and each row's label."""
    start = sql_rows(sf0001, "SELECT DISTINCT cluster_id, center FROM center_sets WHERE set_id = 1 ORDER BY 1")[1]
    fit = numpy_lloyd.fit(observations[1], [c for _, c in start])
    return fit, numpy_lloyd.nearest(observations[1], fit["centers"])[0]


@pytest.fixture(scope="module")
def sweep(sf0001, observations):
    """A fit for every k of the list."""
    ids, x = observations
    seeds = []
    for i in sorted(range(len(ids)), key=lambda i: rank(ids[i])):
        if x[i].tolist() not in seeds:
            seeds.append(x[i].tolist())
    ks = sql_rows(sf0001, "SELECT DISTINCT CAST(trim(value) AS INT) FROM k_lines WHERE trim(value) <> ''")[1]
    return {k: numpy_lloyd.fit(x, seeds[:k]) for (k,) in sorted(ks)}


def test_written_clusters(spark, sf0001, observations, saved_fit):
    ids, x = observations
    got = Counter((r.point_id, tuple(r.features), r.cluster_id) for r in jobs.write_clusters(spark, sf0001).collect())
    assert got == Counter((int(i), tuple(v), int(label)) for i, v, label in zip(ids, x.tolist(), saved_fit[1], strict=True))


@pytest.mark.parametrize("chunk", [100, 10_000])
def test_listing_lines(spark, sf0001, observations, saved_fit, chunk):
    expected = []
    for cluster in sorted(set(saved_fit[1].tolist())):
        members = sorted(observations[1][saved_fit[1] == cluster].tolist())
        for start in range(0, len(members), chunk):
            texts = ["[" + ", ".join(f"{v:.6f}" for v in m) + "]" for m in members[start : start + chunk]]
            expected.append((cluster, start // chunk, f"{cluster} -> " + " | ".join(texts)))
    assert [tuple(r) for r in jobs.cluster_listing(spark, sf0001, chunk).collect()] == expected


def test_sweep_reports(spark, sf0001, sweep):
    summary = [tuple(r) for r in fitting.sweep_summary(spark, sf0001).orderBy("k").collect()]
    assert_close(summary, [(k, f["iterations"], f["converged"], f["trace"][-1][1], f["sse"]) for k, f in sweep.items()], rel=1e-7)
    errors = [tuple(r) for r in fitting.sse_by_k(spark, sf0001).orderBy("k").collect()]
    assert_close(errors, [(k, f["sse"]) for k, f in sweep.items()])
    centers = [tuple(r) for r in jobs.kmeans_sweep_job(spark, sf0001).collect()]
    expected = [(k, j, c, int(n)) for k, f in sweep.items() for j, (c, n) in enumerate(zip(f["centers"].tolist(), f["counts"], strict=True))]
    assert_close(centers, expected)


def test_written_sweep(spark, sf0001, observations, sweep):
    ids, x = observations
    expected = Counter()
    for k, fit in sweep.items():
        expected.update((k, int(i), int(label)) for i, label in zip(ids, numpy_lloyd.nearest(x, fit["centers"])[0], strict=True))
    assert Counter(tuple(r) for r in jobs.write_sweep(spark, sf0001).select("k", "point_id", "cluster_id").collect()) == expected


def test_elbow_is_farthest_below_the_chord(spark, sf0001, sweep):
    ks, errors = np.array(list(sweep), float), np.array([f["sse"] for f in sweep.values()])
    x, y = (ks - ks[0]) / (ks[-1] - ks[0]), (errors - errors.min()) / np.ptp(errors)
    below = y[0] + (y[-1] - y[0]) * x - y
    got = fitting.choose_k_elbow(spark, sf0001).orderBy("k").collect()
    assert_close([(r.k, r.sse, r.below_chord) for r in got], [(int(k), float(e), float(b)) for k, e, b in zip(ks, errors, below, strict=True)], rel=1e-6)
    assert [r.k for r in got if r.chosen] == [int(ks[below.argmax()])]


def test_fit_of_cleaned_lines(spark, sf0001):
    from centroidal.operators.cleaning import parse_records
    from centroidal.plans.common import load_lines

    # Parsing has its own tests; here it only supplies the rows.
    rows = [(r.file_path, r.line_no, r.features) for r in parse_records(load_lines(spark, sf0001), id_position=None).collect()]
    rows.sort(key=lambda r: (rank(f"{r[0]}:{r[1]}"), r[0], r[1]))
    x = np.array([v for *_, v in rows])
    fit = numpy_lloyd.fit(x, x[:10], tol=0.5)
    got = [tuple(r) for r in jobs.clean_then_fit_job(spark, sf0001).orderBy("cluster_id").collect()]
    assert_close(got, [(j, c, int(n)) for j, (c, n) in enumerate(zip(fit["centers"].tolist(), fit["counts"], strict=True))], rel=1e-8)
