"""A tree of clusters against two-means in NumPy, one cut at a time."""

from __future__ import annotations

import hashlib

import numpy as np

from centroidal.plans.cluster_trees import bisecting_kmeans_job, run_bisecting_kmeans_job
from tests import numpy_lloyd
from tests.helpers import assert_close, sql_rows


def plain_tree(ids, x, splits):
    order = sorted(range(len(ids)), key=lambda i: hashlib.md5(f"42:{ids[i]}".encode()).hexdigest())
    nodes = {1: (None, np.arange(len(x)))}
    split_of = {}

    def error(rows):
        return float(np.square(x[rows] - x[rows].mean(axis=0)).sum())

    for split in range(1, splits + 1):
        open_nodes = [k for k, (_, rows) in nodes.items() if k not in split_of and len(np.unique(x[rows] + 0.0, axis=0)) > 1]
        if not open_nodes:
            break
        best = max(open_nodes, key=lambda k: (error(nodes[k][1]), -k))
        rows = nodes[best][1]
        inside, seeds = set(rows.tolist()), []
        for i in order:
            if i in inside and len(seeds) < 2 and x[i].tolist() not in seeds:
                seeds.append(x[i].tolist())
        label = numpy_lloyd.nearest(x[rows], numpy_lloyd.fit(x[rows], seeds)["centers"])[0]
        split_of[best] = split
        nodes[2 * split], nodes[2 * split + 1] = (best, rows[label == 0]), (best, rows[label == 1])
    table = [(k, parent, split_of.get(k), len(rows), x[rows].mean(axis=0).tolist(), error(rows)) for k, (parent, rows) in sorted(nodes.items())]
    ends = {int(ids[i]): k for k, (_, rows) in nodes.items() if k not in split_of for i in rows}
    return table, ends


def test_tree_of_observations(spark, sf0001):
    valid = "len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])"
    rows = sql_rows(sf0001, f"SELECT point_id, features FROM points WHERE {valid}")[1]
    expected, _ = plain_tree([i for i, _ in rows], np.array([v for _, v in rows]), 19)
    got = [tuple(r) for r in bisecting_kmeans_job(spark, sf0001).orderBy("node_id").collect()]
    assert len(got) == 39
    assert_close(got, expected, rel=1e-7, abs_tol=1e-6)


def test_rows_end_in_undivided_nodes(spark, tmp_path):
    x = np.array([[0.0, 0, 0]] * 4 + [[-0.0, 0, 0]] + [[9.0, 0, 0]] * 3 + [[9.0, 1, 0]] * 2)
    ids = np.arange(len(x))
    points = spark.createDataFrame([*zip(ids.tolist(), x.tolist(), strict=True), (99, None)], "point_id long, features array<double>")
    out = str(tmp_path / "nodes")
    tree = run_bisecting_kmeans_job(points, out)
    expected, ends = plain_tree(ids, x, 19)
    assert_close([tuple(r) for r in tree.frame(points).orderBy("node_id").collect()], expected)
    assert len(expected) == 5  # three distinct vectors allow two cuts
    assert {r.point_id: r.node_id for r in spark.read.parquet(out).collect()} == ends
