"""Reproducible seeding: row draws, distinct-vector draws and per-group seeds."""

from __future__ import annotations

import hashlib

from centroidal.operators.parallel_seeding import kmeans_parallel_seeds
from centroidal.operators.seeding import distinct_seed_rows, distinct_seeds_per_group, sample_rows


def rank(seed, key):
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def test_sample_rows_orders_by_md5_rank(spark):
    # Repeated rows (id 3 twice) and equal vectors under other ids are both drawable.
    rows = [(i, [float(i % 4), 1.0]) for i in range(40)] + [(3, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "point_id long, features array<double>")
    got = [r["point_id"] for r in sample_rows(df, 12, 42)]
    expected = sorted((rank(42, i), i) for i, _ in rows)[:12]
    assert got == [i for _, i in expected]


def test_sample_does_not_depend_on_partitioning(spark):
    rows = [(i, [float(i), 2.0 * i]) for i in range(300)]
    df = spark.createDataFrame(rows, "point_id long, features array<double>")
    a = [r["point_id"] for r in sample_rows(df, 20, 7)]
    b = [r["point_id"] for r in sample_rows(df.repartition(11), 20, 7)]
    assert a == b


def test_distinct_seeds_are_prefixes_and_distinct(spark):
    rows = [(i, [float(i % 5), 0.0]) for i in range(100)]
    df = spark.createDataFrame(rows, "point_id long, features array<double>")
    seeds = distinct_seed_rows(df, 5, 42, dim=2)
    vectors = [v for _, v in seeds]
    assert len(set(vectors)) == 5
    best = {}
    for i, v in rows:
        key = (rank(42, i), i)
        if tuple(v) not in best or key < best[tuple(v)]:
            best[tuple(v)] = key
    expected = [v for v, _ in sorted(best.items(), key=lambda kv: kv[1])]
    assert vectors == expected
    assert [v for _, v in distinct_seed_rows(df, 3, 42, dim=2)] == expected[:3]


def test_distinct_seeds_with_heavy_duplication(spark):
    # One vector holds nearly every row, so the search must widen.
    rows = [(i, [1.0, 1.0]) for i in range(3000)] + [(5000 + i, [float(i), 2.0]) for i in range(3)]
    df = spark.createDataFrame(rows, "point_id long, features array<double>")
    vectors = {v for _, v in distinct_seed_rows(df, 4, 42, dim=2)}
    assert vectors == {(1.0, 1.0), (0.0, 2.0), (1.0, 2.0), (2.0, 2.0)}


def test_fewer_distinct_vectors_than_asked(spark):
    df = spark.createDataFrame([(i, [1.0]) for i in range(10)], "point_id long, features array<double>")
    assert len(distinct_seed_rows(df, 3, 42, dim=1)) == 1


def test_per_group_seeds_skip_small_groups(spark):
    rows = [(i, "A", [float(i % 4), 0.0, 0.0]) for i in range(40)] + [(100 + i, "B", [1.0, 0.0, 0.0]) for i in range(9)]
    df = spark.createDataFrame(rows, "point_id long, source_code string, features array<double>")
    seeds = distinct_seeds_per_group(df, "source_code", 3, 42).collect()
    assert {r["source_code"] for r in seeds} == {"A"}
    best = {}
    for i, _, v in rows[:40]:
        key = (rank(42, i), i)
        if tuple(v) not in best or key < best[tuple(v)]:
            best[tuple(v)] = key
    expected = [list(v) for v, _ in sorted(best.items(), key=lambda kv: kv[1])][:3]
    assert [r["center"] for r in sorted(seeds, key=lambda r: r["cluster_id"])] == expected


def test_parallel_seeds_for_many_clusters(spark):
    # Well separated groups of three: a good start has a centre in nearly each.
    rows = [(i, [float(i // 3 % 30) * 100, float(i // 90) * 100, float(i % 3)]) for i in range(3000)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>")
    seeds = kmeans_parallel_seeds(points, 1000)
    assert len(seeds) == 1000 and sum(n for _, n in seeds) == 3000
    assert len({(round(c[0] / 100), round(c[1] / 100)) for c, _ in seeds}) > 900
