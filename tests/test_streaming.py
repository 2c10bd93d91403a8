"""Streams restarted between arriving files equal the batch result, exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from centroidal.operators.cleaning import clean_records
from centroidal.operators.assign import assign_clusters
from centroidal.operators.stats import cluster_sums
from centroidal.streaming import jobs as streams


def _lines(spark, start, count):
    # Made-up landing lines: every fifth is a header-like word row, every seventh is blank.
    rows = []
    for i in range(start, start + count):
        if i % 7 == 0:
            value = ""
        elif i % 5 == 0:
            value = "id,lat,lon,mag"
        else:
            value = f"o{i},{i % 90}.5,{-(i % 170)}.25,{i * 3}"
        rows.append(("f.csv", i, value))
    return spark.createDataFrame(rows, "file_path string, line_no long, value string").withColumn(
        "arrived_at", F.lit("2026-01-01 00:00:00").cast("timestamp")
    )


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_clean_landing_resumes_without_repeats(spark, tmp_path):
    landing = tmp_path / "landing"
    paths = streams.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "dropped"))
    waves = [_lines(spark, 0, 120), _lines(spark, 120, 80), _lines(spark, 200, 50)]
    schema = waves[0].schema
    for i, wave in enumerate(waves):
        wave.repartition(3).write.parquet(str(landing / f"wave-{i}"))
        _drain(streams.start_clean_landing(spark, str(landing / "*"), schema, paths, max_files_per_trigger=2))
        # A second start with nothing new must not add rows.
        _drain(streams.start_clean_landing(spark, str(landing / "*"), schema, paths))
    everything = waves[0].unionByName(waves[1]).unionByName(waves[2])
    got = sorted(tuple(r) for r in spark.read.parquet(paths.output).select("file_path", "line_no", "value").collect())
    expected = sorted(tuple(r) for r in clean_records(everything).collect())
    assert got == expected
    dropped = spark.read.parquet(paths.quarantine).count()
    assert dropped + len(got) == everything.count()


def _points(spark, start, count):
    rows = [(i, "S", [float(i % 13), float(i % 7), float(i % 3)]) for i in range(start, start + count)]
    rows.append((start + count, "S", [1.0, float("nan"), 2.0]))
    return spark.createDataFrame(rows, "point_id long, source_code string, features array<double>").withColumn(
        "observed_at", F.lit("2026-01-01 00:00:00").cast("timestamp")
    ).withColumn("ingested_at", F.lit("2026-01-01 00:00:00").cast("timestamp"))


def test_running_stats_equal_batch_stats(spark, tmp_path):
    landing = tmp_path / "landing"
    centers = [[0.0, 0.0, 0.0], [6.0, 3.0, 1.0], [12.0, 6.0, 2.0]]
    paths = streams.StreamPaths(str(tmp_path / "stats"), str(tmp_path / "ckpt"))
    waves = [_points(spark, 0, 100), _points(spark, 1000, 60)]
    for i, wave in enumerate(waves):
        wave.write.parquet(str(landing / f"wave-{i}"))
        _drain(streams.start_cluster_running_stats(spark, str(landing / "*"), waves[0].schema, centers, paths))
    got = {r["cluster_id"]: (r["n"], r["sum"]) for r in streams.read_running_stats(spark, paths.output).collect()}
    from centroidal.operators.validation import valid_points

    allp = valid_points(waves[0].unionByName(waves[1]))
    expected = {r["cluster_id"]: (r["n"], r["sum"]) for r in cluster_sums(assign_clusters(allp, centers), 3).collect()}
    assert got == expected


def test_streaming_kmeans_moves_towards_the_data(spark, tmp_path):
    landing = tmp_path / "landing"
    paths = streams.StreamPaths(str(tmp_path / "centres"), str(tmp_path / "ckpt"))
    wave = _points(spark, 0, 200)
    wave.write.parquet(str(landing / "wave-0"))
    _drain(streams.start_streaming_kmeans(spark, str(landing / "*"), wave.schema, [[0.0, 0.0, 0.0]], paths, decay=1.0))
    centre = streams.read_streaming_centers(spark, paths.output).first()
    xs = [[float(i % 13), float(i % 7), float(i % 3)] for i in range(200)]
    mean = [sum(x[d] for x in xs) / 200 for d in range(3)]
    assert centre["weight"] == 200
    assert all(abs(a - b) < 1e-9 for a, b in zip(centre["center"], mean))
    assert os.path.isdir(paths.checkpoint)


def test_hourly_counts_appear_when_their_window_closes(spark, tmp_path):
    # Made-up observations in three waves; the last is 40 days later, which closes all windows before it.
    hours = [[0, 0, 1, 5], [2, 5, 5, 30], [40 * 24]]
    paths = streams.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    landing = tmp_path / "landing"
    start = F.lit("2026-01-01 00:10:00").cast("timestamp")
    for i, wave in enumerate([*hours, [40 * 24 + 1]]):
        rows = [(h, [float(h % 2), 0.0, 0.0]) for h in wave]
        df = spark.createDataFrame(rows, "hour int, features array<double>").withColumn("observed_at", start + F.make_interval(hours="hour"))
        df.write.parquet(str(landing / f"wave-{i}"))
        _drain(streams.start_cluster_hourly_counts(spark, str(landing / "*"), df.schema, [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0]], paths))
    got = {(r.hour_start.strftime("%d %H"), r.cluster_id): r.n for r in spark.read.parquet(paths.output).collect()}
    assert got == {("01 00", 0): 2, ("01 01", 1): 1, ("01 02", 0): 1, ("01 05", 1): 3, ("02 06", 0): 1}
