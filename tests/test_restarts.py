"""Fits that start again, fits from text files, and reports that must keep every row."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators.grouped import kmeans_fit_per_group
from centroidal.operators.kmeans import kmeans_fit
from centroidal.operators.minibatch import minibatch_kmeans
from centroidal.operators.parallel_seeding import kmeans_parallel_seeds
from centroidal.plans import fitting, jobs, text_jobs
from centroidal.plans.common import load_valid_points, parse_k_values
from centroidal.plans.model_reports import chunked_members
from tests import numpy_lloyd


def made_up_points(spark, count=300):
    rows = [(i, [float(i % 9), float(i % 4) * 5.0, float(i % 3)]) for i in range(count)]
    return spark.createDataFrame(rows, "point_id long, features array<double>")


def test_state_of_another_run_is_refused(spark, tmp_path):
    points, state = made_up_points(spark), str(tmp_path / "state")
    seeds = [[0.0, 0.0, 0.0], [8.0, 15.0, 2.0]]
    kmeans_fit(points, seeds, tol=5.0, state_dir=state)
    for other in (
        lambda: kmeans_fit(points, seeds, tol=1e-9, state_dir=state),
        lambda: kmeans_fit(points, seeds[::-1], tol=5.0, state_dir=state),
        lambda: kmeans_fit(points.where("point_id > 0"), seeds, tol=5.0, state_dir=state),
    ):
        with pytest.raises(ValueError, match="belongs to a run"):
            other()
    assert kmeans_fit(points.repartition(5), seeds, tol=5.0, state_dir=state).run().converged


@pytest.mark.parametrize("broken", ["write_partitioned", "write_table"])
def test_fit_cut_off_while_writing_starts_again(spark, tmp_path, monkeypatch, broken):
    points = made_up_points(spark)
    folders = [str(tmp_path / n) for n in ("out", "state")]
    write = getattr(jobs, broken)

    def cut_off(rows, path, *args, **kwargs):
        write(rows.limit(3), path, *args, **kwargs)
        raise OSError("cut off")

    monkeypatch.setattr(jobs, broken, cut_off)
    with pytest.raises(OSError):
        jobs.run_kmeans_fit_job(points, 4, *folders, tol=1e-6, quarantine_dir=str(tmp_path / "bad"))
    monkeypatch.undo()
    jobs.run_kmeans_fit_job(points, 4, *folders, tol=1e-6, quarantine_dir=str(tmp_path / "bad"))
    assert spark.read.parquet(folders[0]).count() == 300


def test_sweep_job_writes_every_k_and_its_summary(spark, tmp_path, monkeypatch):
    points = made_up_points(spark)
    folders = [str(tmp_path / n) for n in ("out", "state")]
    monkeypatch.setattr(jobs, "write_table", lambda *args, **kwargs: (_ for _ in ()).throw(OSError("cut off")))
    with pytest.raises(OSError):
        jobs.run_kmeans_sweep_job(points, [1, 3], *folders)
    monkeypatch.undo()
    result = jobs.run_kmeans_sweep_job(points, [1, 3], *folders)
    sizes = spark.read.parquet(folders[0]).groupBy("k", "cluster_id").count().collect()
    assert {(r["k"], r["cluster_id"]): r["count"] for r in sizes} == {(r["k"], r["cluster_id"]): r["n"] for r in result.report.collect()}
    x = np.array([r["features"] for r in points.collect()])
    sse = {r["k"]: r["sse"] for r in spark.read.parquet(folders[1] + "/summary").collect()}
    assert sse[1] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum())
    assert sse[3] < sse[1]


def test_member_chunks_keep_every_row_whatever_the_settings(spark):
    rows = [(i % 3, [float(i * 7 % 101), 1.0]) for i in range(2000)]
    labelled = spark.createDataFrame(rows, "cluster_id int, features array<double>")
    want = {c: sorted(v for k, v in rows if k == c) for c in range(3)}
    for reuse, coalesce in (("true", "true"), ("false", "false"), ("false", "true")):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            chunks = chunked_members(labelled, 64).orderBy("cluster_id", "chunk").collect()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert max(len(r["members"]) for r in chunks) == 64
        assert {c: [list(v) for r in chunks if r["cluster_id"] == c for v in r["members"]] for c in range(3)} == want


def test_fits_from_text_files(spark, tmp_path):
    lines = [f"{i % 7}.5,{i % 5},{i % 11}" for i in range(120)] + ["1,1,1,"] * 9
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "a.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "ks").write_text("3\n \t\n\t2 \n3\n\n")
    copies = {}
    ranked = []
    for line in lines:
        copies[line] = copies.get(line, 0) + 1
        ranked.append((hashlib.md5(f"42:{copies[line]}:{line}".encode()).hexdigest(), [float(v) for v in line.rstrip(",").split(",")]))
    ranked.sort()
    x = np.array([v for _, v in ranked])
    model = text_jobs.run_fit_text_job(spark, str(tmp_path / "numbers"), 4, str(tmp_path / "out"))
    want = numpy_lloyd.fit(x, x[:4], tol=1e-3)
    assert np.allclose(model.run().centers, want["centers"]) and model.run().final_counts == want["counts"].tolist()
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(lines)
    sweep = text_jobs.run_sweep_text_job(spark, str(tmp_path / "numbers"), str(tmp_path / "ks"), str(tmp_path / "sweep"))
    distinct = list(dict.fromkeys(map(tuple, x.tolist())))
    assert sweep.keys() == [2, 3]
    assert np.allclose(sweep.run(3).centers, numpy_lloyd.fit(x, distinct[:3], tol=1e-3)["centers"])
    with pytest.raises(FileExistsError):
        text_jobs.run_fit_text_job(spark, str(tmp_path / "numbers"), 4, str(tmp_path / "out"))
    (tmp_path / "numbers" / "b.txt").write_text("1,2\n")
    with pytest.raises(ValueError):
        text_jobs.run_fit_text_job(spark, str(tmp_path / "numbers"), 4, str(tmp_path / "other"))


def test_cluster_counts_trim_all_white_space(spark):
    lines = spark.createDataFrame([("\t",), (" 2\t",), ("\r",), ("10",), ("2",)], "value string")
    assert sorted(r["k"] for r in parse_k_values(lines).collect()) == [2, 10]


def test_large_per_group_fits_split_a_hot_group(spark, monkeypatch):
    import centroidal.operators.grouped as grouped

    points = made_up_points(spark, 600).withColumn("station", F.when(F.col("point_id") % 3 > 0, "hot").otherwise("other"))
    seeds = spark.createDataFrame(
        [(s, c, v) for s in ("hot", "other") for c, v in enumerate([[0.0, 0.0, 0.0], [8.0, 15.0, 2.0]])],
        "station string, cluster_id int, center array<double>",
    )

    def fit():
        found = kmeans_fit_per_group(points, seeds, "station", 3)
        return sorted((r["station"], r["cluster_id"], [round(v, 9) for v in r["center"]], r["n"]) for r in found.collect())

    small = fit()
    monkeypatch.setattr(grouped, "GROUP_ROWS", 300)
    assert fit() == small


def test_monthly_drift_equals_separate_fits(spark, sf0001):
    drift = fitting.fit_drift_by_month(spark, sf0001).orderBy("month", "cluster_id").collect()
    first = drift[0]["month"]
    points = load_valid_points(spark, sf0001).where(F.trunc(F.to_date("observed_at"), "month") == F.lit(first))
    saved = fitting.load_model(spark, sf0001, 2)
    alone = kmeans_fit(points, saved, tol=1e-3).run()
    own = [r for r in drift if r["month"] == first]
    assert np.allclose([r["center"] for r in own], alone.centers) and [r["n"] for r in own] == alone.final_counts
    assert np.allclose([r["moved"] for r in own], np.linalg.norm(np.array(alone.centers) - np.array(saved), axis=1))
    assert all((r["moved_since_last"] is None) == (r["month"] == first) for r in drift)


def test_seeding_and_small_batches_find_separate_groups(spark):
    rows = [(i, [100.0 * (i % 4) + i % 3, 0.0]) for i in range(800)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>")
    seeds = kmeans_parallel_seeds(points, 4)
    assert sorted(round(c[0] / 100) for c, _ in seeds) == [0, 1, 2, 3]
    assert sum(n for _, n in seeds) == 800
    with pytest.raises(ValueError):
        kmeans_parallel_seeds(points, 50)
    centers, trace = minibatch_kmeans(points, [[10.0, 0.0], [90.0, 0.0], [210.0, 0.0], [290.0, 0.0]], steps=5, batch_fraction=0.2)
    assert np.allclose(sorted(c[0] for c in centers), [1, 101, 201, 301], atol=0.5)
    assert len(trace) == 5 and all(50 < n < 300 for _, n, _ in trace)
