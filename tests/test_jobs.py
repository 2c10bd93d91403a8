"""Jobs: outputs that already exist fail, restarts resume, writes round-trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from centroidal.plans import jobs
from centroidal.sources.sinks import compressed_lines, read_text, write_text


def _points(spark):
    # Made-up observations, two of them unusable.
    rows = [(i, [float(i % 9), float(i % 4) * 5.0, float(i % 3)]) for i in range(300)]
    rows += [(900, [1.0, 2.0]), (901, [1.0, None, 2.0])]
    return spark.createDataFrame(rows, "point_id long, features array<double>")


def test_fit_job_fails_on_existing_output_and_resumes(spark, tmp_path):
    points = _points(spark)
    out, state, quarantine = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "bad")
    first = jobs.run_kmeans_fit_job(points, 4, out, state, tol=1e-6, quarantine_dir=quarantine)
    with pytest.raises(FileExistsError):
        jobs.run_kmeans_fit_job(points, 4, out, state, tol=1e-6)
    again = jobs.run_kmeans_fit_job(points, 4, str(tmp_path / "out2"), state, tol=1e-6, quarantine_dir=quarantine)
    assert again.model.run().iterations == first.model.run().iterations
    assert [r["center"] for r in again.report.collect()] == [r["center"] for r in first.report.collect()]
    bad = {r["point_id"]: r["reason"] for r in spark.read.parquet(quarantine).collect()}
    assert bad == {900: "wrong_length", 901: "null_element"}
    membership = spark.read.parquet(out)
    assert membership.count() == 300
    assert membership.select("cluster_id").distinct().count() <= 4


def test_fit_job_needs_enough_rows(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.run_kmeans_fit_job(_points(spark).limit(3), 20, str(tmp_path / "o"), str(tmp_path / "s"))


def test_score_job_fails_on_existing_output(spark, tmp_path):
    out = str(tmp_path / "scored")
    jobs.run_score_points(_points(spark), [[0.0, 0.0, 0.0], [8.0, 15.0, 2.0]], out)
    with pytest.raises(FileExistsError):
        jobs.run_score_points(_points(spark), [[0.0, 0.0, 0.0]], out)


def test_text_write_modes(spark, tmp_path):
    df = spark.createDataFrame([("1,2,3",), ("1,2,3",), ("4,5,6\r",)], "value string")
    path = str(tmp_path / "text")
    write_text(df, path, single_file=True)
    assert sorted(r["value"] for r in read_text(spark, path).collect()) == ["1,2,3", "1,2,3", "4,5,6\r"]
    with pytest.raises(Exception):
        write_text(df, path)
    write_text(df.filter(F.col("value") != "1,2,3"), path, mode="overwrite")
    assert [r["value"] for r in read_text(spark, path).collect()] == ["4,5,6\r"]


def test_one_text_file_gets_its_lines_compressed(spark, tmp_path):
    lines = [f"{i * 37 % 9000 / 100},{i * 91 % 18000 / 100},{i % 977}" for i in range(25_000)] + ["", None, " é,1,2\r"]
    df = spark.createDataFrame([(line,) for line in lines], "value string").repartition(3)
    size = compressed_lines(df).agg(F.sum(F.length("text"))).first()[0]
    assert size < sum(len(line or "") for line in lines) / 2
    write_text(df, str(tmp_path / "text"), single_file=True)
    (part,) = (tmp_path / "text").glob("part-*")
    assert sorted(part.read_bytes().decode().split("\n")) == sorted([*(line or "" for line in lines), ""])
    write_text(df.limit(0), str(tmp_path / "none"), single_file=True)
    assert read_text(spark, str(tmp_path / "none")).count() == 0
