"""Text sources: exact line numbers across input splits, strict number files."""

from __future__ import annotations

import pytest

from centroidal.sources.text import parse_point_lines, read_points, read_text_lines


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    files = {}
    for f in range(3):
        # Made-up landing lines; some end in a carriage return that must stay.
        lines = [f"o{f}-{i},{i}.5,{-i}.25,{i * 7}" + ("\r" if i % 11 == 0 else "") for i in range(1, 400 + 50 * f)]
        files[f"feed-{f}.csv"] = lines
        (tmp_path / f"feed-{f}.csv").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 3
        got = {(r["file_path"].rsplit("/", 1)[-1], r["line_no"]): r["value"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {(name, i + 1): v for name, lines in files.items() for i, v in enumerate(lines)}
    assert got == expected


def test_read_points_round_trips_and_ignores_trailing_commas(spark, tmp_path):
    (tmp_path / "p.txt").write_text("1.5,2,3\n-0.25,1e3,4,\n7,8,9,,\n")
    got = sorted(tuple(r["features"]) for r in read_points(spark, str(tmp_path)).collect())
    assert got == [(-0.25, 1000.0, 4.0), (1.5, 2.0, 3.0), (7.0, 8.0, 9.0)]


def test_read_points_fails_on_a_bad_token(spark):
    lines = spark.createDataFrame([("1,2,3",), ("1,x,3",)], "value string")
    with pytest.raises(Exception, match="not a number"):
        parse_point_lines(lines).collect()
