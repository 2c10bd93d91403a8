"""Filled-in station codes."""

from __future__ import annotations

from centroidal.plans.source_filling import NEAREST_SOURCES_SQL, fill_missing_sources_job, nearest_sources, run_fill_missing_sources_job
from tests.helpers import assert_same_rows, sql_rows

POINT = "point_id long, source_code string, features array<double>"


def test_codes_match_sql(spark, sf0001):
    cols, expected = sql_rows(sf0001, NEAREST_SOURCES_SQL)
    assert expected
    assert_same_rows(fill_missing_sources_job(spark, sf0001), cols, expected)


def test_written_points(spark, tmp_path):
    # Made-up stations: an empty text is a code, magnitude does not count, filled-in codes fill no others.
    rows = [(1, "b", [0.0, 0.0, 9e6]), (2, "a", [2.0, 0.0, 0.0]), (3, None, [1.0, 0.0, 0.0]), (4, None, [70.0, 70.0, 0.0]), (5, "", [80.0, 80.0, 0.0]), (6, None, [1.0]), (7, None, [1.0, 0.0, 5.0])]
    points = spark.createDataFrame(rows + rows[2:3], POINT)
    out = run_fill_missing_sources_job(points, str(tmp_path / "out"))
    written = sorted((r.point_id, r.source_code) for r in spark.read.parquet(f"{out}/points").collect())
    assert written == [(1, "b"), (2, "a"), (3, "a"), (4, ""), (5, ""), (7, "a")]
    nothing_known = nearest_sources(points.where("point_id = 3")).collect()
    assert [tuple(r) for r in nothing_known] == [(3, None, None)]
