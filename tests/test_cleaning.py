"""Cleaning landing lines: the number grammar, field rules and drop reasons."""

from __future__ import annotations

import pytest

from centroidal.operators.cleaning import (
    clean_records,
    filter_numeric,
    landing_file_profile,
    parse_records,
    project_fields,
    quarantine_lines,
)

# Made-up landing lines covering the dirty cases a feed delivers.
CASES = [
    ("id,x,y,z", None, "not_numeric"),
    ("a,1.5,-2,30", "1.5,-2,30", None),
    ("b,1.50,2e1,+3,extra", "1.50,2e1,+3", None),
    ("c, 1,2,3", " 1,2,3", None),
    (",1,2,3", "1,2,3", None),
    ("d,1,,3", None, "not_numeric"),
    ('e,"1",2,3', None, "not_numeric"),
    ("f,1.5d,0x1p3,3", "1.5d,0x1p3,3", None),
    ("g,NaN,Infinity,3", "NaN,Infinity,3", None),
    ("g2,+NaN,-Infinity,3", "+NaN,-Infinity,3", None),
    ("h,nan,inf,3", None, "not_numeric"),
    ("h2,NAN,INF,3", None, "not_numeric"),
    ("i,x", None, "too_few_fields"),
    ("j,1,2", None, "too_few_fields"),
    ("k,1,2,", None, "too_few_fields"),
    ("k2,1,2,,,", None, "too_few_fields"),
    ("", None, "blank"),
    ("   ", None, "blank"),
    ("l,1,2,3\r", "1,2,3\r", None),
    ("m,1,2,\r", None, "not_numeric"),
    ("n;1.0;2.0;3.0", None, "too_few_fields"),
    ("o,1.2.3,2,3", None, "not_numeric"),
    ("p,4.8123e+01, 7 ,1E5,note, with, commas", "4.8123e+01, 7 ,1E5", None),
    ("q,.5,5.,1e-3", ".5,5.,1e-3", None),
    ("r,.,1,2", None, "not_numeric"),
    ("s,1_000,1,2", None, "not_numeric"),
    ("t,0x1.8p1f,-0X.8P-2D,1f", "0x1.8p1f,-0X.8P-2D,1f", None),
    ("﻿obs_id,1,2,3", "1,2,3", None),
    (",,,,", None, "too_few_fields"),
    ("u,1e,2,3", None, "not_numeric"),
]


@pytest.fixture()
def lines(spark):
    rows = [("f.csv", i + 1, "2026-01-01 00:00:00", v) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_path string, line_no long, arrived_at string, value string").selectExpr(
        "file_path", "line_no", "cast(arrived_at as timestamp) as arrived_at", "value"
    )


def test_clean_records_keeps_exact_text(lines):
    got = {r["line_no"]: r["value"] for r in clean_records(lines).collect()}
    expected = {i + 1: rec for i, (_, rec, _) in enumerate(CASES) if rec is not None}
    assert got == expected


def test_filter_numeric_leaves_lines_unchanged(lines):
    got = {r["line_no"]: r["value"] for r in filter_numeric(lines).collect()}
    expected = {i + 1: v for i, (v, rec, _) in enumerate(CASES) if rec is not None}
    assert got == expected


def test_quarantine_reasons(lines):
    got = {r["line_no"]: r["reason"] for r in quarantine_lines(lines).collect()}
    expected = {i + 1: why for i, (_, _, why) in enumerate(CASES) if why is not None}
    assert got == expected


def test_kept_and_dropped_partition_the_input(lines):
    assert clean_records(lines).count() + quarantine_lines(lines).count() == lines.count()


def test_project_fields_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame(
        [("f", 1, "a,1,2,"), ("f", 2, ""), ("f", 3, "a, 1 ,\"2\",3,x"), ("f", 4, "a,,,")],
        "file_path string, line_no long, value string",
    )
    got = {r["line_no"]: (r["f1"], r["f2"], r["f3"]) for r in project_fields(df).collect()}
    assert got == {1: ("1", "2", None), 2: (None, None, None), 3: (" 1 ", '"2"', "3"), 4: (None, None, None)}


def test_parse_records_keeps_finite_values(lines):
    got = {r["line_no"]: (r["obs_id"], r["features"]) for r in parse_records(lines).collect()}
    assert got[2] == ("a", [1.5, -2.0, 30.0])
    assert got[5] == (None, [1.0, 2.0, 3.0])
    assert got[8] == ("f", [1.5, 8.0, 3.0])
    assert got[27][1] == [3.0, -0.125, 1.0]
    assert 9 not in got and 10 not in got


def test_landing_file_profile_counts_repeats(spark):
    rows = [
        ("a.csv", 1, "2026-01-02 00:00:00", "h,x,y,z"),
        ("a.csv", 2, "2026-01-02 00:00:00", "1,1,2,3"),
        ("a.csv", 2, "2026-01-03 00:00:00", "1,1,2,3"),
        ("a.csv", 3, "2026-01-02 00:00:00", "1,1,2,3"),
        ("b.csv", 1, "2026-01-05 00:00:00", ""),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, arrived_at string, value string").selectExpr(
        "file_path", "line_no", "cast(arrived_at as timestamp) as arrived_at", "value"
    )
    got = {r["file_path"]: (r["lines"], r["kept"], r["dropped"], r["repeated"]) for r in landing_file_profile(df).collect()}
    assert got == {"a.csv": (4, 3, 1, 1), "b.csv": (1, 0, 1, 0)}
