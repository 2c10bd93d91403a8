"""The observations table: what a line gives, which delivery wins, and updates in any portions."""

from __future__ import annotations

import datetime
import random

from centroidal.plans import observations as obs
from tests.helpers import assert_same_rows, sql_rows

LINE = "file_path string, line_no long, arrived_at timestamp, value string"


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2026, 3, day, tzinfo=datetime.timezone.utc)


def rows_of(df):
    return {(r.obs_id, r.source_code, tuple(r.features), r.observed_at, r.ingested_at) for r in df.select(*obs.COLUMNS).collect()}


def test_table_matches_sql(spark, sf001):
    cols, expected = sql_rows(sf001, obs.OBSERVATIONS_SQL)
    assert_same_rows(obs.build_observations_job(spark, sf001), cols, expected)


def test_fields_and_reasons(spark, tmp_path):
    # Made-up landing lines.
    lines = [
        "a,1,2,3,S,2026-03-04T05:06:07Z,note, with, commas", "b, 1e1 ,+2,3d", "c,1,2,3,,2026-02-30T05:06:07Z", " a,1,2,3,s,2026-03-04 05:06:07",
        ",1,2,3", "d,NaN,2,3", "e,1,Infinity,3", "f,1,2,", "", "id,lat,lon,mag", "g,1,2,3,S,2026-03-04T05:06:07Z\r",
    ]
    df = spark.createDataFrame([("f", i, at(1), v) for i, v in enumerate(lines)], LINE)
    path = str(tmp_path / "table")
    part = obs.update_observations(df, path)
    seen = datetime.datetime(2026, 3, 4, 5, 6, 7)
    got = {r.obs_id: (r.source_code, r.features, r.observed_at) for r in obs.read_observations(spark, path).collect()}
    assert got == {
        "a": ("S", [1, 2, 3], seen), "b": (None, [10, 2, 3], None), "c": (None, [1, 2, 3], None), " a": ("s", [1, 2, 3], None), "g": ("S", [1, 2, 3], None),
    }
    aside = {r.line_no: r.reason for r in spark.read.parquet(f"{part}/set_aside").collect()}
    assert aside == {4: "no_id", 5: "not_finite", 6: "not_finite", 7: "too_few_fields", 8: "blank", 9: "not_numeric"}


def test_updates_equal_one_run(spark, tmp_path):
    draw = random.Random(4)
    # Made-up deliveries: ids are sent again in later, earlier and equally late files, and rows are repeated.
    files = {f"f{n:02d}": (at(draw.randrange(1, 6)), [f"{draw.randrange(60)},{draw.randrange(9)},1,{i},S{n}" for i in range(20 if n < 9 else 3)]) for n in range(12)}
    rows = [(name, i, day, value) for name, (day, values) in files.items() for i, value in enumerate(values) for _ in range(1 + i % 2)]
    lines = spark.createDataFrame(rows, LINE)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    obs.update_observations(lines, whole)
    names = list(files)
    draw.shuffle(names)
    for arrived in (5, 9, 10, 12, 12):  # the last update finds nothing new
        obs.update_observations(lines.where(lines.file_path.isin(names[:arrived])), parts)
    expected = {}
    for name, i, day, value in rows:
        key, x, y, z, source = value.split(",")
        expected[key] = max(expected.get(key, (at(1), "", 0)), (day, name, i, source, (float(x), float(y), float(z))))
    got = rows_of(obs.read_observations(spark, parts))
    assert got == rows_of(obs.read_observations(spark, whole))
    assert {(r[0], r[1], r[2]) for r in got} == {(key, *best[3:]) for key, best in expected.items()}
    current = obs._current_parts(spark, parts)
    assert len(current) < 5 and current[0][0] == 1 and current[-1][1] == 5
    aside = spark.read.parquet(*[f"{parts}/part-{a:05d}-{b:05d}/files" for a, b in current])
    assert sorted(r.file_path for r in aside.collect()) == sorted(files)
