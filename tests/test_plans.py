"""Physical plans: no needless shuffles, pruned scans, partial aggregation."""

from __future__ import annotations

import centroidal.operators.lloyd as lloyd
from centroidal.operators.cleaning import clean_records, parse_records
from centroidal.plans import landing, model_reports, text_jobs
from centroidal.plans.common import load_valid_points


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_is_narrow_and_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(model_reports.assign_clusters_query(spark, sf0001))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in plan


def test_cleaning_is_one_narrow_stage(spark, sf0001):
    plan = plan_text(landing.clean_records(spark, sf0001))
    assert "Exchange" not in plan
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_parsing_cleaned_records_makes_each_record_once(spark, tmp_path):
    # Made-up landing lines.
    lines = ["a,1,2.5,3,x", "b,NaN,2,3", "c,4,5,6", "d,no,5,6", None]
    spark.createDataFrame([(v,) for v in lines], "value string").write.parquet(str(tmp_path / "lines"))
    records = clean_records(spark.read.parquet(str(tmp_path / "lines")), keep=())
    points = parse_records(records, positions=(0, 1, 2), keep=("value",), id_position=None)
    assert plan_text(points).count("concat_ws(") == 1
    assert sorted(map(tuple, points.collect())) == [("1,2.5,3", [1.0, 2.5, 3.0]), ("4,5,6", [4.0, 5.0, 6.0])]


def test_a_sweep_over_text_parses_it_once_for_all_memberships(spark, tmp_path, monkeypatch):
    (tmp_path / "points.txt").write_text("".join(f"{i},{i % 3},{-i}\n" for i in range(40)))
    (tmp_path / "ks.txt").write_text("2\n3\n")
    read, write_table = [], text_jobs.write_table

    def noted(df, path):
        read.extend(df.inputFiles())
        return write_table(df, path)

    monkeypatch.setattr(text_jobs, "write_table", noted)
    text_jobs.run_sweep_text_job(spark, str(tmp_path / "points.txt"), str(tmp_path / "ks.txt"), str(tmp_path / "out"))
    assert read and not any("points.txt" in name for name in read)
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("k").count().orderBy("k").collect() == [(2, 40), (3, 40)]


def test_cluster_stats_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = plan_text(model_reports.cluster_stats(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan
    assert plan.count("Exchange") == 1


def test_a_pass_reads_packed_points_and_returns_totals(spark, sf0001):
    points = lloyd.PointSet(load_valid_points(spark, sf0001), 3)
    run, schema = lloyd._kernel(3, [[(0.0, 0.0, 1.0), (10.0, 10.0, 100.0)], [(5.0, 5.0, 5.0)]], [None, None])
    totals = points.df.mapInArrow(run, schema)
    assert totals.count() <= 3 * points.partitions
    assert "InMemoryTableScan" in plan_text(totals)
    assert totals.groupBy("g").sum("n").collect()[0][1] == points.rows
    points.unpersist()

