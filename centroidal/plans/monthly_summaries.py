"""Monthly summaries of the observations, and saved models judged by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.summaries import merge_summaries, summarise, summarised_error
from centroidal.operators.validation import valid_points
from centroidal.plans.common import DIM, load_points
from centroidal.session import join_path, list_dir, new_work_dir
from centroidal.sources.sinks import write_table, write_whole
from centroidal.sources.tables import center_sets, collect_models


def utc_month(time: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month").cast("date")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest summaries under ``path``: ``month, n, center, scatter``."""
    return spark.read.parquet(join_path(path, max(n for n in list_dir(spark, path) if "." not in n)))


def update_summaries(new_points: DataFrame, path: str) -> str:
    """Add newly arrived points to the summaries under ``path``, at most 2,000 rows a month.

    Older points are not read again; late ones count in the month they were
    observed in.  Every point must be given once.  The new version appears
    when it is complete, beside the earlier ones.
    """
    spark = new_points.sparkSession
    months = valid_points(new_points, "features", DIM).select(utc_month(F.col("observed_at")).alias("month"), "features")
    summaries = summarise(months, "month", DIM)
    versions = [n for n in list_dir(spark, path) if "." not in n]
    if versions:
        both = summaries.withColumn("part", F.lit(0)).unionByName(read_summaries(spark, path).withColumn("part", F.lit(1)))
        summaries = merge_summaries(both, "month", DIM)
    return write_whole(spark, join_path(path, f"version-{len(versions) + 1:05d}"), lambda attempt: write_table(summaries.coalesce(1), attempt))


def model_error_from_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Error of every saved set on every month, from written summaries: ``month, set_id, n, sse``."""
    out = new_work_dir(spark, "monthly-summaries")
    update_summaries(load_points(spark, folder), out)
    return summarised_error(read_summaries(spark, out), "month", collect_models(center_sets(spark, folder)))


# The exact errors in plain SQL (DuckDB dialect, 1-based lists).
MODEL_ERROR_SQL = """
WITH valid AS (
    SELECT row_number() OVER () AS rid, CAST(date_trunc('month', observed_at) AS DATE) AS month, features AS f FROM points
    WHERE len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])
),
nearest AS (
    SELECT rid, month, set_id, min((f[1] - center[1]) ** 2 + (f[2] - center[2]) ** 2 + (f[3] - center[3]) ** 2) AS d
    FROM valid, center_sets GROUP BY ALL
)
SELECT month, set_id, count(*) AS n, sum(d) AS sse FROM nearest GROUP BY ALL"""
