"""Queries over the landing lines and the typed observations before any fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import JAVA_DOUBLE_PATTERN
from centroidal.operators import cleaning
from centroidal.operators.stats import feature_profile as profile_features
from centroidal.plans.common import DIM, load_lines, load_valid_points


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing line as delivered: ``file_path, line_no, value`` unchanged."""
    return load_lines(spark, folder).select("file_path", "line_no", "value")


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields 1, 2 and 3 of every landing line as text: ``file_path, line_no, f1, f2, f3``."""
    return cleaning.project_fields(load_lines(spark, folder))


def filter_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines whose fields 1 to 3 are numbers, unchanged."""
    return cleaning.filter_numeric(load_lines(spark, folder)).select("file_path", "line_no", "value")


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines reduced to fields 1 to 3: ``file_path, line_no, value``."""
    return cleaning.clean_records(load_lines(spark, folder))


def parse_clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with finite values as points: ``file_path, line_no, obs_id, features``."""
    return cleaning.parse_records(load_lines(spark, folder))


def landing_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: arrival, lines, kept, dropped and repeated rows."""
    return cleaning.landing_file_profile(load_lines(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension of the valid observations: count, range, mean and population spread."""
    return profile_features(load_valid_points(spark, folder), DIM)


def approx_distinct_vectors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact valid row count and a HyperLogLog++ estimate of distinct vectors.

    The vector is hashed to one 64-bit value per row (xxhash64 over its
    coordinates, with ``-0.0`` folded into ``0.0``), so the sketch is a single
    fixed-size aggregate: no shuffle of the vectors themselves.
    """
    feats = F.col("features")
    key = F.xxhash64(*[F.get(feats, i) + F.lit(0.0) for i in range(DIM)])
    return load_valid_points(spark, folder).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("distinct_vectors")
    )


# ---------------------------------------------------------------------------
# The cleaning rule in plain SQL (DuckDB dialect, 1-based lists), used to
# check the DataFrame plans above on small tables.

FIELDS_SQL = r"""
WITH split AS (
    SELECT file_path, line_no, arrived_at, value,
           string_split(regexp_replace(value, ',+$', ''), ',') AS f
    FROM raw_lines
),
checked AS (
    SELECT *,
           len(f) >= 4
           AND regexp_full_match(f[2], '[\x00-\x20]*{num}[\x00-\x20]*')
           AND regexp_full_match(f[3], '[\x00-\x20]*{num}[\x00-\x20]*')
           AND regexp_full_match(f[4], '[\x00-\x20]*{num}[\x00-\x20]*') AS kept
    FROM split
)""".replace("{num}", JAVA_DOUBLE_PATTERN)

KEPT_LINES_SQL = FIELDS_SQL + """
SELECT file_path, line_no, value FROM checked WHERE coalesce(kept, false)"""

CLEAN_RECORDS_SQL = FIELDS_SQL + """
SELECT file_path, line_no, f[2] || ',' || f[3] || ',' || f[4] AS value FROM checked WHERE coalesce(kept, false)"""

DROPPED_LINES_SQL = FIELDS_SQL + r"""
SELECT file_path, line_no, value,
       CASE WHEN regexp_full_match(value, '[\x00-\x20]*') THEN 'blank'
            WHEN len(f) < 4 THEN 'too_few_fields'
            ELSE 'not_numeric' END AS reason
FROM checked WHERE NOT coalesce(kept, false)"""

PROJECTED_FIELDS_SQL = FIELDS_SQL + """
SELECT file_path, line_no, f[2] AS f1, f[3] AS f2, f[4] AS f3 FROM checked"""

LANDING_FILE_PROFILE_SQL = FIELDS_SQL + """
SELECT file_path, min(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE coalesce(kept, false)) AS kept,
       count(*) FILTER (WHERE NOT coalesce(kept, false)) AS dropped,
       count(*) - count(DISTINCT (line_no, value)) AS repeated
FROM checked GROUP BY file_path"""

FEATURE_PROFILE_SQL = """
WITH valid AS (
    SELECT features FROM points
    WHERE len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])
),
dims AS (SELECT unnest([0, 1, 2]) AS dim)
SELECT CAST(dim AS INTEGER) AS dim, count(*) AS n, min(features[dim + 1]) AS min_value,
       max(features[dim + 1]) AS max_value, avg(features[dim + 1]) AS mean,
       stddev_pop(features[dim + 1]) AS stddev
FROM valid, dims GROUP BY dim"""

LANDING_LINES_SQL = """
SELECT file_path, line_no, value FROM raw_lines"""

CLEANED_TEXT_SQL = FIELDS_SQL + """
SELECT f[2] || ',' || f[3] || ',' || f[4] AS value FROM checked WHERE coalesce(kept, false)"""
