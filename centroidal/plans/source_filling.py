"""Station codes for observations that came without one, from the nearest observation that has one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.neighbours import nearest_entries
from centroidal.operators.validation import valid_points
from centroidal.plans.common import DIM, load_points
from centroidal.session import join_path, new_work_dir
from centroidal.sources.sinks import write_table, write_whole, written

PLACE = ["latitude", "longitude"]


def nearest_sources(points: DataFrame) -> DataFrame:
    """``point_id, source_code, distance_sq`` for every point without a code, once.

    The code is that of the nearest point with one, by latitude and longitude
    in degrees; of equally near codes the first in code point order.  Both are
    null when no point has a code.  Only distinct places are compared.
    """
    places = [(F.get("features", i) + 0.0).alias(c) for i, c in enumerate(PLACE)]
    rows = written(points.select("point_id", "source_code", *places).distinct(), "places")
    missing = rows.where("source_code IS NULL")
    asking = written(missing.groupBy(*PLACE).agg(F.min("point_id").alias("id")), "asking")
    known = rows.where("source_code IS NOT NULL").groupBy(*PLACE).agg(F.min("source_code").alias("tag"))
    found = nearest_entries(asking, written(known, "known"), PLACE, 1)
    filled = asking.join(found, "id", "left").select(*PLACE, F.col("tag").alias("source_code"), "distance_sq")
    return missing.drop("source_code").join(filled, PLACE).select("point_id", "source_code", "distance_sq")


def run_fill_missing_sources_job(points: DataFrame, out_dir: str) -> str:
    """Write the valid points, each once, with missing codes filled in (``points``), and what was filled (``filled``)."""
    valid = valid_points(points, "features", DIM).distinct()

    def write(attempt: str) -> None:
        filled = join_path(attempt, "filled")
        write_table(nearest_sources(valid), filled)
        codes = points.sparkSession.read.parquet(filled).select("point_id", F.col("source_code").alias("found"))
        missing = valid.where("source_code IS NULL").join(codes, "point_id").withColumn("source_code", F.col("found")).drop("found")
        write_table(valid.where("source_code IS NOT NULL").unionByName(missing), join_path(attempt, "points"))

    return write_whole(points.sparkSession, out_dir, write)


def fill_missing_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes found for the observations without one: ``point_id, source_code, distance_sq``."""
    out = run_fill_missing_sources_job(load_points(spark, folder), join_path(new_work_dir(spark, "sources"), "result"))
    return spark.read.parquet(join_path(out, "filled"))


# The same codes in plain SQL (DuckDB dialect, 1-based lists), by all distances.
NEAREST_SOURCES_SQL = """
WITH valid AS (
    SELECT DISTINCT point_id, source_code, features[1] AS lat, features[2] AS lon FROM points
    WHERE len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])
),
known AS (SELECT lat, lon, min(source_code) AS code FROM valid WHERE source_code IS NOT NULL GROUP BY ALL)
SELECT m.point_id, arg_min(k.code, ((m.lat - k.lat) * (m.lat - k.lat) + (m.lon - k.lon) * (m.lon - k.lon), k.code)) AS source_code,
       min((m.lat - k.lat) * (m.lat - k.lat) + (m.lon - k.lon) * (m.lon - k.lon)) AS distance_sq
FROM valid m LEFT JOIN known k ON true WHERE m.source_code IS NULL GROUP BY m.point_id"""
