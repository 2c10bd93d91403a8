"""Shared steps of the observation jobs: valid points, models and k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.assign import require_dimension
from centroidal.operators.validation import DEFAULT_DIM, valid_points
from centroidal.sources.tables import center_set, read_table

DIM = DEFAULT_DIM
# Iteration cap of every fit.
MAX_ITER = 300


def load_points(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table as delivered."""
    return read_table(spark, folder, "points")


def load_valid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose vector has three finite elements; repeated rows kept."""
    return valid_points(load_points(spark, folder), "features", DIM)


def load_model(spark: SparkSession, folder: str, set_id: int) -> list[tuple[float, ...]]:
    """Centres of a saved set, in cluster id order; their dimension must be the points'."""
    centers = center_set(spark, folder, set_id)
    require_dimension(centers, DIM)
    return centers


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines ``file_path, line_no, arrived_at, value``."""
    return read_table(spark, folder, "raw_lines")


def read_k_values(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster counts that drive a sweep: one row per distinct ``k``."""
    return parse_k_values(read_table(spark, folder, "k_lines"))


def parse_k_values(lines: DataFrame) -> DataFrame:
    """Cluster counts from text lines (column ``value``): one row per distinct ``k``.

    All white space around a value is trimmed and blank lines are skipped;
    any other text fails the read (strict cast), and so does a count below 1.
    """
    text = F.btrim(F.col("value"), F.lit(" \t\n\x0b\f\r"))
    k = text.cast("int")
    return (
        lines.filter(text != F.lit(""))
        .select(
            F.when(k < 1, F.raise_error(F.concat(F.lit("cluster count below 1: "), text)))
            .otherwise(k)
            .cast("int")
            .alias("k")
        )
        .distinct()
    )


def k_list(spark: SparkSession, folder: str) -> list[int]:
    """The k list, validated and deduplicated, ascending."""
    return sorted(int(r["k"]) for r in read_k_values(spark, folder).collect())


# The k list rule in plain SQL (DuckDB dialect), used to check the plan above.
K_VALUES_SQL = """
SELECT DISTINCT CAST(trim(value) AS INTEGER) AS k FROM k_lines WHERE trim(value) <> ''"""
