"""Text sources: landing files as lines, and headerless number files as vectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``file_path, line_no, value``.

    Lines end at ``\\n`` only, so a carriage return stays part of its line.
    Line numbers are exact and 1-based without reading any file in one task:
    each input split numbers its own rows, a small aggregate counts the rows
    of every split, and a prefix sum over the splits of a file gives each
    split its first line number.  (Hadoop's line reader drops a byte-order
    mark at the very start of a file.)
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    splits = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    line_no = F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)
    return raw.join(starts, ["file_path", "_block"]).select("file_path", line_no.alias("line_no"), "value")


def parse_point_lines(lines: DataFrame, value_col: str = "value", keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Comma-separated numbers per line as ``features: array<double>``, strictly.

    Trailing commas are ignored; every other token must be a number, or the
    whole load fails, as a loader of trusted numeric files should.  Lines may
    differ in dimension; callers validate before fitting.
    """
    tokens = F.split(F.regexp_replace(F.col(value_col), r",+\z", ""), ",")

    def strict(t):
        v = t.try_cast("double")
        return F.when(v.isNull(), F.raise_error(F.concat(F.lit("not a number: "), t))).otherwise(v)

    more = [column.alias(name) for name, column in (keep or {}).items()]
    return lines.select(*more, F.transform(tokens, strict).cast("array<double>").alias("features"))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated number files under ``path`` as vectors."""
    return parse_point_lines(spark.read.option("lineSep", "\n").text(path))
