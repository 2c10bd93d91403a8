"""Writing results: text lines and partitioned Parquet folders.

Sinks never overwrite by default (Spark's ``errorifexists``): a folder that
is already there fails the write.  ``mode`` can ask for anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.session import new_work_dir, path_exists


def _compress_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each batch and compress them."""
    for batch in batches:
        if batch.num_rows:
            text = b"\n".join(line or b"" for line in batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({"size": [len(text)], "text": [pa.compress(text, "zstd", asbytes=True)]})


def _restore_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield pa.RecordBatch.from_pydict({"text": [pa.decompress(text.as_buffer(), size, "zstd", asbytes=True) if size else b""]})


def compressed_lines(lines: DataFrame) -> DataFrame:
    """``size, text``: many lines of the only column in a row, made where the lines are."""
    return lines.select(F.col(lines.columns[0]).cast("binary")).mapInArrow(_compress_lines, "size long, text binary")


def write_text(
    df: DataFrame,
    path: str,
    value_col: str = "value",
    mode: str = "errorifexists",
    single_file: bool = False,
) -> str:
    """Write one text line per row of ``value_col``.

    ``single_file`` writes one part file: the rows are made and compressed in
    parallel, and only the writing is left to one task.
    """
    out = df.select(value_col)
    if single_file:
        # Lines that are joined by line breaks are written as they would be one by one.
        joined = compressed_lines(out).repartition(1).mapInArrow(_restore_lines, "text binary")
        out = joined.select(F.col("text").cast("string").alias(value_col))
    out.write.mode(mode).text(path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "errorifexists",
    spread: bool = False,
) -> str:
    """Write Parquet partitioned by the given columns (one folder per value).

    With ``spread`` the rows of a value are brought together, and a value that
    holds many rows is split over evenly sized tasks, each writing about one
    file.  Without it, tasks write their rows where they are (one file per
    value each task holds).
    """
    if spread:
        df = df.hint("rebalance", *partition_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` from a new folder in the shared checkpoint directory, where it is written now.

    Cuts the lineage: later steps, and retries after a lost executor, start
    from files that every executor can read.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """A text folder read back as ``value`` rows (lines split on ``\\n`` only)."""
    return spark.read.option("lineSep", "\n").text(path)


def write_whole(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a folder that appears under ``path`` only once it is complete.

    The rows go to a new folder beside ``path``, which is renamed at the end.
    A run that was cut off leaves ``path`` free for the next one.  A folder
    that is already there fails the write.
    """
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    attempt = f"{path.rstrip('/')}.attempt-{uuid.uuid4().hex}"
    write(attempt)
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(attempt), jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) or not files.rename(source, target):
        raise FileExistsError(f"could not move the finished output to {path}")
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a finished Spark write (its commit marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")
