"""End-to-end jobs: clean, fit, sweep and score, writing their outputs.

Each ``run_*`` function takes DataFrames and output folders, so it can be
pointed at any storage.  Output folders must not exist yet (a second run
fails instead of mixing results).  Fits keep their per-iteration state in a
separate folder; a run restarted with the same state folder resumes from its
last complete iteration and ends with the same result.

The ``*_query`` functions run a job over the tables in a folder, writing to
fresh folders under the session's checkpoint directory, and return its
reported result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.operators.assign import assign_clusters
from centroidal.operators.cleaning import clean_records, parse_records, quarantine_lines
from centroidal.operators.kmeans import KMeansResult, kmeans_fit, kmeans_sweep
from centroidal.operators.seeding import sample_rows
from centroidal.operators.validation import invalid_points, valid_points
from centroidal.plans.common import DIM, MAX_ITER, k_list, load_lines, load_model, load_points
from centroidal.plans.fitting import FIT_TOL, SWEEP_TOL, sweep_models
from centroidal.plans.model_reports import chunked_members
from centroidal.session import join_path, new_work_dir, path_exists
from centroidal.sources.sinks import is_complete, read_text, write_partitioned, write_table, write_text, write_whole


def _require_new(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def _quarantine(spark: SparkSession, rows: DataFrame, path: str | None) -> None:
    """Write rows set aside, once: a resumed run finds them already written."""
    if path is None or is_complete(spark, path):
        return
    write_whole(spark, path, lambda attempt: write_table(rows, attempt))


# ---------------------------------------------------------------------------
# Cleaning


def run_clean_records(
    lines: DataFrame, out_dir: str, single_file: bool = True, quarantine_dir: str | None = None
) -> str:
    """Write the cleaned records of landing lines as text lines (one file by default)."""
    spark = lines.sparkSession
    _require_new(spark, out_dir)
    if quarantine_dir is not None:
        _quarantine(spark, quarantine_lines(lines), quarantine_dir)
    records = clean_records(lines, keep=())
    return write_whole(spark, out_dir, lambda attempt: write_text(records, attempt, single_file=single_file))


def clean_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every landing line and write the records as one text output; read back."""
    out = new_work_dir(spark, "clean-records")
    run_clean_records(load_lines(spark, folder), out)
    return read_text(spark, out)


def write_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records written as a text folder in parallel and read back."""
    out = new_work_dir(spark, "clean-text")
    write_text(clean_records(load_lines(spark, folder), keep=()), out)
    return read_text(spark, out)


# ---------------------------------------------------------------------------
# Fit


@dataclass
class FitJobResult:
    model: KMeansResult
    report: DataFrame
    membership_dir: str


def run_kmeans_fit_job(
    points: DataFrame,
    k: int,
    out_dir: str,
    state_dir: str,
    tol: float = 0.5,
    seed=42,
    quarantine_dir: str | None = None,
    id_col: str = "point_id",
) -> FitJobResult:
    """Seeded k-means over the valid rows of an observation table.

    Invalid rows go to ``quarantine_dir`` with their reason before the fit;
    fewer valid rows than ``k`` raises.  Starting centres are the first ``k``
    valid rows by reproducible rank.  Every iteration is saved in
    ``state_dir``; membership (one row per valid row with its cluster) is
    written under ``out_dir`` partitioned by ``cluster_id``.
    """
    spark = points.sparkSession
    _require_new(spark, out_dir)
    _quarantine(spark, invalid_points(points, "features", DIM, id_col), quarantine_dir)
    valid = valid_points(points, "features", DIM)
    seeds = [tuple(r["_features"]) for r in sample_rows(valid, k, seed, id_col)]
    model = kmeans_fit(valid, seeds, tol=tol, max_iter=MAX_ITER, state_dir=state_dir)
    membership = model.transform(valid).select(id_col, "features", "cluster_id")
    write_whole(spark, out_dir, lambda attempt: write_partitioned(membership, attempt, ["cluster_id"], spread=True))
    return FitJobResult(model, model.centers().orderBy("cluster_id"), out_dir)


def kmeans_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """k=20, tol 0.5 from seeded rows; writes membership; reports centres and sizes."""
    base = new_work_dir(spark, "kmeans-fit-job")
    result = run_kmeans_fit_job(
        load_points(spark, folder), 20, join_path(base, "clusters"), join_path(base, "state"),
        tol=0.5, quarantine_dir=join_path(base, "quarantine"),
    )
    return result.report


def read_membership(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Membership of the set 1 fit written under ``<out>/clusters`` by cluster; read back."""
    points = valid_points(load_points(spark, folder), "features", DIM)
    model = kmeans_fit(points, load_model(spark, folder, 1), tol=FIT_TOL, max_iter=MAX_ITER)
    out = join_path(new_work_dir(spark, "fit"), "clusters")
    write_partitioned(
        model.transform(points).select("point_id", "features", "cluster_id"), out, ["cluster_id"], spread=True
    )
    back = read_membership(spark, out)
    return back.select("point_id", "features", F.col("cluster_id").cast("int").alias("cluster_id"))


def _vector_text(v):
    """``[a, b, c]`` with every value in fixed notation, six decimals."""
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: F.format_string("%.6f", x)), ", "), F.lit("]"))


def cluster_listing(spark: SparkSession, folder: str, chunk: int = 10_000) -> DataFrame:
    """Text report of the set 1 fit: one line per cluster chunk, ``id -> [a, b, c] | ...``."""
    points = valid_points(load_points(spark, folder), "features", DIM)
    model = kmeans_fit(points, load_model(spark, folder, 1), tol=FIT_TOL, max_iter=MAX_ITER)
    return listing_lines(chunked_members(model.transform(points), chunk))


def listing_lines(chunks: DataFrame, id_base: int = 0) -> DataFrame:
    """``cluster_id, chunk, line`` from member chunks, ordered by cluster and chunk.

    Every vector is written ``[a, b, c]`` with six decimals; ``id_base=1``
    numbers clusters from 1 in the text.
    """
    shown = (F.col("cluster_id") + F.lit(id_base)).cast("string")
    line = F.concat(shown, F.lit(" -> "), F.array_join(F.transform("members", _vector_text), " | "))
    return chunks.select("cluster_id", "chunk", line.alias("line")).orderBy("cluster_id", "chunk")


# ---------------------------------------------------------------------------
# Sweep


@dataclass
class SweepJobResult:
    model: KMeansResult
    report: DataFrame
    membership_dir: str


def run_kmeans_sweep_job(
    points: DataFrame,
    ks: list[int],
    out_dir: str,
    state_dir: str,
    tol: float = SWEEP_TOL,
    seed=42,
    id_col: str = "point_id",
) -> SweepJobResult:
    """Independent fits for every k from distinct-vector seeds, in shared passes.

    Raises when a k exceeds the distinct valid vectors.  Each k's state is
    saved every iteration in ``state_dir``, and its iterations, convergence,
    last delta and SSE under ``state_dir/summary`` at the end; membership of
    every k is written under ``out_dir`` partitioned by ``k``.
    """
    spark = points.sparkSession
    _require_new(spark, out_dir)
    valid = valid_points(points, "features", DIM)
    models = sweep_models(valid, ks, seed)
    result = kmeans_sweep(valid, models, key_name="k", key_type=T.IntegerType(), tol=tol, max_iter=MAX_ITER,
                          state_dir=state_dir)
    _write_sweep_membership(result, valid, out_dir, id_col)
    summary_dir = join_path(state_dir, "summary")
    if not is_complete(spark, summary_dir):
        write_whole(spark, summary_dir, lambda attempt: write_table(result.summary().coalesce(1), attempt))
    return SweepJobResult(result, result.centers().orderBy("k", "cluster_id"), out_dir)


def _write_sweep_membership(result: KMeansResult, points: DataFrame, out_dir: str, id_col: str) -> str:
    """Membership of every k under ``k=<k>``, written one k at a time from the rows where they are."""

    def write(attempt: str) -> None:
        for k in result.keys():
            members = result.transform(points, key=k).select(id_col, "cluster_id")
            write_table(members, join_path(attempt, f"k={k}"))

    return write_whole(points.sparkSession, out_dir, write)


def kmeans_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every k of the k list (tol 0.001); writes membership per k; reports centres."""
    base = new_work_dir(spark, "kmeans-sweep-job")
    result = run_kmeans_sweep_job(
        load_points(spark, folder), k_list(spark, folder), join_path(base, "membership"), join_path(base, "state")
    )
    return result.report


def write_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Membership of every k of the sweep, written by k and read back."""
    base = new_work_dir(spark, "kmeans-sweep")
    result = run_kmeans_sweep_job(
        load_points(spark, folder), k_list(spark, folder), join_path(base, "membership"), join_path(base, "state")
    )
    back = read_membership(spark, result.membership_dir)
    return back.select(F.col("k").cast("int").alias("k"), "point_id", "cluster_id")


# ---------------------------------------------------------------------------
# Clean, parse and fit in one chain


def clean_then_fit_job(spark: SparkSession, folder: str, k: int = 10, tol: float = 0.5) -> DataFrame:
    """Landing lines cleaned and written once, then fitted from that output (k=10, tol 0.5).

    Records are ranked by ``md5('42:<file>:<line>')`` for seeding; membership
    is written partitioned by ``cluster_id``.
    """
    base = new_work_dir(spark, "clean-then-fit")
    cleaned = join_path(base, "clean")
    write_table(parse_records(load_lines(spark, folder), id_position=None), cleaned)
    records = spark.read.parquet(cleaned).withColumn(
        "_record", F.concat_ws(":", "file_path", F.col("line_no").cast("string"))
    )
    seeds = [
        tuple(r["_features"])
        for r in sample_rows(records, k, 42, id_col="_record", order_cols=["file_path", "line_no"])
    ]
    model = kmeans_fit(records, seeds, tol=tol, max_iter=MAX_ITER, state_dir=join_path(base, "state"))
    membership = model.transform(records).select("file_path", "line_no", "features", "cluster_id")
    write_partitioned(membership, join_path(base, "clusters"), ["cluster_id"], spread=True)
    return model.centers()


# ---------------------------------------------------------------------------
# Scoring with a saved model


def run_score_points(
    points: DataFrame, centers, out_dir: str, quarantine_dir: str | None = None, id_col: str = "point_id"
) -> str:
    """Label every valid row with its nearest centre; write by cluster.

    Invalid rows go to ``quarantine_dir`` with their reason.
    """
    spark = points.sparkSession
    _require_new(spark, out_dir)
    _quarantine(spark, invalid_points(points, "features", DIM, id_col), quarantine_dir)
    labelled = assign_clusters(valid_points(points, "features", DIM), centers)
    labelled = labelled.select(id_col, "distance_sq", "cluster_id")
    return write_whole(spark, out_dir, lambda attempt: write_partitioned(labelled, attempt, ["cluster_id"], spread=True))


def score_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid row labelled by saved set 2, written by cluster and read back."""
    base = new_work_dir(spark, "score")
    out = run_score_points(
        load_points(spark, folder), load_model(spark, folder, 2), join_path(base, "scored"),
        join_path(base, "quarantine"),
    )
    return spark.read.parquet(out).select("point_id", F.col("cluster_id").cast("int").alias("cluster_id"), "distance_sq")


def validate_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot be clustered, with the reason, written to a quarantine table."""
    out = new_work_dir(spark, "invalid-points")
    write_table(invalid_points(load_points(spark, folder), "features", DIM), out)
    return spark.read.parquet(out)


def quarantine_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing line cleaning drops, with why, written to a quarantine table."""
    out = new_work_dir(spark, "dropped-lines")
    write_table(quarantine_lines(load_lines(spark, folder)), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Job outputs in plain SQL (DuckDB dialect, 1-based lists), used to check the
# plans above on small tables.

INVALID_POINTS_SQL = """
SELECT point_id,
       CASE WHEN features IS NULL OR len(features) <> 3 THEN 'wrong_length'
            WHEN list_count(features) < len(features) THEN 'null_element'
            ELSE 'non_finite' END AS reason
FROM points
WHERE NOT coalesce(len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2])
                   AND isfinite(features[3]), false)"""
