"""Continuous versions of the cleaning and scoring jobs (Structured Streaming).

Every stream reads a folder of Parquet files as they land, with a fixed
schema.  Outputs that are plain rows go to Spark's file sink, which records
each micro-batch in its own commit log: after a stop or a crash the query
restarts from its checkpoint and neither loses nor repeats rows.  Side
outputs (quarantine) are separate queries over the same source with their
own checkpoints.  Reading a sink folder back as a batch DataFrame only sees
committed files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centroidal.operators.assign import assign_clusters
from centroidal.operators.cleaning import clean_records, quarantine_lines
from centroidal.operators.stats import cluster_sums
from centroidal.operators.validation import invalid_points, valid_points
from centroidal.session import join_path, list_dir, path_exists


@dataclass
class StreamPaths:
    """Where a stream writes: its output, its side output and their checkpoints."""

    output: str
    checkpoint: str
    quarantine: str | None = None

    def quarantine_checkpoint(self) -> str:
        return self.checkpoint.rstrip("/") + "-quarantine"


def _source(spark: SparkSession, source_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start_file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(name).start(path)


def start_clean_landing(
    spark: SparkSession,
    source_dir: str,
    schema,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Clean landing lines as their files arrive: kept records, and dropped lines with why."""
    lines = _source(spark, source_dir, schema, max_files_per_trigger)
    queries = [
        _start_file_sink(clean_records(lines), paths.output, paths.checkpoint, available_now, "clean_landing")
    ]
    if paths.quarantine:
        queries.append(
            _start_file_sink(
                quarantine_lines(lines), paths.quarantine, paths.quarantine_checkpoint(), available_now,
                "clean_landing_quarantine",
            )
        )
    return queries


def start_score_points(
    spark: SparkSession,
    source_dir: str,
    schema,
    centers: Sequence[Sequence[float]],
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    dim: int = 3,
) -> list[StreamingQuery]:
    """Label arriving observations with a fixed model; invalid rows go to quarantine."""
    points = _source(spark, source_dir, schema, max_files_per_trigger)
    scored = assign_clusters(valid_points(points, "features", dim), centers).select(
        "point_id", "cluster_id", "distance_sq"
    )
    queries = [_start_file_sink(scored, paths.output, paths.checkpoint, available_now, "score_points")]
    if paths.quarantine:
        queries.append(
            _start_file_sink(
                invalid_points(points, "features", dim), paths.quarantine, paths.quarantine_checkpoint(),
                available_now, "score_points_quarantine",
            )
        )
    return queries


def start_cluster_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    schema,
    centers: Sequence[Sequence[float]],
    paths: StreamPaths,
    lateness: str = "21 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    dim: int = 3,
) -> StreamingQuery:
    """Hourly counts per cluster by observation time, emitted once a window closes.

    The watermark trails the latest observation time by ``lateness``; a
    window is written (append mode, exactly once) when the watermark passes
    its end, and rows later than that are not counted.
    """
    points = _source(spark, source_dir, schema, max_files_per_trigger)
    labelled = assign_clusters(valid_points(points, "features", dim), centers)
    counts = (
        labelled.withWatermark("observed_at", lateness)
        .groupBy(F.window("observed_at", "1 hour").alias("window"), "cluster_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "cluster_id",
            "n",
        )
    )
    return _start_file_sink(counts, paths.output, paths.checkpoint, available_now, "cluster_hourly_counts")


def start_cluster_running_stats(
    spark: SparkSession,
    source_dir: str,
    schema,
    centers: Sequence[Sequence[float]],
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    dim: int = 3,
) -> StreamingQuery:
    """Running count and vector sum per cluster under a fixed model.

    The running totals live in Spark's state store (checkpointed with the
    query).  Every micro-batch writes the clusters it updated as a new
    snapshot folder ``snapshot-<batch id>-<unique suffix>``; a batch that is
    run again after a failure writes an identical snapshot next to it.  The
    latest complete snapshot holding a cluster gives its current total (see
    ``read_running_stats``).
    """
    points = _source(spark, source_dir, schema, max_files_per_trigger)
    labelled = assign_clusters(valid_points(points, "features", dim), centers)
    feats = F.col("features")
    totals = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.get(feats, i)).alias(f"s{i}") for i in range(dim)]
    )

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        target = join_path(paths.output, f"snapshot-{batch_id:010d}-{uuid.uuid4().hex}")
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(target)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write_snapshot)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName("cluster_running_stats").start()


def read_running_stats(spark: SparkSession, output: str, dim: int = 3) -> DataFrame:
    """Current totals: for every cluster, its row from the latest snapshot holding it."""
    complete = [
        join_path(output, n)
        for n in list_dir(spark, output)
        if n.startswith("snapshot-") and path_exists(spark, join_path(output, n, "_SUCCESS"))
    ]
    snapshots = spark.read.parquet(*complete).dropDuplicates(["cluster_id", "batch_id"])
    latest = snapshots.groupBy("cluster_id").agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(latest, ["cluster_id", "batch_id"]).select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("n").cast("long").alias("n"),
        F.array(*[F.col(f"s{i}") for i in range(dim)]).alias("sum"),
    )


def start_streaming_kmeans(
    spark: SparkSession,
    source_dir: str,
    schema,
    centers: Sequence[Sequence[float]],
    paths: StreamPaths,
    decay: float = 0.9,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    dim: int = 3,
) -> StreamingQuery:
    """Centres that follow the data: each micro-batch moves them, old data fading.

    For each batch, every valid point is labelled with the current centres
    and per-cluster sums and counts are aggregated (one Spark job, points
    stay distributed).  A cluster's weight is multiplied by ``decay`` and its
    centre becomes ``(c * w * decay + batch sum) / (w * decay + batch count)``.
    The centres after batch ``b`` are saved as ``state-<b>.json`` (k rows); a
    restarted query finds the state of the last finished batch and goes on,
    and a batch that already saved its state is not applied twice.
    """
    points = _source(spark, source_dir, schema, max_files_per_trigger)
    valid = valid_points(points, "features", dim)
    state_dir = paths.output

    def load_state(batch_id: int):
        names = sorted(n for n in list_dir(spark, state_dir) if n.startswith("state-") and n.endswith(".json"))
        done = [n for n in names if int(n[6:-5]) < batch_id]
        if not done:
            return [list(map(float, c)) for c in centers], [0.0] * len(centers)
        rows = spark.read.json(join_path(state_dir, done[-1])).orderBy("cluster_id").collect()
        return [list(r["center"]) for r in rows], [float(r["weight"]) for r in rows]

    def update(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, join_path(state_dir, f"state-{batch_id:010d}.json")):
            return
        cs, ws = load_state(batch_id)
        sums = {
            r["cluster_id"]: (r["n"], r["sum"])
            for r in cluster_sums(assign_clusters(batch, cs), dim).collect()
        }
        new_c, new_w = [], []
        for j, (c, w) in enumerate(zip(cs, ws, strict=True)):
            n, s = sums.get(j, (0, None))
            kept = w * decay
            total = kept + n
            new_w.append(total)
            new_c.append(c if n == 0 else [(c[i] * kept + s[i]) / total for i in range(dim)])
        rows = [{"cluster_id": j, "center": c, "weight": w} for j, (c, w) in enumerate(zip(new_c, new_w, strict=True))]
        _write_json(spark, join_path(state_dir, f"state-{batch_id:010d}.json"), rows)

    writer = valid.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName("streaming_kmeans").start()


def read_streaming_centers(spark: SparkSession, state_dir: str) -> DataFrame:
    """The centres after the last finished batch: ``cluster_id, center, weight``."""
    names = sorted(n for n in list_dir(spark, state_dir) if n.startswith("state-") and n.endswith(".json"))
    if not names:
        raise ValueError(f"no batch has finished in {state_dir}")
    return spark.read.schema("cluster_id int, center array<double>, weight double").json(
        join_path(state_dir, names[-1])
    )


def _write_json(spark: SparkSession, path: str, rows: list[dict]) -> None:
    """Write small driver-side state as one JSON-lines file: temporary name, then rename."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray("\n".join(json.dumps(r) for r in rows).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not commit {path}")
