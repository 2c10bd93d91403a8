"""Mini-batch k-means: centres moved by reproducible random batches of points.

One scan of the points deals them into the batches of all steps: each row
joins a batch with a fixed probability, decided by a hash of its id and the
step, so batches are the same on every run and independent of partitioning.
The batches are stored apart, and a step labels and aggregates only its own.
A centre then moves towards its batch mean with a step that shrinks as it has
seen more points:

    seen_j += n_j
    c_j    += (n_j / seen_j) * (batch_mean_j - c_j)

which is the aggregated form of the per-point update of Sculley's web-scale
k-means (2010).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.assign import assign_clusters
from centroidal.operators.stats import cluster_sums
from centroidal.session import new_work_dir


def minibatch_kmeans(
    points: DataFrame,
    initial_centers: Sequence[Sequence[float]],
    *,
    id_col: str = "point_id",
    features_col: str = "features",
    batch_fraction: float = 0.05,
    steps: int = 30,
    tol: float = 1e-3,
    seed: int = 42,
) -> tuple[list[list[float]], list[tuple[int, int, float]]]:
    """Final centres and a trace ``(step, batch rows, summed squared shift)``.

    Stops after ``steps`` batches, or earlier once a batch moves the centres
    by at most ``tol`` in total.
    """
    if not 0 < batch_fraction <= 1:
        raise ValueError("batch_fraction must be in (0, 1]")
    centers = [list(map(float, c)) for c in initial_centers]
    dim = len(centers[0])
    seen = [0] * len(centers)
    threshold = int(batch_fraction * 2**32)
    spark = points.sparkSession
    stored = new_work_dir(spark, "batches")
    drawn = F.filter(
        F.sequence(F.lit(0), F.lit(steps - 1)),
        lambda step: F.pmod(F.xxhash64(F.lit(seed), step, F.col(id_col)), F.lit(2**32)) < threshold,
    )
    points.select(F.explode(drawn).alias("step"), F.col(features_col)).write.partitionBy("step").parquet(stored)
    dealt = spark.read.parquet(stored)
    trace = []
    for step in range(steps):
        batch = dealt.filter(F.col("step") == step)
        stats = cluster_sums(assign_clusters(batch, centers, features_col), dim).collect()
        shift = 0.0
        rows = 0
        for r in stats:
            j, n = r["cluster_id"], int(r["n"])
            rows += n
            seen[j] += n
            rate = n / seen[j]
            mean = [s / n for s in r["sum"]]
            new = [c + rate * (m - c) for c, m in zip(centers[j], mean, strict=True)]
            shift += sum((a - b) ** 2 for a, b in zip(new, centers[j], strict=True))
            centers[j] = new
        trace.append((step, rows, shift))
        if rows and shift <= tol:
            break
    return centers, trace
