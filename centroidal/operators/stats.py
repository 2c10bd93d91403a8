"""Per-cluster aggregates of labelled points.

Vector sums are taken one coordinate at a time (``sum`` does not accept
arrays) and packed back into arrays afterwards.  Every aggregate here is a
hash aggregate with map-side partial aggregation, so a cluster holding most
of the points costs no more shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import squared_distance_cols


def cluster_sums(
    labelled: DataFrame,
    dim: int,
    features_col: str = "features",
    cluster_col: str = "cluster_id",
    keys: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """``keys..., cluster_id, n, sum``: element-wise vector sum and count per cluster.

    With ``weight_col`` each row stands for that many identical points.
    Clusters without points are absent.
    """
    feats = F.col(features_col)
    if weight_col:
        w = F.col(weight_col)
        n = F.sum(w)
        sums = [F.sum(F.get(feats, i) * w).alias(f"_s{i}") for i in range(dim)]
    else:
        n = F.count(F.lit(1))
        sums = [F.sum(F.get(feats, i)).alias(f"_s{i}") for i in range(dim)]
    return (
        labelled.groupBy(*keys, cluster_col)
        .agg(n.cast("long").alias("n"), *sums)
        .select(
            *keys,
            F.col(cluster_col).cast("int").alias(cluster_col),
            "n",
            F.array(*[F.col(f"_s{i}") for i in range(dim)]).alias("sum"),
        )
    )


def centers_frame(spark: SparkSession, centers: Sequence[Sequence[float]]) -> DataFrame:
    """A small model as rows ``cluster_id, center``."""
    return spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)],
        T.StructType(
            [
                T.StructField("cluster_id", T.IntegerType(), False),
                T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
            ]
        ),
    )


def update_centers(sums: DataFrame, old_centers: DataFrame, dim: int) -> DataFrame:
    """One Lloyd step from per-cluster sums: ``cluster_id, center, n, shift_sq``.

    Each centre moves to the mean of its points; a centre without points keeps
    its place (n = 0, shift 0).  ``old_centers`` has a row per centre, so the
    left join keeps empty clusters.
    """
    joined = old_centers.alias("o").join(sums.alias("s"), on="cluster_id", how="left")
    n = F.coalesce(F.col("s.n"), F.lit(0)).cast("long")
    mean = [F.col("s.sum")[i] / F.col("s.n") for i in range(dim)]
    old = [F.col("o.center")[i] for i in range(dim)]
    new = [F.when(n > 0, m).otherwise(o) for m, o in zip(mean, old, strict=True)]
    return joined.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.array(*new).alias("center"),
        n.alias("n"),
        F.when(n > 0, squared_distance_cols(old, mean)).otherwise(F.lit(0.0)).alias("shift_sq"),
    )


def feature_profile(points: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """Per dimension: ``dim, n, min_value, max_value, mean, stddev`` (population).

    One pass computes every dimension at once; the result is reshaped into a
    row per dimension afterwards.
    """
    feats = F.col(features_col)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dim):
        x = F.get(feats, i)
        aggs += [
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"sd{i}"),
        ]
    wide = points.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("dim"),
                F.col("n").cast("long").alias("n"),
                F.col(f"min{i}").alias("min_value"),
                F.col(f"max{i}").alias("max_value"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
            )
            for i in range(dim)
        ]
    )
    return wide.select(F.inline(rows))


def standardize(points: DataFrame, dim: int, features_col: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Rescale every dimension to zero mean and unit population spread.

    One aggregate computes every mean and spread (2 x d numbers, fetched to
    the Spark driver); the rescaling is then a narrow projection with those
    numbers as literals.  A constant dimension becomes 0.0.
    """
    feats = F.col(features_col)
    stats = points.agg(
        *[F.avg(F.get(feats, i)).alias(f"m{i}") for i in range(dim)],
        *[F.stddev_pop(F.get(feats, i)).alias(f"s{i}") for i in range(dim)],
    ).first()
    scaled = []
    for i in range(dim):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or not s:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((F.get(feats, i) - F.lit(float(m))) / F.lit(float(s)))
    return points.select(*keep, F.array(*scaled).alias(features_col))
