"""Nearest-centre joins: points against a small, fixed set of centres.

Labelling is a nearest-neighbour join of every point with every centre.
With the centres embedded in the plan as literals it becomes a narrow
projection: no shuffle, no broadcast, and the arithmetic stays inside
whole-stage code generation.  Centre sets are bounded by the model size
(k x d numbers), checked when they are loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import label_columns, nearest, ranked_distances, squared_distance

Centers = Sequence[Sequence[float]]


def _dim_of(centers: Centers) -> int:
    dims = {len(c) for c in centers}
    if len(dims) != 1:
        raise ValueError(f"centres have mixed dimensions {sorted(dims)}")
    if not centers:
        raise ValueError("a model needs at least one centre")
    return dims.pop()


def checked_coords(features: Column, dim: int) -> list[Column]:
    """Coordinates of a vector; null past its end (``get``), never an error.

    Labelling functions give a row whose length differs from the model's
    dimension a null label.  An error raised from inside the expression
    would not be safe: the optimizer may evaluate it for rows that an
    earlier filter removes.  Callers that must fail on a mismatch compare
    dimensions before labelling (see ``require_dimension``).
    """
    return [F.get(features, i).cast("double") for i in range(dim)]


def require_dimension(centers: Centers, dim: int) -> None:
    """Raise when a model's centres do not have the points' dimension."""
    found = _dim_of(centers)
    if found != dim:
        raise ValueError(f"the model has dimension {found}; the points have {dim}")


def with_checked_coords(df: DataFrame, features_col: str, dim: int) -> tuple[DataFrame, list[Column]]:
    """``df`` plus one checked coordinate column per dimension, and those columns.

    Array element access is not folded into later projections by the
    optimizer, so each coordinate is read once per row and the distance code
    that follows stays small enough for whole-stage code generation even
    with many centres.
    """
    names = [f"_lbl_x{i}" for i in range(dim)]
    coords = checked_coords(F.col(features_col), dim)
    out = df.select("*", *[c.alias(n) for c, n in zip(coords, names, strict=True)])
    return out, [F.col(n) for n in names]


def assign_clusters(
    points: DataFrame,
    centers: Centers,
    features_col: str = "features",
    cluster_col: str = "cluster_id",
    distance_col: str = "distance_sq",
) -> DataFrame:
    """Label every row with its nearest centre and the squared distance to it.

    Ties go to the lowest cluster id.  All input columns are kept.  A row
    whose vector length differs from the model's dimension gets nulls.
    """
    dim = _dim_of(centers)
    with_coords, xs = with_checked_coords(points, features_col, dim)
    labelled = label_columns(with_coords, [f"_lbl_x{i}" for i in range(dim)], centers, keep=points.columns)
    fits = F.size(F.col(features_col)) == F.lit(dim)
    return labelled.select(
        *points.columns,
        F.when(fits, F.col("_lbl_cid")).alias(cluster_col),
        F.when(fits, F.col("_lbl_dmin")).alias(distance_col),
    )


def center_distances(
    points: DataFrame,
    centers: Centers,
    id_col: str = "point_id",
    features_col: str = "features",
) -> DataFrame:
    """Squared distance from every row to every centre: ``id, cluster_id, distance_sq``."""
    dim = _dim_of(centers)
    xs = checked_coords(F.col(features_col), dim)
    pairs = F.array(
        *[
            F.struct(F.lit(j).alias("cluster_id"), squared_distance(xs, c).alias("distance_sq"))
            for j, c in enumerate(centers)
        ]
    )
    return points.select(F.col(id_col), F.inline(pairs))


def nearest_two(
    points: DataFrame,
    centers: Centers,
    id_col: str = "point_id",
    features_col: str = "features",
    with_distance: bool = False,
) -> DataFrame:
    """Nearest and second-nearest centre of every row and the gap between them.

    Columns: ``id, cluster_id, second_id, margin_sq`` with ``margin_sq = d2 - d1``
    (and ``distance_sq = d1`` on request).  Both choices break ties by the
    lowest id.  A one-centre model has no second centre (null).
    """
    dim = _dim_of(centers)
    xs = checked_coords(F.col(features_col), dim)
    ranked = ranked_distances(xs, [tuple(c) for c in centers])
    return points.withColumn("_r", ranked).select(
        F.col(id_col),
        F.col("_r")[0]["c"].cast("int").alias("cluster_id"),
        F.get(F.col("_r"), 1)["c"].cast("int").alias("second_id"),
        (F.get(F.col("_r"), 1)["d"] - F.col("_r")[0]["d"]).alias("margin_sq"),
        *([F.col("_r")[0]["d"].alias("distance_sq")] if with_distance else []),
    )


def match_centers(
    spark,
    source: Centers,
    target: Centers,
) -> DataFrame:
    """Nearest target centre of every source centre (both models are small).

    Columns: ``cluster_id, match_id, distance_sq``; ties to the lowest id.
    """
    dim = _dim_of(source)
    if _dim_of(target) != dim:
        raise ValueError("the two models have different dimensions")
    src = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(source)], "cluster_id int, center array<double>"
    )
    xs = [F.get(F.col("center"), i) for i in range(dim)]
    m = nearest(xs, [tuple(c) for c in target])
    return src.withColumn("_m", m).select(
        "cluster_id",
        F.col("_m.c").cast("int").alias("match_id"),
        F.col("_m.d").alias("distance_sq"),
    )
