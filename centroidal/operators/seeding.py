"""Reproducible choice of starting centres.

Rows are ranked by ``md5('<seed>:<id>')``, which depends on nothing but the
seed and the row's id: the same rows are drawn whatever the partitioning or
row order.  Drawing k rows is a top-k (``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: each partition keeps its own k best, and only
those reach the final merge), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import coord_names, md5_rank

DEFAULT_SEED = 42
# Leading hex digits of a rank that fit a long; as good as the whole for ordering.
RANK_DIGITS = 15


def _ranked(points: DataFrame, seed, id_col: str, rank_key: Column | None = None) -> DataFrame:
    key = rank_key if rank_key is not None else F.col(id_col)
    return points.withColumn("_rank", md5_rank(seed, key))


def sample_rows(
    points: DataFrame,
    k: int,
    seed=DEFAULT_SEED,
    id_col: str = "point_id",
    features_col: str = "features",
    order_cols: list[str] | None = None,
    rank_key: Column | None = None,
) -> list:
    """The first ``k`` rows by ``(rank, id)`` as Row objects ``(id, features)``.

    Rows are drawn without replacement; a row delivered twice and equal
    vectors under other ids can each be drawn.  Raises when fewer than ``k``
    rows exist.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    order_cols = order_cols or [id_col]
    rows = (
        _ranked(points, seed, id_col, rank_key)
        .select("_rank", *order_cols, F.col(features_col).alias("_features"))
        .orderBy("_rank", *order_cols)
        .limit(k)
        .collect()
    )
    if len(rows) < k:
        raise ValueError(f"k={k} exceeds the {len(rows)} rows available")
    return rows


def sample_centers(
    points: DataFrame,
    k: int,
    seed=DEFAULT_SEED,
    id_col: str = "point_id",
    features_col: str = "features",
) -> DataFrame:
    """k starting centres drawn as rows: ``cluster_id, point_id, center``."""
    rows = sample_rows(points, k, seed, id_col, features_col)
    spark = points.sparkSession
    return spark.createDataFrame(
        [(i, int(r[id_col]), [float(v) for v in r["_features"]]) for i, r in enumerate(rows)],
        T.StructType(
            [
                T.StructField("cluster_id", T.IntegerType(), False),
                T.StructField(id_col, T.LongType(), False),
                T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
            ]
        ),
    )


def _rank_number(rank: str = "_rank") -> Column:
    """The first digits of a rank as a number, so that a minimum needs no sort."""
    return F.conv(F.substring(rank, 1, RANK_DIGITS), 16, 10).cast("long")


def distinct_seed_rows(
    points: DataFrame,
    max_k: int,
    seed=DEFAULT_SEED,
    id_col: str = "point_id",
    features_col: str = "features",
    dim: int = 3,
) -> list[tuple[object, tuple]]:
    """Up to ``max_k`` distinct vectors, ordered by their best row's rank.

    A vector counts with the lowest rank over the rows holding it, so
    frequent vectors are likelier to come first, and the seeds for k are
    always a prefix of those for k + 1.  One aggregation by vector, combined
    on the map side, finds the best; a second scan fetches the ids of those
    rows.  Returns ``(id, vector)`` pairs; fewer than ``max_k`` only when the
    data hold fewer distinct vectors.
    """
    if max_k < 1:
        raise ValueError(f"k must be at least 1, got {max_k}")
    names = coord_names(dim)
    # Grouping on the coordinates treats 0.0 and -0.0 as one value.
    rows = _ranked(points, seed, id_col).select(
        _rank_number().alias("_number"), id_col, *[F.get(F.col(features_col), i).alias(n) for i, n in enumerate(names)]
    )
    best = rows.groupBy(*names).agg(F.min("_number").alias("_number")).orderBy("_number").limit(max_k).collect()
    owners = rows.filter(F.col("_number").isin([r["_number"] for r in best])).groupBy("_number").agg(F.min(id_col).alias("id"))
    ids = {r["_number"]: r["id"] for r in owners.collect()}
    return [(ids[r["_number"]], tuple(float(r[n]) for n in names)) for r in best]


def sample_distinct_centers(
    points: DataFrame,
    max_k: int,
    seed=DEFAULT_SEED,
    id_col: str = "point_id",
    features_col: str = "features",
    dim: int = 3,
) -> DataFrame:
    """Up to ``max_k`` distinct starting vectors: ``seed_no, point_id, center``."""
    rows = distinct_seed_rows(points, max_k, seed, id_col, features_col, dim)
    schema = T.StructType(
        [
            T.StructField("seed_no", T.IntegerType(), False),
            T.StructField(id_col, T.LongType(), False),
            T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        ]
    )
    return points.sparkSession.createDataFrame(
        [(i, pid, list(v)) for i, (pid, v) in enumerate(rows)], schema
    )


def distinct_seeds_per_group(
    points: DataFrame,
    group_col: str,
    k: int,
    seed=DEFAULT_SEED,
    id_col: str = "point_id",
    features_col: str = "features",
    dim: int = 3,
) -> DataFrame:
    """The first ``k`` distinct vectors of every group, by their best row's rank.

    Distributed throughout: one aggregation keyed by ``(group, vector)`` (the
    vector in the key spreads a hot group over many tasks), then a per-group
    top-k that Spark limits on the map side before the shuffle, so even a
    group holding a third of the rows moves only ``k`` rows per partition.
    Groups with fewer than ``k`` distinct vectors are left out.
    Columns: ``group_col, cluster_id, center``.
    """
    names = coord_names(dim)
    feats = F.col(features_col)
    per_vector = (
        _ranked(points, seed, id_col)
        .select(group_col, "_rank", *[F.get(feats, i).alias(n) for i, n in enumerate(names)])
        .groupBy(group_col, *names)
        .agg(F.min(_rank_number()).alias("_best"))
    )
    w = Window.partitionBy(group_col).orderBy(F.col("_best"))
    top = per_vector.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= k)
    sizes = Window.partitionBy(group_col)
    return (
        top.withColumn("_have", F.count(F.lit(1)).over(sizes))
        .filter(F.col("_have") == k)
        .select(
            group_col,
            (F.col("_pos") - 1).cast("int").alias("cluster_id"),
            F.array(*[F.col(n) for n in names]).alias("center"),
        )
    )
