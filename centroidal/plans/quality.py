"""Quality indices of a model's labelling.

Each index is computed from per-cluster aggregates, in one or two passes
over the labelled observations; the final combination runs over ``k``
cluster rows.  Cluster means that a second pass needs are fetched to the
Spark driver (k x d numbers) and embedded as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import squared_distance
from centroidal.operators.assign import nearest_two
from centroidal.plans.common import DIM, load_model, load_valid_points
from centroidal.plans.model_reports import labelled_points, labelled_sql


def simplified_silhouette(spark: SparkSession, folder: str, set_id: int = 2) -> DataFrame:
    """Per cluster: rows and mean of ``s = (b - a) / max(a, b)``.

    ``a`` is the distance to the row's own centre, ``b`` to the nearest other
    centre (both Euclidean); ``s`` is 0 when both are 0.  One pass.
    """
    two = nearest_two(load_valid_points(spark, folder), load_model(spark, folder, set_id), with_distance=True)
    a = F.sqrt(F.col("distance_sq"))
    b = F.sqrt(F.col("distance_sq") + F.col("margin_sq"))
    s = F.when(F.greatest(a, b) == 0, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return two.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_s"))


def _cluster_means(labelled: DataFrame) -> dict[int, tuple[int, tuple[float, ...]]]:
    feats = F.col("features")
    rows = (
        labelled.groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.get(feats, i)).alias(f"m{i}") for i in range(DIM)])
        .collect()
    )
    return {int(r["cluster_id"]): (int(r["n"]), tuple(float(r[f"m{i}"]) for i in range(DIM))) for r in rows}


def _by_cluster(cluster: F.Column, values: dict[int, F.Column]) -> F.Column:
    expr = None
    for cid, v in values.items():
        expr = F.when(cluster == F.lit(cid), v) if expr is None else expr.when(cluster == F.lit(cid), v)
    return expr


def davies_bouldin_index(spark: SparkSession, folder: str, set_id: int = 2) -> DataFrame:
    """``clusters, db``: mean over clusters of the worst ``(S_i + S_j) / |m_i - m_j|``.

    ``m_i`` is the mean of cluster i's rows and ``S_i`` their mean Euclidean
    distance to it (second pass).  Pairs with equal means are skipped; ``db``
    is null with fewer than two clusters.
    """
    labelled = labelled_points(spark, folder, set_id)
    means = _cluster_means(labelled)
    xs = [F.get(F.col("features"), i) for i in range(DIM)]
    dist = _by_cluster(F.col("cluster_id"), {c: F.sqrt(squared_distance(xs, m)) for c, (_, m) in means.items()})
    spread = {
        int(r["cluster_id"]): float(r["s"])
        for r in labelled.groupBy("cluster_id").agg(F.avg(dist).alias("s")).collect()
    }
    ids = sorted(means)
    db = None
    if len(ids) >= 2:
        worst = []
        for i in ids:
            best = None
            for j in ids:
                if i == j:
                    continue
                sep = math.sqrt(sum((a - b) ** 2 for a, b in zip(means[i][1], means[j][1], strict=True)))
                if sep == 0:
                    continue
                r = (spread[i] + spread[j]) / sep
                best = r if best is None else max(best, r)
            if best is not None:
                worst.append(best)
        db = sum(worst) / len(ids) if worst else None
    schema = T.StructType([T.StructField("clusters", T.IntegerType()), T.StructField("db", T.DoubleType())])
    return spark.createDataFrame([(len(ids), db)], schema)


def calinski_harabasz_index(spark: SparkSession, folder: str, set_id: int = 2) -> DataFrame:
    """``n, clusters, ch``: between- over within-cluster dispersion, scaled.

    ``W`` is summed in a second pass from each row's distance to its cluster
    mean (no cancellation-prone sums of squares); ``ch`` is null when there
    are fewer than two clusters or ``W`` is 0.
    """
    labelled = labelled_points(spark, folder, set_id)
    means = _cluster_means(labelled)
    n = sum(c for c, _ in means.values())
    c = len(means)
    xs = [F.get(F.col("features"), i) for i in range(DIM)]
    within = _by_cluster(F.col("cluster_id"), {cid: squared_distance(xs, m) for cid, (_, m) in means.items()})
    w = labelled.agg(F.sum(within).alias("w")).first()["w"] if means else None
    overall = tuple(sum(cnt * m[i] for cnt, m in means.values()) / n for i in range(DIM)) if n else None
    ch = None
    if c >= 2 and w:
        b = sum(cnt * sum((m[i] - overall[i]) ** 2 for i in range(DIM)) for cnt, m in means.values())
        ch = (b / (c - 1)) / (w / (n - c))
    schema = T.StructType(
        [T.StructField("n", T.LongType()), T.StructField("clusters", T.IntegerType()), T.StructField("ch", T.DoubleType())]
    )
    return spark.createDataFrame([(n, c, ch)], schema)


# ---------------------------------------------------------------------------
# The same indices in plain SQL (DuckDB dialect), used to check the plans above.

SIMPLIFIED_SILHOUETTE_SQL = labelled_sql(2) + """,
second AS (SELECT rid, distance_sq AS d2 FROM ranked WHERE pos = 2),
s AS (
    SELECT l.cluster_id, sqrt(l.distance_sq) AS a, sqrt(s.d2) AS b FROM labelled l JOIN second s USING (rid)
)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS n,
       avg(CASE WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS mean_s
FROM s GROUP BY cluster_id"""

CALINSKI_HARABASZ_SQL = labelled_sql(2) + """,
means AS (
    SELECT cluster_id, count(*) AS n, avg(features[1]) AS m1, avg(features[2]) AS m2, avg(features[3]) AS m3
    FROM labelled GROUP BY cluster_id
),
overall AS (SELECT avg(features[1]) AS g1, avg(features[2]) AS g2, avg(features[3]) AS g3, count(*) AS n FROM labelled),
w AS (
    SELECT sum((l.features[1] - m.m1) ** 2 + (l.features[2] - m.m2) ** 2 + (l.features[3] - m.m3) ** 2) AS w
    FROM labelled l JOIN means m USING (cluster_id)
),
b AS (SELECT sum(m.n * ((m.m1 - o.g1) ** 2 + (m.m2 - o.g2) ** 2 + (m.m3 - o.g3) ** 2)) AS b, count(*) AS c
      FROM means m, overall o)
SELECT o.n, CAST(b.c AS INTEGER) AS clusters,
       CASE WHEN b.c < 2 OR w.w = 0 THEN NULL ELSE (b.b / (b.c - 1)) / (w.w / (o.n - b.c)) END AS ch
FROM overall o, w, b"""
