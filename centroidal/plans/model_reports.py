"""Reports over the observations labelled by a saved model.

A saved model is a handful of centres, so labelling is a narrow projection
with the centres as literals; the reports are then ordinary aggregates,
windows and joins over the labelled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.operators.assign import assign_clusters, center_distances, match_centers, nearest_two
from centroidal.operators.stats import centers_frame, cluster_sums, update_centers
from centroidal.plans.common import DIM, load_model, load_valid_points
from centroidal.session import checkpoint_root

MEMBER_CHUNK = 10_000


def labelled_points(spark: SparkSession, folder: str, set_id: int = 2) -> DataFrame:
    """Valid observations with ``cluster_id`` and ``distance_sq`` under a saved set."""
    return assign_clusters(load_valid_points(spark, folder), load_model(spark, folder, set_id))


def assign_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest centre of saved set 2 for every valid row: ``point_id, cluster_id, distance_sq``."""
    return labelled_points(spark, folder).select("point_id", "cluster_id", "distance_sq")


def center_distances_query(spark: SparkSession, folder: str) -> DataFrame:
    """Squared distance of every valid row to every centre of saved set 1."""
    return center_distances(load_valid_points(spark, folder), load_model(spark, folder, 1))


def cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Vector sum and count per cluster of saved set 2: ``cluster_id, n, sum``."""
    return cluster_sums(labelled_points(spark, folder), DIM)


def _one_step(spark: SparkSession, folder: str, set_id: int) -> DataFrame:
    old = load_model(spark, folder, set_id)
    sums = cluster_sums(assign_clusters(load_valid_points(spark, folder), old), DIM)
    return update_centers(sums, centers_frame(spark, old), DIM)


def update_centers_query(spark: SparkSession, folder: str) -> DataFrame:
    """One Lloyd step from saved set 4: ``cluster_id, center, n``."""
    return _one_step(spark, folder, 4).select("cluster_id", "center", "n")


def center_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Squared shift of every centre of saved set 1 in one Lloyd step."""
    return _one_step(spark, folder, 1).select("cluster_id", "shift_sq")


def second_nearest_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest and second-nearest centre of saved set 2 and the gap between them."""
    return nearest_two(load_valid_points(spark, folder), load_model(spark, folder, 2))


def center_nearest_match(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest saved-set-3 centre of every saved-set-2 centre."""
    return match_centers(spark, load_model(spark, folder, 2), load_model(spark, folder, 3))


def assignment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How rows move between clusters when saved set 3 replaces saved set 2."""
    points = load_valid_points(spark, folder)
    both = assign_clusters(points, load_model(spark, folder, 2), cluster_col="from_cluster", distance_col="_dist_from")
    both = assign_clusters(both, load_model(spark, folder, 3), cluster_col="to_cluster", distance_col="_dist_to")
    return both.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n"))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean, bounding box, SSE and radius of every non-empty cluster of set 2."""
    labelled = labelled_points(spark, folder)
    feats = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(DIM):
        aggs += [F.avg(F.get(feats, i)).alias(f"mean{i}"), F.min(F.get(feats, i)).alias(f"min{i}"), F.max(F.get(feats, i)).alias(f"max{i}")]
    aggs += [F.sum("distance_sq").alias("sse"), F.max("distance_sq").alias("_max_d")]
    return labelled.groupBy("cluster_id").agg(*aggs).select(
        "cluster_id",
        "n",
        F.array(*[F.col(f"mean{i}") for i in range(DIM)]).alias("mean"),
        F.array(*[F.col(f"min{i}") for i in range(DIM)]).alias("min_value"),
        F.array(*[F.col(f"max{i}") for i in range(DIM)]).alias("max_value"),
        "sse",
        F.sqrt("_max_d").alias("radius"),
    )


def cluster_outliers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ten farthest distinct points of every cluster of set 2, ranked.

    A row delivered twice is one point: copies share ``(distance, point_id)``
    and so share a ``dense_rank``.  A rank filter over a window lets Spark
    keep only the best ranks per partition before the shuffle, so a cluster
    holding most of the rows still moves only a few rows per task; the
    copies are dropped from that small result.
    """
    labelled = labelled_points(spark, folder).select("cluster_id", "point_id", "distance_sq")
    w = Window.partitionBy("cluster_id").orderBy(F.col("distance_sq").desc(), F.col("point_id").asc())
    return (
        labelled.withColumn("rank", F.dense_rank().over(w))
        .filter(F.col("rank") <= top)
        .dropDuplicates(["cluster_id", "rank"])
        .select("cluster_id", F.col("rank").cast("int").alias("rank"), "point_id", "distance_sq")
    )


def cluster_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """The observation nearest each non-empty cluster's centre (ties to the lowest id).

    A rank filter over a window keeps one row per cluster and partition
    before the shuffle, so the size of a cluster does not matter.
    """
    nearest = Window.partitionBy("cluster_id").orderBy("distance_sq", "point_id")
    rows = labelled_points(spark, folder).select("cluster_id", "point_id", "features", "distance_sq")
    return rows.withColumn("_rank", F.row_number().over(nearest)).filter("_rank = 1").drop("_rank")


def cluster_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Station make-up of every cluster of set 2: counts and shares."""
    counts = labelled_points(spark, folder).groupBy("cluster_id", "source_code").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("cluster_id").agg(F.sum("n").alias("total"))
    return counts.join(totals, "cluster_id").select("cluster_id", "source_code", "n", (F.col("n") / F.col("total")).alias("share"))


def cluster_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per cluster of set 2 and UTC observation date.

    The date comes from the instant itself (microseconds since the epoch), so
    it does not depend on the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("observed_at") / F.lit(86_400_000_000)).cast("int"))
    return labelled_points(spark, folder).groupBy("cluster_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))


def distance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distance per cluster of set 2.

    ``percentile_approx`` keeps a bounded sketch per cluster (relative error
    1/accuracy of the rank), merged across tasks; no cluster is sorted whole.
    """
    d = F.sqrt("distance_sq")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], 10_000)
    return labelled_points(spark, folder).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("cluster_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def cluster_members(spark: SparkSession, folder: str, chunk: int = MEMBER_CHUNK) -> DataFrame:
    """Members of every cluster of set 2, sorted, in chunks of ``chunk`` vectors."""
    return chunked_members(labelled_points(spark, folder), chunk)


def chunked_members(labelled: DataFrame, chunk: int = MEMBER_CHUNK) -> DataFrame:
    """``cluster_id, chunk, members``: sorted member vectors in bounded chunks.

    A huge cluster is never handled by one task.  The rows are range-sorted
    on ``(cluster, features)`` across all tasks; each task counts its rows per
    cluster, a small prefix sum over those counts gives every task its
    starting position within each cluster, and positions become chunk
    numbers.  Each output row then gathers at most ``chunk`` vectors.
    """
    checkpoint_root(labelled.sparkSession)
    # Partition ids and row numbers are only good for one run of the sort, so
    # they are written down with the rows before both uses below.
    sorted_rows = (
        labelled.select("cluster_id", "features")
        .repartitionByRange("cluster_id", "features")
        .sortWithinPartitions("cluster_id", "features")
        .select("cluster_id", "features", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_row"))
        .checkpoint()
    )
    runs = sorted_rows.groupBy("_part", "cluster_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("cluster_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_part", "cluster_id", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    pos = F.col("_offset") + F.col("_row") - F.col("_first")
    return (
        sorted_rows.join(offsets, ["_part", "cluster_id"])
        .withColumn("chunk", F.floor(pos / F.lit(chunk)).cast("int"))
        .groupBy("cluster_id", "chunk")
        .agg(F.sort_array(F.collect_list("features")).alias("members"))
    )


def cluster_size_balance(spark: SparkSession, folder: str, set_id: int = 2) -> DataFrame:
    """How evenly saved set 2 splits the observations, to flag degenerate models.

    One row: ``clusters`` (centres in the model), ``non_empty``, ``smallest``
    and ``largest`` (rows in the smallest and largest non-empty cluster),
    ``largest_share`` (of all valid rows) and ``size_ratio`` (largest over
    smallest).  Sizes come from one partial aggregate; the summary runs over
    one row per cluster.
    """
    k = len(load_model(spark, folder, set_id))
    sizes = labelled_points(spark, folder, set_id).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.lit(k).cast("int").alias("clusters"),
        F.count(F.lit(1)).cast("int").alias("non_empty"),
        F.min("n").alias("smallest"),
        F.max("n").alias("largest"),
        (F.max("n") / F.sum("n")).alias("largest_share"),
        (F.max("n") / F.min("n")).alias("size_ratio"),
    )


# ---------------------------------------------------------------------------
# The same reports in plain SQL (DuckDB dialect, 1-based arrays), used to
# check the DataFrame plans above on small tables.

_VALID_ROWS_SQL = """
valid AS (
    SELECT row_number() OVER () AS rid, point_id, source_code, features, observed_at
    FROM points
    WHERE len(features) = 3
      AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])
)"""

_NEAREST_SQL = """
model AS (SELECT DISTINCT cluster_id, center FROM center_sets WHERE set_id = {set_id}),
dist AS (
    SELECT v.rid, v.point_id, v.source_code, v.features, v.observed_at, m.cluster_id,
           ((v.features[1] - m.center[1]) * (v.features[1] - m.center[1])
            + (v.features[2] - m.center[2]) * (v.features[2] - m.center[2]))
            + (v.features[3] - m.center[3]) * (v.features[3] - m.center[3]) AS distance_sq
    FROM valid v, model m
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_sq, cluster_id) AS pos FROM dist
),
labelled AS (SELECT * FROM ranked WHERE pos = 1)"""


def labelled_sql(set_id: int) -> str:
    """SQL prefix defining ``valid``, ``model``, ``dist``, ``ranked`` and ``labelled`` for a saved set."""
    return "WITH" + _VALID_ROWS_SQL + "," + _NEAREST_SQL.format(set_id=set_id)


NEAREST_CENTRE_SQL = labelled_sql(2) + """
SELECT point_id, CAST(cluster_id AS INTEGER) AS cluster_id, distance_sq FROM labelled"""

CENTRE_DISTANCES_SQL = labelled_sql(1) + """
SELECT point_id, CAST(cluster_id AS INTEGER) AS cluster_id, distance_sq FROM dist"""

CLUSTER_SUMS_SQL = labelled_sql(2) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS n,
       [sum(features[1]), sum(features[2]), sum(features[3])] AS sum
FROM labelled GROUP BY cluster_id"""

_ONE_STEP_SQL = """
sums AS (
    SELECT cluster_id, count(*) AS n, avg(features[1]) AS m1, avg(features[2]) AS m2, avg(features[3]) AS m3
    FROM labelled GROUP BY cluster_id
),
step AS (
    SELECT m.cluster_id, coalesce(s.n, 0) AS n, m.center AS old,
           CASE WHEN s.n > 0 THEN [s.m1, s.m2, s.m3] ELSE m.center END AS center
    FROM model m LEFT JOIN sums s USING (cluster_id)
)"""

ONE_LLOYD_STEP_SQL = labelled_sql(4) + "," + _ONE_STEP_SQL + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, center, n FROM step"""

CENTRE_SHIFT_SQL = labelled_sql(1) + "," + _ONE_STEP_SQL + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id,
       ((center[1] - old[1]) * (center[1] - old[1]) + (center[2] - old[2]) * (center[2] - old[2]))
       + (center[3] - old[3]) * (center[3] - old[3]) AS shift_sq
FROM step"""

SECOND_NEAREST_SQL = labelled_sql(2) + """,
second AS (SELECT rid, cluster_id AS second_id, distance_sq AS d2 FROM ranked WHERE pos = 2)
SELECT l.point_id, CAST(l.cluster_id AS INTEGER) AS cluster_id, CAST(s.second_id AS INTEGER) AS second_id,
       s.d2 - l.distance_sq AS margin_sq
FROM labelled l JOIN second s USING (rid)"""

CENTRE_MATCH_SQL = """
WITH a AS (SELECT DISTINCT cluster_id, center FROM center_sets WHERE set_id = 2),
b AS (SELECT DISTINCT cluster_id, center FROM center_sets WHERE set_id = 3),
d AS (
    SELECT a.cluster_id, b.cluster_id AS match_id,
           ((a.center[1] - b.center[1]) * (a.center[1] - b.center[1])
            + (a.center[2] - b.center[2]) * (a.center[2] - b.center[2]))
            + (a.center[3] - b.center[3]) * (a.center[3] - b.center[3]) AS distance_sq
    FROM a, b
)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, CAST(match_id AS INTEGER) AS match_id, distance_sq
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance_sq, match_id) AS pos FROM d)
WHERE pos = 1"""

CLUSTER_PROFILE_SQL = labelled_sql(2) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS n,
       [avg(features[1]), avg(features[2]), avg(features[3])] AS mean,
       [min(features[1]), min(features[2]), min(features[3])] AS min_value,
       [max(features[1]), max(features[2]), max(features[3])] AS max_value,
       sum(distance_sq) AS sse, sqrt(max(distance_sq)) AS radius
FROM labelled GROUP BY cluster_id"""

CLUSTER_OUTLIERS_SQL = labelled_sql(2) + """,
points_once AS (SELECT DISTINCT cluster_id, point_id, distance_sq FROM labelled),
top AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance_sq DESC, point_id) AS rank
    FROM points_once
)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, CAST(rank AS INTEGER) AS rank, point_id, distance_sq
FROM top WHERE rank <= 10"""

CLUSTER_REPRESENTATIVES_SQL = labelled_sql(2) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, point_id, features, distance_sq
FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance_sq, point_id) AS best FROM labelled
) WHERE best = 1"""

SOURCE_MIX_SQL = labelled_sql(2) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, source_code, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
FROM labelled GROUP BY cluster_id, source_code"""

DAILY_COUNTS_SQL = labelled_sql(2) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id,
       CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS n
FROM labelled GROUP BY ALL"""

ASSIGNMENT_CHANGES_SQL = labelled_sql(2) + """,
model3 AS (SELECT DISTINCT cluster_id, center FROM center_sets WHERE set_id = 3),
dist3 AS (
    SELECT v.rid, m.cluster_id,
           ((v.features[1] - m.center[1]) * (v.features[1] - m.center[1])
            + (v.features[2] - m.center[2]) * (v.features[2] - m.center[2]))
            + (v.features[3] - m.center[3]) * (v.features[3] - m.center[3]) AS d
    FROM valid v, model3 m
),
to3 AS (
    SELECT rid, cluster_id AS to_cluster
    FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, cluster_id) AS pos FROM dist3) WHERE pos = 1
)
SELECT CAST(l.cluster_id AS INTEGER) AS from_cluster, CAST(t.to_cluster AS INTEGER) AS to_cluster, count(*) AS n
FROM labelled l JOIN to3 t USING (rid) GROUP BY ALL"""

CLUSTER_SIZE_BALANCE_SQL = labelled_sql(2) + """,
sizes AS (SELECT cluster_id, count(*) AS n FROM labelled GROUP BY cluster_id)
SELECT CAST((SELECT count(*) FROM model) AS INTEGER) AS clusters, CAST(count(*) AS INTEGER) AS non_empty,
       min(n) AS smallest, max(n) AS largest, max(n) / sum(n) AS largest_share, max(n) / min(n) AS size_ratio
FROM sizes"""
