"""Fitting jobs over the observation table.

Each function takes a Spark session and the folder holding the tables, runs
one job end to end and returns its result as a DataFrame.  Fits read the
valid observations (three finite features; repeated rows count), start from
saved centre sets or from reproducibly drawn rows, and stop on the summed
squared centre shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import md5_rank
from centroidal.operators.assign import assign_clusters
from centroidal.operators.grouped import kmeans_fit_per_group
from centroidal.operators.kmeans import KMeansResult, kmeans_fit, kmeans_sweep
from centroidal.operators.minibatch import minibatch_kmeans
from centroidal.operators.parallel_seeding import kmeans_parallel_seeds
from centroidal.operators.seeding import (
    distinct_seed_rows,
    distinct_seeds_per_group,
    sample_distinct_centers,
    sample_rows,
)
from centroidal.operators.stats import standardize
from centroidal.plans.common import DIM, MAX_ITER, k_list, load_model, load_valid_points
from centroidal.sources.tables import center_sets, collect_models

SWEEP_TOL = 1e-3
FIT_TOL = 1e-3


def fit_saved_set(spark: SparkSession, folder: str, set_id: int = 1, tol: float = FIT_TOL) -> KMeansResult:
    """Fit the valid observations from one saved centre set."""
    return kmeans_fit(load_valid_points(spark, folder), load_model(spark, folder, set_id), tol=tol, max_iter=MAX_ITER)


def fit_all_saved_sets(spark: SparkSession, folder: str, tol: float = FIT_TOL) -> KMeansResult:
    """One model per saved centre set, all fitted in shared passes."""
    models = collect_models(center_sets(spark, folder))
    return kmeans_sweep(
        load_valid_points(spark, folder), models, key_name="set_id", key_type=T.LongType(), tol=tol, max_iter=MAX_ITER
    )


def kmeans_fit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fit from saved set 1 (tol 0.001): ``cluster_id, center, n, iterations, converged``."""
    return fit_saved_set(spark, folder).centers(with_status=True)


def kmeans_fit_last_step_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fit from set 1; count points under the centres before the last update."""
    return fit_saved_set(spark, folder).centers(labels="last_step")


def fit_sse_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster error at the start of every iteration of the set 1 fit."""
    return fit_saved_set(spark, folder).trace().select("iteration", "sse")


def kmeans_sweep_saved_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved set fitted in shared passes: ``set_id, cluster_id, center, n``."""
    return fit_all_saved_sets(spark, folder).centers()


def convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Delta of every iteration of every saved-set fit: ``set_id, iteration, delta``."""
    return fit_all_saved_sets(spark, folder).trace().select("set_id", "iteration", "delta")


def center_report(spark: SparkSession, folder: str) -> DataFrame:
    """Final centres of every saved-set fit, one coordinate per row, ordered."""
    return fit_all_saved_sets(spark, folder).center_values().orderBy("set_id", "cluster_id", "dim")


def kmeans_fit_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Fit set 1 on distinct vectors weighted by their counts; equals the plain fit."""
    weighted = distinct_vectors(load_valid_points(spark, folder))
    return kmeans_fit(
        weighted, load_model(spark, folder, 1), weight_col="weight", tol=FIT_TOL, max_iter=MAX_ITER
    ).centers()


def distinct_vectors(points: DataFrame, features_col: str = "features") -> DataFrame:
    """Distinct vectors with how many rows hold each: ``features, weight``.

    Grouping normalises ``-0.0`` to ``0.0``, so the two count as one vector.
    Partial aggregation collapses duplicates before the shuffle.
    """
    return points.groupBy(features_col).agg(F.count(F.lit(1)).cast("long").alias("weight"))


def distinct_point_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid vectors and their row counts."""
    return distinct_vectors(load_valid_points(spark, folder))


def _first_rows_as_centers(points: DataFrame, k: int, seed) -> list[tuple[float, ...]]:
    return [tuple(float(v) for v in r["_features"]) for r in sample_rows(points, k, seed)]


def kmeans_fit_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """k=10 on features rescaled to zero mean and unit spread (seeded rows, tol 0.001)."""
    scaled = standardize(load_valid_points(spark, folder), DIM, keep=["point_id"])
    init = _first_rows_as_centers(scaled, 10, 42)
    return kmeans_fit(scaled, init, tol=FIT_TOL, max_iter=MAX_ITER).centers()


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Valid observations rescaled per dimension: ``point_id, features``."""
    return standardize(load_valid_points(spark, folder), DIM, keep=["point_id"])


def kmeans_best_of_seeds(spark: SparkSession, folder: str, seeds=range(42, 47), k: int = 10) -> DataFrame:
    """k=10 (tol 0.5) from five seeds in shared passes; keep the lowest SSE."""
    points = load_valid_points(spark, folder)
    models = {s: _first_rows_as_centers(points, k, s) for s in seeds}
    result = kmeans_sweep(points, models, key_name="seed", key_type=T.IntegerType(), tol=0.5, max_iter=MAX_ITER)
    best = min(result.keys(), key=lambda s: (result.run(s).final_sse, s))
    run = result.run(best)
    return result.centers().filter(F.col("seed") == best).withColumn("sse", F.lit(float(run.final_sse))).select(
        "seed", "cluster_id", "center", "n", "sse"
    )


def kmeans_sample_then_refine(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Fit a reproducible ~1% sample first, then all points from its centres."""
    points = load_valid_points(spark, folder)
    sample = points.filter(F.substring(md5_rank(7, F.col("point_id")), 1, 2).isin("00", "01", "02"))
    init = _first_rows_as_centers(sample, k, 42)
    stage1 = kmeans_fit(sample, init, tol=FIT_TOL, max_iter=MAX_ITER)
    return kmeans_fit(points, stage1.cluster_centers(), tol=FIT_TOL, max_iter=MAX_ITER).centers()


def sample_centers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """k=20 starting centres drawn as rows (seed 42): ``cluster_id, point_id, center``."""
    rows = sample_rows(load_valid_points(spark, folder), k, 42)
    return spark.createDataFrame(
        [(i, int(r["point_id"]), [float(v) for v in r["_features"]]) for i, r in enumerate(rows)],
        "cluster_id int, point_id bigint, center array<double>",
    )


def sample_distinct_centers_query(spark: SparkSession, folder: str, max_k: int = 10) -> DataFrame:
    """Up to 10 distinct starting vectors (seed 42): ``seed_no, point_id, center``."""
    return sample_distinct_centers(load_valid_points(spark, folder), max_k, 42, dim=DIM)


# ---------------------------------------------------------------------------
# The sweep over the k list


def sweep_models(points: DataFrame, ks: list[int], seed=42) -> dict[int, list[tuple[float, ...]]]:
    """Starting centres for every k: prefixes of one list of distinct seed vectors."""
    if not ks:
        raise ValueError("the k list is empty")
    seeds = distinct_seed_rows(points, max(ks), seed, dim=DIM)
    if max(ks) > len(seeds):
        raise ValueError(f"k={max(ks)} exceeds the {len(seeds)} distinct valid vectors")
    return {k: [v for _, v in seeds[:k]] for k in ks}


def fit_k_list(spark: SparkSession, folder: str, tol: float = SWEEP_TOL, state_dir: str | None = None) -> KMeansResult:
    """Every k of the k list from distinct-vector seeds, in shared passes."""
    points = load_valid_points(spark, folder)
    models = sweep_models(points, k_list(spark, folder))
    return kmeans_sweep(points, models, key_name="k", key_type=T.IntegerType(), tol=tol, max_iter=MAX_ITER,
                        state_dir=state_dir)


def sweep_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per k: iterations, converged, last delta and SSE under the final centres."""
    return fit_k_list(spark, folder).summary()


def sse_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster SSE of every k of the sweep, under its final centres."""
    return fit_k_list(spark, folder).summary().select("k", "sse")


def kmeans_fit_per_source(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """A k=3 model for every station from its distinct-vector seeds (tol 0.001).

    Stations with fewer than three distinct vectors are skipped; rows without
    a station code take part in no model.
    """
    points = load_valid_points(spark, folder).filter(F.col("source_code").isNotNull())
    seeds = distinct_seeds_per_group(points, "source_code", k, 42, dim=DIM)
    return kmeans_fit_per_group(points, seeds, "source_code", DIM, tol=FIT_TOL, max_iter=MAX_ITER)


# ---------------------------------------------------------------------------
# Seeding and point summaries in plain SQL (DuckDB dialect, 1-based lists),
# used to check the DataFrame plans above on small tables.

_VALID_POINTS_SQL = """
WITH valid AS (
    SELECT * FROM points
    WHERE len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])
)"""

SAMPLED_ROWS_SQL = _VALID_POINTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || point_id), point_id) - 1 AS INTEGER) AS cluster_id,
       point_id, features AS center
FROM valid ORDER BY md5('42:' || point_id), point_id LIMIT 20"""

DISTINCT_SEEDS_SQL = _VALID_POINTS_SQL + """,
best AS (
    SELECT features, min((md5('42:' || point_id), point_id)) AS k FROM valid GROUP BY features
)
SELECT CAST(row_number() OVER (ORDER BY k) - 1 AS INTEGER) AS seed_no, k[2] AS point_id, features AS center
FROM best ORDER BY k LIMIT 10"""

DISTINCT_WEIGHTS_SQL = _VALID_POINTS_SQL + """
SELECT features, count(*) AS weight FROM valid GROUP BY features"""

STANDARDIZED_SQL = _VALID_POINTS_SQL + """,
stats AS (
    SELECT avg(features[1]) AS m1, avg(features[2]) AS m2, avg(features[3]) AS m3,
           stddev_pop(features[1]) AS s1, stddev_pop(features[2]) AS s2, stddev_pop(features[3]) AS s3
    FROM valid
)
SELECT point_id,
       [CASE WHEN s1 = 0 THEN 0.0 ELSE (features[1] - m1) / s1 END,
        CASE WHEN s2 = 0 THEN 0.0 ELSE (features[2] - m2) / s2 END,
        CASE WHEN s3 = 0 THEN 0.0 ELSE (features[3] - m3) / s3 END] AS features
FROM valid, stats"""


# ---------------------------------------------------------------------------
# Choosing k, approximate fits and spread-out seeding


def choose_k_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Per k of the sweep: SSE, distance below the chord, and the chosen elbow.

    Both axes are scaled to [0, 1]; the chord joins the first and the last k.
    The elbow is the k whose point lies farthest below the chord (ties to
    the smaller k).  The sweep does the distributed work; the choice runs
    over one row per k.
    """
    rows = sorted((r["k"], r["sse"]) for r in fit_k_list(spark, folder).summary().collect())
    ks = [k for k, _ in rows]
    sses = [s for _, s in rows]
    k0, k1 = ks[0], ks[-1]
    lo, hi = min(sses), max(sses)

    def scaled(k, s):
        x = 0.0 if k1 == k0 else (k - k0) / (k1 - k0)
        y = 0.0 if hi == lo else (s - lo) / (hi - lo)
        return x, y

    (x0, y0), (x1, y1) = scaled(k0, sses[0]), scaled(k1, sses[-1])
    gaps = []
    for k, s in rows:
        x, y = scaled(k, s)
        chord = y0 + (y1 - y0) * (x - x0) / (x1 - x0) if x1 != x0 else y0
        gaps.append(chord - y)
    best = max(range(len(ks)), key=lambda i: (gaps[i], -ks[i]))
    return spark.createDataFrame(
        [(k, s, g, i == best) for i, (k, s, g) in enumerate(zip(ks, sses, gaps, strict=True))],
        "k int, sse double, below_chord double, chosen boolean",
    )


def minibatch_kmeans_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """k=10 from seeded rows, moved by 5% random batches; sizes from one full pass."""
    points = load_valid_points(spark, folder)
    centers, _ = minibatch_kmeans(points, _first_rows_as_centers(points, k, 42))
    counts = {
        r["cluster_id"]: r["n"]
        for r in assign_clusters(points, centers).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return spark.createDataFrame(
        [(j, [float(v) for v in c], int(counts.get(j, 0))) for j, c in enumerate(centers)],
        "cluster_id int, center array<double>, n bigint",
    )


def kmeans_parallel_seeding(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """k=10 starting centres by k-means||: ``cluster_id, center, weight``."""
    seeds = kmeans_parallel_seeds(load_valid_points(spark, folder), k)
    return spark.createDataFrame(
        [(j, list(c), w) for j, (c, w) in enumerate(seeds)], "cluster_id int, center array<double>, weight bigint"
    )


def lloyd_sql(start_sql: str, tol: float, max_iter: int = 300) -> str:
    """A recursive-CTE statement of Lloyd's k-means for DuckDB.

    ``start_sql`` yields ``model, cluster_id, center`` (starting centres of
    every model).  The statement defines ``valid`` (the valid observations),
    ``fit`` (one row per model, iteration and cluster: ``center`` after the
    iteration, ``prev`` before it, the iteration's ``delta`` and the ``sse``
    at its start) and ``final`` (the last row of every model and cluster).
    Queries append their own ``SELECT``.
    """
    dist = (
        "((v.features[1] - c.{col}[1]) * (v.features[1] - c.{col}[1])"
        " + (v.features[2] - c.{col}[2]) * (v.features[2] - c.{col}[2]))"
        " + (v.features[3] - c.{col}[3]) * (v.features[3] - c.{col}[3])"
    )
    return f"""
WITH RECURSIVE valid AS (
    SELECT row_number() OVER () AS rid, features FROM points
    WHERE len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])
),
start AS ({start_sql}),
fit(model, iteration, cluster_id, center, prev, delta, sse) AS (
    SELECT model, -1, cluster_id, center, center, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM start
    UNION ALL
    SELECT * FROM (
        WITH cur AS (
            SELECT * FROM fit WHERE (delta IS NULL OR delta > {tol!r}) AND iteration + 1 < {max_iter}
        ),
        dist AS (
            SELECT c.model, v.rid, v.features, c.cluster_id, {dist.format(col="center")} AS d
            FROM valid v JOIN cur c ON true
        ),
        lab AS (
            SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY model, rid ORDER BY d, cluster_id) AS pos FROM dist
            ) WHERE pos = 1
        ),
        agg AS (
            SELECT model, cluster_id, count(*) AS n, sum(features[1]) AS s1, sum(features[2]) AS s2,
                   sum(features[3]) AS s3
            FROM lab GROUP BY model, cluster_id
        ),
        err AS (SELECT model, sum(d) AS sse FROM lab GROUP BY model),
        moved AS (
            SELECT c.model, c.iteration + 1 AS iteration, c.cluster_id,
                   CASE WHEN a.n > 0 THEN [a.s1 / a.n, a.s2 / a.n, a.s3 / a.n] ELSE c.center END AS center,
                   c.center AS prev
            FROM cur c LEFT JOIN agg a ON a.model = c.model AND a.cluster_id = c.cluster_id
        )
        SELECT m.model, m.iteration, m.cluster_id, m.center, m.prev,
               sum(((m.center[1] - m.prev[1]) * (m.center[1] - m.prev[1])
                    + (m.center[2] - m.prev[2]) * (m.center[2] - m.prev[2]))
                    + (m.center[3] - m.prev[3]) * (m.center[3] - m.prev[3])) OVER (PARTITION BY m.model) AS delta,
               e.sse
        FROM moved m JOIN err e ON e.model = m.model
    )
),
final AS (
    SELECT f.* FROM fit f
    JOIN (SELECT model, max(iteration) AS last FROM fit GROUP BY model) l
      ON l.model = f.model AND l.last = f.iteration
),
final_dist AS (
    SELECT c.model, v.rid, c.cluster_id, {dist.format(col="center")} AS d,
           {dist.format(col="prev")} AS d_prev
    FROM valid v JOIN final c ON true
),
final_counts AS (
    SELECT model, cluster_id, count(*) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY model, rid ORDER BY d, cluster_id) AS pos FROM final_dist
    ) WHERE pos = 1 GROUP BY model, cluster_id
),
last_step_counts AS (
    SELECT model, cluster_id, count(*) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY model, rid ORDER BY d_prev, cluster_id) AS pos FROM final_dist
    ) WHERE pos = 1 GROUP BY model, cluster_id
)"""


_SAVED_SET_START = "SELECT DISTINCT set_id AS model, cluster_id, center FROM center_sets"

KMEANS_FIT_SQL = lloyd_sql(_SAVED_SET_START + " WHERE set_id = 1", FIT_TOL) + """
SELECT CAST(f.cluster_id AS INTEGER) AS cluster_id, f.center, coalesce(c.n, 0) AS n,
       CAST(f.iteration + 1 AS INTEGER) AS iterations, f.delta <= 0.001 AS converged
FROM final f LEFT JOIN final_counts c USING (model, cluster_id)"""

LAST_STEP_LABELS_SQL = lloyd_sql(_SAVED_SET_START + " WHERE set_id = 1", FIT_TOL) + """
SELECT CAST(f.cluster_id AS INTEGER) AS cluster_id, f.center, coalesce(c.n, 0) AS n
FROM final f LEFT JOIN last_step_counts c USING (model, cluster_id)"""

FIT_SSE_TRACE_SQL = lloyd_sql(_SAVED_SET_START + " WHERE set_id = 1", FIT_TOL) + """
SELECT DISTINCT CAST(iteration AS INTEGER) AS iteration, sse FROM fit WHERE iteration >= 0"""

SAVED_SETS_SWEEP_SQL = lloyd_sql(_SAVED_SET_START, FIT_TOL) + """
SELECT model AS set_id, CAST(f.cluster_id AS INTEGER) AS cluster_id, f.center, coalesce(c.n, 0) AS n
FROM final f LEFT JOIN final_counts c USING (model, cluster_id)"""

CONVERGENCE_TRACE_SQL = lloyd_sql(_SAVED_SET_START, FIT_TOL) + """
SELECT DISTINCT model AS set_id, CAST(iteration AS INTEGER) AS iteration, delta FROM fit WHERE iteration >= 0"""

CENTER_REPORT_SQL = lloyd_sql(_SAVED_SET_START, FIT_TOL) + """
SELECT model AS set_id, CAST(cluster_id AS INTEGER) AS cluster_id, CAST(d.dim AS INTEGER) AS dim,
       center[d.dim + 1] AS value
FROM final, (SELECT unnest([0, 1, 2]) AS dim) d"""


def fit_drift_by_month(spark: SparkSession, folder: str, set_id: int = 2) -> DataFrame:
    """Saved set 2 refitted on each UTC month of observations, with how far each centre moved.

    ``moved`` is the distance from the saved centre, ``moved_since_last``
    that from the month before (null in the first).
    """
    saved = load_model(spark, folder, set_id)
    day = F.date_from_unix_date(F.floor(F.unix_micros("observed_at") / F.lit(86_400_000_000)).cast("int"))
    points = load_valid_points(spark, folder).select(F.trunc(day, "month").alias("month"), "features")
    start = F.array(*[F.array(*map(F.lit, c)) for c in saved])
    seeds = points.select("month").distinct().select("month", F.posexplode(start).alias("cluster_id", "center"))
    fitted = kmeans_fit_per_group(points, seeds, "month", DIM, tol=SWEEP_TOL, max_iter=MAX_ITER)

    def distance(a: Column, b: Column) -> Column:
        squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))

    before = F.lag("center").over(Window.partitionBy("cluster_id").orderBy("month"))
    moved = distance(F.col("center"), F.get(start, F.col("cluster_id")))
    return fitted.select("month", "cluster_id", "center", "n", moved.alias("moved"), distance(F.col("center"), before).alias("moved_since_last"))
