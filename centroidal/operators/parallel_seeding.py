"""k-means|| seeding (Bahmani et al., 2012): spread-out starting centres in a few passes.

1. Start from one row (the best by ``md5('<seed>:<id>')``) and compute the
   cost ``psi``: the summed squared distance of every point to its nearest
   candidate.
2. For a few rounds, keep every point independently with probability
   ``min(1, l * d(x)^2 / psi)`` (``l = oversample * k``), decided by a
   reproducible hash draw, add the kept points to the candidates and
   recompute the cost.  Each round is one pass; about ``l`` points join.
3. Weight every candidate by the points nearest to it (one pass) and
   reduce the weighted candidates to ``k`` centres with a weighted Lloyd
   fit over them, started from ``k`` that are heavy and far apart.

Only candidates (about ``rounds * l + 1`` vectors) reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.kmeans import kmeans_fit
from centroidal.operators.lloyd import DISTANCES_AT_ONCE, Vector, squared_distances
from centroidal.operators.seeding import sample_rows
from centroidal.session import persist


def _nearest(points: DataFrame, candidates: Sequence[Vector], id_col: str, features_col: str) -> DataFrame:
    """``id_col, features_col, _cand, _d2``: every row with its nearest candidate, of which there may be thousands."""
    centers, kind = np.array(candidates, float), dict(points.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, DISTANCES_AT_ONCE // len(centers))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                x = part.column(1).flatten().to_numpy().reshape(-1, centers.shape[1])
                away = squared_distances(x, centers)
                label = away.argmin(axis=1)
                columns = [*part.columns, pa.array(label, pa.int32()), pa.array(away[np.arange(len(x)), label])]
                yield pa.RecordBatch.from_arrays(columns, [id_col, features_col, "_cand", "_d2"])

    schema = f"{id_col} {kind}, {features_col} array<double>, _cand int, _d2 double"
    return points.select(id_col, features_col).mapInArrow(run, schema)


def _spread_out(candidates: np.ndarray, weights: np.ndarray, k: int) -> list[Vector]:
    """The heaviest candidate, then again and again the one whose weight lies farthest from those chosen."""
    chosen = [int(weights.argmax())]
    away = np.full(len(candidates), np.inf)
    while len(chosen) < k:
        away = np.minimum(away, squared_distances(candidates, candidates[chosen[-1:]])[:, 0])
        chosen.append(int((weights * away).argmax()))
    return [tuple(candidates[i].tolist()) for i in chosen]


def kmeans_parallel_seeds(
    points: DataFrame,
    k: int,
    *,
    id_col: str = "point_id",
    features_col: str = "features",
    rounds: int = 5,
    oversample: float = 2.0,
    seed: int = 42,
) -> list[tuple[tuple[float, ...], int]]:
    """``k`` starting centres with the weight of the candidates they absorbed.

    Raises when the points hold too few distinct vectors for ``k`` centres.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = persist(points.select(id_col, features_col))
    try:
        return _seeds(points, k, id_col, features_col, rounds, oversample, seed)
    finally:
        points.unpersist()


def _seeds(
    points: DataFrame, k: int, id_col: str, features_col: str, rounds: int, oversample: float, seed: int
) -> list[tuple[tuple[float, ...], int]]:
    first = sample_rows(points, 1, seed, id_col, features_col)[0]
    candidates = [tuple(float(v) for v in first["_features"])]
    ell = oversample * k
    for r in range(rounds):
        labelled = _nearest(points, candidates, id_col, features_col)
        psi = labelled.agg(F.sum("_d2")).first()[0] or 0.0
        if psi == 0:
            break
        draw = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:round{r}:"), F.col(id_col).cast("string"))), 1, 8), 16, 10)
        uniform = draw.cast("double") / F.lit(float(2**32))
        chosen = labelled.filter(uniform < F.lit(ell) * F.col("_d2") / F.lit(psi)).select(features_col)
        candidates += [tuple(float(v) for v in row[features_col]) for row in chosen.collect()]
    candidates = list(dict.fromkeys(candidates))
    spark = points.sparkSession
    weights = {
        r["_cand"]: r["n"]
        for r in _nearest(points, candidates, id_col, features_col)
        .groupBy("_cand")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    weighted = spark.createDataFrame(
        [(list(c), int(weights.get(i, 0))) for i, c in enumerate(candidates) if weights.get(i, 0) > 0],
        "features array<double>, weight long",
    )
    if len(weights) < k:
        raise ValueError(f"k={k} exceeds the {len(weights)} distinct vectors drawn")
    init = _spread_out(np.array([candidates[i] for i in sorted(weights)]), np.array([weights[i] for i in sorted(weights)]), k)
    fit = kmeans_fit(weighted, init, weight_col="weight", tol=1e-6)
    run = fit.run()
    return [(tuple(c), int(n)) for c, n in zip(run.centers, run.final_counts, strict=True)]
