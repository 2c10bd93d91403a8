"""Models judged from summaries alone, which are kept current with new points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators import summaries as summ
from centroidal.plans.monthly_summaries import MODEL_ERROR_SQL, model_error_from_summaries_job, read_summaries, update_summaries
from tests.helpers import sql_rows


def close(got, expected, within):
    assert {k: n for k, (n, _) in got.items()} == {k: n for k, (n, _) in expected.items()}
    assert all(got[k][1] == pytest.approx(sse, rel=within) for k, (_, sse) in expected.items())


def test_errors_are_near_the_exact_ones(spark, sf001):
    expected = {(r[0], r[1]): r[2:] for r in sql_rows(sf001, MODEL_ERROR_SQL)[1]}
    got = {(r.month, r.set_id): (r.n, r.sse) for r in model_error_from_summaries_job(spark, sf001).collect()}
    close(got, expected, 1e-3)


@pytest.mark.parametrize("gathered", [100_000, 300])
def test_portions_and_rounds(spark, tmp_path, monkeypatch, gathered):
    monkeypatch.setattr(summ, "GATHERED", gathered)
    monkeypatch.setattr(summ, "PARTS_AT_ONCE", 3)
    draw = np.random.default_rng(6)
    x = np.vstack([draw.normal(size=(9000, 3)) + draw.integers(0, 4, (9000, 1)) * 20, [[0, 0, 2.5e6]]])
    rows = [(i % 3, v) for i, v in enumerate(x.tolist())]
    df = spark.createDataFrame(rows, "month int, features array<double>")
    df = df.withColumn("observed_at", F.make_timestamp(F.lit(2026), F.col("month") + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    path = str(tmp_path / "summaries")
    for portion in range(3):  # portion 0 holds little of the last month
        chosen = F.when(F.col("month") == 2, F.when(F.abs(F.hash("features")) % 50 == 0, 0).otherwise(2)).otherwise(F.abs(F.hash("features")) % 3)
        update_summaries(df.where(chosen == portion).repartition(10), path)
    kept = read_summaries(spark, path)
    assert max(r["count"] for r in kept.groupBy("month").count().collect()) <= 2000
    models = {1: [[0.0] * 3, [20.0] * 3, [50.0] * 3], 2: [[10.0] * 3, [1.0, 2.0, 1e6]]}
    got = {(r.month.month - 1, r.set_id): (r.n, r.sse) for r in summ.summarised_error(kept, "month", models).collect()}
    expected = {}
    for month in range(3):
        own = np.array([v for m, v in rows if m == month])
        for key, centers in models.items():
            expected[month, key] = (len(own), np.square(own[:, None] - np.array(centers)).sum(axis=2).min(axis=1).sum())
    close(got, expected, 0.01)


def test_condensing_keeps_totals():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(500, 2)).round(1)
    n, center, scatter = summ.condense(np.ones(500, np.int64), x, np.zeros_like(x), 40)
    assert len(n) == 40 and n.sum() == 500
    assert np.allclose(n @ center, x.sum(axis=0))
    assert np.allclose(scatter.sum(axis=0) + n @ np.square(center), np.square(x).sum(axis=0))
    same = summ.condense(np.ones(5, np.int64), np.ones((5, 2)), np.zeros((5, 2)), 3)
    assert (same[0].tolist(), same[1].tolist()) == ([5], [[1.0, 1.0]])
