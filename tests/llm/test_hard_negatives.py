"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from centroidal.llm import hard_negatives
from centroidal.llm.hard_negatives import mine_hard_negatives

ROW = "vec_id long, embedding array<float>, label int, score long"


def expected_pairs(rows, anchor_ids, positives=5, negatives=5, percent=80):
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = set()
    for anchor in anchor_ids:
        label, own = kept[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i, other) for i, (other, v) in kept.items() if i != anchor)
        for top, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [(i, -s) for s, i, other in ranked if other != label and percent * -top <= 100 * -s <= 100 * -top]
            found |= {(anchor, positive, rank, i, -top, s) for rank, (i, s) in enumerate(inside[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [1 << 22, 100])
def test_pairs_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", block)
    draw = random.Random(7)
    # Coarse values give many ties; a third of the rows are one vector.
    vectors = [[draw.randrange(-1, 3) / 4 for _ in range(5)] for _ in range(260)] + [[0.5, 0.25, 0.0, 0.5, 0.5]] * 130
    rows = [(i, v[: 3 if i % 50 == 1 else 5], draw.randrange(3)) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, 1) for r in rows], ROW).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_pairs(rows, range(0, 390, 10))


def test_rows_that_cannot_be_scored_take_no_part(spark):
    nan = float("nan")
    good = [(10, [1.0, 0.0], 1), (11, [1.0, 0.5], 1), (12, [0.9, 0.0], 2)]
    odd = [(1, None, 1), (2, [1.0, None], 2), (3, [1.0, nan], 2), (4, [float("inf"), 0.0], 2), (5, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (6, [], 2)]
    df = spark.createDataFrame([(*r, 1) for r in good + odd + good], ROW)
    got = {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 10).collect()}
    assert got == {(10, 11, 1, 12, 65536, 256 * 230)} == expected_pairs(good, [10])
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") == 10).count() == 0
    assert mine_hard_negatives(df.where("vec_id = 10"), F.col("vec_id") == 10).count() == 0


def test_large_components(spark):
    rows = [(0, [3.0e5, 1.0], 0), (1, [3.0e5, 1.00390625], 0), (2, [3.0e5, 0.99609375], 1)]
    df = spark.createDataFrame([(*r, 1) for r in rows], ROW)
    assert {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect()} == expected_pairs(rows, [0])
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(df.withColumn("embedding", F.array(F.lit(1e30).cast("float"))), F.col("vec_id") == 0)
