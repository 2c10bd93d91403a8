"""Stability and gap statistic against plain NumPy and hashlib."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import pytest

from centroidal.operators.agreement import adjusted_rand_index
from tests import numpy_lloyd
from tests.helpers import sql_rows

VALID_SQL = """
SELECT point_id, features FROM points
WHERE len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])"""


def md5(text) -> str:
    return hashlib.md5(str(text).encode()).hexdigest()


def fits(ids, x, ks):
    """A fit for every k from the distinct vectors of the lowest ranks."""
    seeds = []
    for i in sorted(range(len(ids)), key=lambda i: md5(f"42:{ids[i]}")):
        if len(seeds) < max(ks) and x[i].tolist() not in seeds:
            seeds.append(x[i].tolist())
    return {k: numpy_lloyd.fit(x, seeds[:k]) for k in ks}


def expected_agreement(a, b) -> float:
    def pairs(labels):
        return sum(n * (n - 1) / 2 for n in Counter(labels).values())

    a, b = a.tolist(), b.tolist()
    both, first, second, whole = pairs(zip(a, b, strict=True)), pairs(a), pairs(b), len(a) * (len(a) - 1) / 2
    if len(set(a)) == len(set(b)) == 1:
        return 1.0
    return (both - first * second / whole) / ((first + second) / 2 - first * second / whole)


@pytest.fixture(scope="module")
def observations(sf0001):
    rows = sql_rows(sf0001, VALID_SQL)[1]
    ks = [k for (k,) in sql_rows(sf0001, "SELECT DISTINCT CAST(trim(value) AS INT) FROM k_lines WHERE trim(value) <> ''")[1]]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows]), sorted(ks)


def test_agreement_of_labellings():
    assert adjusted_rand_index(np.array([[0, 5], [7, 0]])) == 1.0  # the same groups under other numbers
    assert adjusted_rand_index(np.array([[9, 0], [0, 0]])) == 1.0  # one cluster each
    assert adjusted_rand_index(np.array([[4, 5]])) == 0.0
    assert adjusted_rand_index(np.array([[1, 1], [1, 1]])) == pytest.approx(-0.5)
