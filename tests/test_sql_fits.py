"""Fits equal Lloyd's algorithm stated as a recursive SQL query in DuckDB."""

from __future__ import annotations

import pytest

from centroidal.plans import fitting
from tests.helpers import assert_same_rows, sql_rows

CASES = [
    (fitting.kmeans_fit_query, fitting.KMEANS_FIT_SQL),
    (fitting.kmeans_fit_last_step_labels, fitting.LAST_STEP_LABELS_SQL),
    (fitting.fit_sse_trace, fitting.FIT_SSE_TRACE_SQL),
    (fitting.convergence_trace, fitting.CONVERGENCE_TRACE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_fit_matches_recursive_sql(spark, sf001, query, sql):
    cols, expected = sql_rows(sf001, sql)
    assert_same_rows(query(spark, sf001), cols, expected, rel=1e-7)
