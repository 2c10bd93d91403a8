"""More plans checked against their plain-SQL statements in DuckDB."""

from __future__ import annotations

import pytest

from centroidal.plans import common, fitting, jobs, landing, quality
from tests.helpers import assert_same_rows, sql_rows

CASES = [
    (fitting.sample_centers, fitting.SAMPLED_ROWS_SQL),
    (fitting.sample_distinct_centers_query, fitting.DISTINCT_SEEDS_SQL),
    (fitting.distinct_point_weights, fitting.DISTINCT_WEIGHTS_SQL),
    (fitting.standardize_features, fitting.STANDARDIZED_SQL),
    (common.read_k_values, common.K_VALUES_SQL),
    (jobs.validate_points_job, jobs.INVALID_POINTS_SQL),
    (jobs.clean_records_job, landing.CLEANED_TEXT_SQL),
    (jobs.write_clean, landing.CLEANED_TEXT_SQL),
    (landing.read_lines, landing.LANDING_LINES_SQL),
    (quality.simplified_silhouette, quality.SIMPLIFIED_SILHOUETTE_SQL),
    (quality.calinski_harabasz_index, quality.CALINSKI_HARABASZ_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    cols, expected = sql_rows(sf001, sql)
    assert_same_rows(query(spark, sf001), cols, expected, rel=1e-7)
