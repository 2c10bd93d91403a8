"""Each report equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from centroidal.plans import landing, model_reports
from tests.helpers import assert_same_rows, sql_rows

CASES = [
    (model_reports.assign_clusters_query, model_reports.NEAREST_CENTRE_SQL),
    (model_reports.center_distances_query, model_reports.CENTRE_DISTANCES_SQL),
    (model_reports.cluster_stats, model_reports.CLUSTER_SUMS_SQL),
    (model_reports.update_centers_query, model_reports.ONE_LLOYD_STEP_SQL),
    (model_reports.center_shift, model_reports.CENTRE_SHIFT_SQL),
    (model_reports.second_nearest_margin, model_reports.SECOND_NEAREST_SQL),
    (model_reports.center_nearest_match, model_reports.CENTRE_MATCH_SQL),
    (model_reports.cluster_profile, model_reports.CLUSTER_PROFILE_SQL),
    (model_reports.cluster_outliers, model_reports.CLUSTER_OUTLIERS_SQL),
    (model_reports.cluster_representatives, model_reports.CLUSTER_REPRESENTATIVES_SQL),
    (model_reports.cluster_source_mix, model_reports.SOURCE_MIX_SQL),
    (model_reports.cluster_daily_counts, model_reports.DAILY_COUNTS_SQL),
    (model_reports.assignment_changes, model_reports.ASSIGNMENT_CHANGES_SQL),
    (model_reports.cluster_size_balance, model_reports.CLUSTER_SIZE_BALANCE_SQL),
    (landing.filter_numeric, landing.KEPT_LINES_SQL),
    (landing.clean_records, landing.CLEAN_RECORDS_SQL),
    (landing.project_fields, landing.PROJECTED_FIELDS_SQL),
    (landing.landing_file_profile, landing.LANDING_FILE_PROFILE_SQL),
    (landing.feature_profile, landing.FEATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    cols, expected = sql_rows(sf001, sql)
    assert_same_rows(query(spark, sf001), cols, expected)


def test_dropped_lines_match_sql(spark, sf001):
    from centroidal.plans import jobs

    cols, expected = sql_rows(sf001, landing.DROPPED_LINES_SQL)
    assert_same_rows(jobs.quarantine_raw_lines(spark, sf001), cols, expected)
