"""Test that every job succeeds on empty tables and that only jobs with fixed-shape output return rows."""

import pytest

from statlens.cli import discover_jobs
from tests.support import started_ahead

EXPECTED_ROW_COUNTS = {
    "approx_kendall_continuous": 2,
    "association_2x2": 1,
    "chart_data_report": 15,
    "correlation_matrix": 162,
    "customer_chart_figures": 10,
    "flight_delay_summary": 1,
    "frequency_table": 7,
    "income_spend_kendall": 1,
    "kendall_test": 3,
    "pair_matrix": 1,
    "pooled_percentiles": 2,
    "profile_all_columns": 11,
    "spearman_test": 4,
    "table_bundle_roundtrip": 32,
    "target_correlations": 6,
    "variable_views_report": 14,
}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    with started_ahead(
        request, lambda name: discover_jobs()[name](spark, empty_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", discover_jobs())
def test_job_on_empty_tables(results, name):
    assert len(results[name].result()) == EXPECTED_ROW_COUNTS.get(name, 0)
