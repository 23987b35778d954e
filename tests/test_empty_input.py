"""Test that every query handles empty tables without failing or returning spurious rows."""

import pytest

from skyledger.queries import all_queries

QUERIES = all_queries()

# Queries that return a fixed number of rows regardless of input.
FIXED_ROW_COUNTS = {
    "full_refresh": 6,
    "export_serving": 11,
    "layer_quality_log": 52,
    "expectation_report": 6,
    "headline_kpis": 1,
    "kpi_plausibility_check": 4,
}


@pytest.fixture(scope="module")
def results(spark, empty_dir, in_background):
    return in_background(lambda name: QUERIES[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
