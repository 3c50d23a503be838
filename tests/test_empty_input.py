"""Test that every registered query handles empty input tables."""

import pytest

from clickreel.plans.registry import all_queries

FIXED_ROW_COUNTS = {
    "baseline_rating_rmse": 3,
    "evaluate_rating_model": 1,
    "film_ratings_batch": 9,
    "tune_rating_model": 6,
}


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.query(name, "empty"))
        for name in all_queries()
    ],
)
def test_query_runs_on_empty_tables(run, name):
    assert run.table.num_rows == FIXED_ROW_COUNTS.get(name, 0)
