"""Tests that jobs return empty or all-zero results, rather than failing, on an empty loan book."""

import pytest

from duecast.catalog import JOBS
from duecast.operators.features import (
    NUMERIC_FEATURES,
    SCORING_COLUMNS,
    TRAINING_COLUMNS,
)
from tests.books import write_book
from tests.support import submit_selected_jobs

# Jobs that return a fixed number of rows, even when the input is empty.
FIXED_ROW_COUNTS = {
    "feature_drift": len(NUMERIC_FEATURES),
    "feature_table_profile": len(TRAINING_COLUMNS) + len(SCORING_COLUMNS),
    "input_table_profile": 40,
    "input_validation": 10,
    "label_window_totals": 16,
    "model_bundle_publish": 1,
    "model_input_columns": len(NUMERIC_FEATURES),
    "monthly_run": 6,
    "population_funnel": 21,
}


@pytest.fixture(scope="module")
def empty_results(request, tmp_path_factory):
    yield from submit_selected_jobs(
        request, write_book(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name != "load_snapshot_export"]
)
def test_job_handles_empty_input(job, empty_results):
    assert empty_results[job].result().num_rows == FIXED_ROW_COUNTS.get(job, 0)
