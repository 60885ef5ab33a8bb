"""Test that every job handles empty input tables."""

import pytest

from macropanel.jobs import discover_jobs
from macropanel.plans.refresh import SOURCE_JOBS
from tests.support.builders import write_inputs
from tests.support.compare import assert_same_rows

EXPECTED_SUMMARIES = {
    "approx_series_counts": [(None, 0, 0, 0, 0)],
    "refresh_all_sources": [(job, 0) for job in SOURCE_JOBS],
}


@pytest.mark.parametrize("job", discover_jobs().values())
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert_same_rows(
        job(spark, write_inputs(tmp_path)), EXPECTED_SUMMARIES.get(job.__name__, [])
    )
