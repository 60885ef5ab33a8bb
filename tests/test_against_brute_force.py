"""Check the CSV, XLSX and HTML jobs against brute-force reference implementations."""

import pytest

from macropanel.jobs import discover_jobs
from tests.support import brute_force
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if hasattr(brute_force, name)]
)
def test_job_matches_brute_force(spark, input_dir, name):
    expected = list(getattr(brute_force, name)(input_dir))
    assert expected
    assert_same_rows(discover_jobs()[name](spark, input_dir), expected)
