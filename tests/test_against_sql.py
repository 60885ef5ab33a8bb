"""Check each job against its reference SQL query, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from macropanel.jobs import Job, discover_jobs
from tests.support.compare import assert_same_rows, run_sql


def get_reference_sql(job: Job) -> str | None:
    """Return the constant named after the job from its sibling ``sql`` module, if any."""
    module = f"{job.__module__.rpartition('.')[0]}.sql"
    return find_spec(module) and getattr(
        import_module(module), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "input_dir", ["sample_dir", "odd_dir", "awkward_dir"], indirect=True
)
@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, input_dir, job):
    actual = job(spark, input_dir).toArrow()
    expected = run_sql(get_reference_sql(job), input_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)
