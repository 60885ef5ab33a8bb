"""A panel that exceeds the pivot column limit raises, but its cells table is still published."""

import pytest

from macropanel.operators.reshape import TooManyLabels
from macropanel.plans.series.observations import series_panel
from macropanel.storage.store import Store
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("job", [series_panel])
def test_panel_over_pivot_limit_raises_but_publishes_cells(
    spark, awkward_dir, tmp_path, configure, job
):
    expected_df = job(spark, awkward_dir)
    configure("spark.sql.pivotMaxValues", 0)
    with pytest.raises(TooManyLabels):
        job(spark, awkward_dir, str(tmp_path))
    cells_df = Store(spark, tmp_path).table(f"{job.__name__}_cells").read()
    assert_same_rows(cells_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("job", [series_panel])
def test_panel_within_pivot_limit_publishes_cells(spark, awkward_dir, tmp_path, job):
    result_df = job(spark, awkward_dir, str(tmp_path))
    cells_df = Store(spark, tmp_path).table(f"{job.__name__}_cells").read()
    assert_same_rows(cells_df.select(result_df.columns), result_df)
