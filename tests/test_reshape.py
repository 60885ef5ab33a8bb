"""Tests for pivoting and unpivoting."""

import math

import pytest

from macropanel.operators.reshape import align_series, panel_cells, pivot_mean, unpivot
from macropanel.plans.cubes.slices import wide_slice_to_long
from macropanel.plans.indicators.panels import indicator_wide_panel
from macropanel.storage.store import Store
from tests.support.compare import assert_same_rows, collect_rows

CELLS_SCHEMA = "key string, label string, value double"


def test_pivot_averages_duplicates_and_drops_incomplete_rows(frame):
    rows = [("k", "b", 1.0), ("k", "b", 3.0), ("k", "b", math.nan), ("k", "a", 5.0)]
    rows += [(None, "lost", 1.0), ("no label", None, 1.0), ("no value", "empty", None)]
    panel = pivot_mean(frame(CELLS_SCHEMA, rows), ["key"], "label")
    assert panel.columns == ["key", "a", "b"]
    assert collect_rows(panel) == [("k", 5.0, 2.0)]


def test_align_keeps_keys_without_values(frame):
    aligned = align_series(
        frame(CELLS_SCHEMA, [("k", "a", None)]), ["key"], "label", {"a": "a", "b": "b"}
    )
    assert collect_rows(aligned) == [("k", None, None)]


@pytest.mark.parametrize("more_labels", [0, 150])
def test_arbitrary_labels_round_trip_through_stored_panel(
    spark, frame, tmp_path, more_labels
):
    labels = [
        "Gold",
        "gold",
        "gold_",
        "KEY",
        "key",
        "",
        "a.b",
        "`",
        "it's \\",
        "value",
        "_slot",
    ]
    labels += [f"item {n}" for n in range(more_labels)]
    cells = [(str(n % 3), label, float(n)) for n, label in enumerate(labels)]
    wide = pivot_mean(frame(CELLS_SCHEMA, cells), ["key"], "label")
    panel = Store(spark, tmp_path).publish("panel", wide)
    assert_same_rows(panel_cells(panel, ["key"], "label"), cells)


def test_pivot_raises_on_too_many_labels_instead_of_truncating(frame, configure):
    configure("spark.sql.pivotMaxValues", 2)
    with pytest.raises(ValueError, match="pivotMaxValues"):
        pivot_mean(
            frame(CELLS_SCHEMA, [("k", label, 1.0) for label in "abc"]),
            ["key"],
            "label",
        )


def test_cells_are_published_even_if_their_panel_is_too_wide(
    spark, frame, configure, tmp_path
):
    configure("spark.sql.pivotMaxValues", 2)
    store = Store(spark, tmp_path)
    cells = [("k", label, 1.0) for label in "abc"]
    with pytest.raises(ValueError, match="pivotMaxValues"):
        store.publish_panel("panel", frame(CELLS_SCHEMA, cells), ["key"], "label")
    assert_same_rows(store.table("panel_cells").read(), cells)


@pytest.mark.parametrize("subjects", [["A", "a"], ["A", "A"], ["PERIOD"]])
def test_wide_panel_raises_on_column_name_collision(spark, awkward_dir, subjects):
    with pytest.raises(ValueError, match="collides"):
        indicator_wide_panel(spark, awkward_dir, subjects)


def test_unpivot_accepts_mixed_types_and_keeps_nulls(frame):
    wide = frame("key string, a double, b string", [("k", 1.5, None)]).toDF(
        "key", "2020.0", "b"
    )
    cells = unpivot(wide, ["key"], "label", "string")
    assert collect_rows(cells) == [("k", "2020.0", "1.5"), ("k", "b", None)]


def test_wide_cube_extract_is_unpivoted_and_averaged(frame):
    rows = [("2020-01", 50.0, None), ("2020-01", 52.0, math.nan)]
    wide = frame("period string, KOR;KN.I1 double, JPN;KN.I1 double", rows)
    cells = wide_slice_to_long(wide, ["country", "subject"])
    assert collect_rows(cells) == [("2020-01", "KOR", "KN.I1", 51.0)]
