"""Least-squares regression with unit and time fixed effects on unbalanced panels.

The number of units is unbounded, but the number of time periods is limited. Demeaning within each
unit removes its effect and leaves normal equations for the time effects only. These are summed
across tasks and solved directly, so the number of passes does not depend on panel connectivity.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.arrays import densify, get_shuffle_partitions, to_list_array
from macropanel.operators.lookups import lookup
from macropanel.storage.scratch import stage_to_parquet

# (group, sorted times, augmented matrix). Each matrix row is the equation for one time: the
# time-effect coefficients, followed by the sums of demeaned x and y.
GroupEquations = tuple[str, np.ndarray, np.ndarray]

# Maximum number of tasks that one group's units are spread across.
_NUM_SHARDS = 256


def fit_two_way_fixed_effects(
    observations_df: DataFrame, min_variation: float = 1e-6
) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``(group, observations, units, slope, std_error)``.

    ``observations_df`` has one row per string ``group``, ``unit`` and integer ``time``, with finite
    values. Standard errors are clustered by unit, with no small-sample correction. Slope and error
    are null if the sum of squares of ``x`` after removing the effects is below ``min_variation``.
    """
    panel_df = stage_to_parquet(
        observations_df.select("group", "unit", F.col("time").cast("int"), "x", "y")
    )
    x = F.col("x") - F.col("x_effect")
    y = F.col("y") - F.col("y_effect")
    unit_stats_df = stage_to_parquet(
        lookup(
            panel_df,
            stage_to_parquet(_estimate_time_effects(panel_df)),
            ["group", "time"],
            "inner",
        )
        .groupBy("group", "unit")
        .agg(
            F.count("*").alias("n"),
            F.regr_sxx(y, x).alias("xx"),
            F.regr_sxy(y, x).alias("xy"),
        )
    )
    variation = F.when(F.sum("xx") >= min_variation, F.sum("xx"))
    slopes_df = unit_stats_df.groupBy("group").agg(
        (F.sum("xy") / variation).alias("slope")
    )
    score = F.col("xy") - F.col("slope") * F.col("xx")
    return (
        lookup(unit_stats_df, slopes_df, ["group"], "inner")
        .groupBy("group")
        .agg(
            F.sum("n").alias("observations"),
            F.count("*").alias("units"),
            F.max("slope").alias("slope"),
            (F.sqrt(F.sum(score * score)) / variation).alias("std_error"),
        )
    )


def _estimate_time_effects(panel_df: DataFrame) -> DataFrame:
    """Estimate ``(group, time, x_effect, y_effect)``, up to constants absorbed by unit effects."""

    def build_batch_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[GroupEquations]:
        for batch in batches:
            for group in batch["group"].unique():
                yield group.as_py(), *_build_normal_equations(
                    batch.filter(pc.equal(batch["group"], group))
                )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, times, system in _sum_equations_by_group(
            build_batch_equations(batches)
        ):
            packed = (
                to_list_array(array.ravel(), [array.size]) for array in (times, system)
            )
            yield pa.record_batch([[group], *packed], ["group", "times", "system"])

    def unpack_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[GroupEquations]:
        for batch in batches:
            for group, times, system in zip(*batch.columns):
                matrix = system.values.to_numpy().reshape(len(times), -1)
                yield group.as_py(), times.values.to_numpy(), matrix

    def solve_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, times, system in _sum_equations_by_group(unpack_equations(batches)):
            effects = np.linalg.lstsq(system[:, :-2], system[:, -2:], rcond=1e-12)[0]
            column_names = ["group", "time", "x_effect", "y_effect"]
            yield pa.record_batch(
                [[group] * len(times), times, *effects.T], column_names
            )

    sharded_df = panel_df.withColumn(
        "share", F.pmod(F.xxhash64("unit"), F.lit(_NUM_SHARDS))
    )
    return (
        sharded_df.repartition("group", "share")
        .groupBy("group", "share", "unit")
        .agg(F.collect_list(F.struct("time", "x", "y")).alias("points"))
        .select("group", "points.time", "points.x", "points.y")
        .sortWithinPartitions("group")
        .mapInArrow(
            aggregate_partition, "group string, times array<int>, system array<double>"
        )
        .repartition(get_shuffle_partitions(panel_df), "group")
        .sortWithinPartitions("group")
        .mapInArrow(
            solve_equations, "group string, time int, x_effect double, y_effect double"
        )
    )


def _build_normal_equations(units: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    (x, times), (y, _) = (densify(units["time"], units[name], np.nan) for name in "xy")
    observed = ~np.isnan(x)
    coefficients = -(observed / observed.sum(axis=1, keepdims=True)).T @ observed
    # Each row sums to zero. Deriving the diagonal from that avoids catastrophic cancellation.
    np.fill_diagonal(coefficients, 0)
    np.fill_diagonal(coefficients, -coefficients.sum(axis=1))
    demeaned_sums = [
        np.nansum(values - np.nanmean(values, axis=1, keepdims=True), axis=0)
        for values in (x, y)
    ]
    return times, np.column_stack([coefficients, *demeaned_sums])


def _sum_equations_by_group(
    partials: Iterable[GroupEquations],
) -> Iterator[GroupEquations]:
    """Sum consecutive partial systems of the same group over the union of their times."""
    for group, group_partials in groupby(partials, itemgetter(0)):
        _, times, total = next(group_partials)
        for _, partial_times, partial_system in group_partials:
            all_times = np.union1d(times, partial_times)
            total = _expand_system(total, times, all_times) + _expand_system(
                partial_system, partial_times, all_times
            )
            times = all_times
        yield group, times, total


def _expand_system(
    system: np.ndarray, times: np.ndarray, all_times: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(all_times, times)
    expanded = np.zeros((len(all_times), len(all_times) + 2))
    expanded[np.ix_(indices, [*indices, -2, -1])] = system
    return expanded
