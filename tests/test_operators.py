"""Test operators against brute-force results, with limits lowered to exercise skew handling."""

import random
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.operators.asof import asof_max_join
from macropanel.operators.components import group_by_shared_values
from macropanel.operators.correlation import correlate_members
from macropanel.operators.dynamic_factor import fit_dynamic_factor
from macropanel.operators.factors import compute_leading_factors
from macropanel.operators.forecast import forecast_next_year
from macropanel.operators.fuzzy import fuzzy_match
from macropanel.operators.lookups import filter_by_members, lookup, members_to_df
from macropanel.operators.neighbours import find_nearest_neighbours
from macropanel.operators.ranking import with_global_row_number, with_group_row_number
from macropanel.operators.regression import fit_robust_regression
from macropanel.operators.smoothing import compute_factor_moments, hodrick_prescott
from macropanel.operators.timeseries import pack
from macropanel.operators.upsert import keep_first, keep_last, union_by_name
from tests.support.brute_force import edit_distance, group_by_key
from tests.support.compare import assert_same_rows, collect_rows

PROFILES_SCHEMA = (
    "group string, owner string, name string, months array<int>, weights array<double>"
)


@pytest.fixture
def many_tasks(configure):
    """Spread small test data over many partitions and batches to simulate a large dataset."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


def make_cycle_vectors(count: int) -> np.ndarray:
    """Generate 40-month unit vectors from four shared latent factors plus noise."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 4)) @ rng.normal(size=(4, 40))
    vectors += 0.5 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_upsert_replaces_entire_row_and_treats_null_keys_as_equal(frame):
    old = frame("key string, text string", [("a", "old"), ("z", "kept"), (None, "old")])
    new = frame(
        "key string, run int, text string",
        [("a", 2, None), ("a", 1, "x"), (None, 1, "y")],
    )
    merged = keep_last(union_by_name(old, new), ["key"], ["run"])
    assert_same_rows(merged, [("a", None, 2), ("z", "kept", None), (None, "y", 1)])
    assert_same_rows(keep_last(union_by_name(merged, new), ["key"], ["run"]), merged)
    assert_same_rows(keep_first(new, ["key"], ["run"]), [("a", 1, "x"), (None, 1, "y")])


def test_numeric_deduplication_keeps_entire_row_and_orders_nulls_first(frame):
    rows = [("a", None, 1.0), ("a", -5, None), ("b", None, 2.0)]
    df = frame("key string, run bigint, value double", rows)
    assert_same_rows(keep_last(df, ["key"], ["run"]), rows[1:])
    assert_same_rows(keep_first(df, ["key"], ["run"]), rows[::2])


def test_lookup_matches_nulls_and_fans_out_but_member_filter_does_not(spark, frame):
    df = frame("code string", [("a",), ("ab",), (None,)])
    lookup_df = frame("code string, label int", [("a", 1), ("a", 2), (None, 3)])
    assert_same_rows(
        lookup(df, lookup_df, ["code"]), [("a", 1), ("a", 2), ("ab", None), (None, 3)]
    )
    for members in (lookup_df.select("code"), ["a", "a"], "a;a"):
        assert collect_rows(filter_by_members(df, "code", members)) == [("a",)]
        assert collect_rows(members_to_df(spark, members)) == [("a",)]


def test_rows_are_numbered_across_partitions(frame, many_tasks):
    texts = [f"{n * 7919 % 1000:03}" for n in range(500)] + ["😀", "～", ""]
    df = frame("text string", [(text,) for text in [None, *texts]])
    expected = [
        (text, position) for position, text in enumerate([*sorted(texts), None], 1)
    ]
    assert_same_rows(with_global_row_number(df, [F.asc_nulls_last("text")]), expected)


def test_group_row_number_handles_skewed_groups(frame, many_tasks):
    rows = [("hot" if n % 2 else [None, "a", "z"][n % 3], n) for n in range(600)]
    expected = [
        (group, n, position)
        for group, members in group_by_key(rows).items()
        for position, n in enumerate(reversed(members), 1)
    ]
    df = frame("key string, n int", rows)
    numbered = with_group_row_number(df, ["key"], [F.desc("n")])
    assert_same_rows(numbered, expected)


def test_asof_join_keeps_max_when_smaller_value_arrives_later(frame):
    days = [date(2020, 1, n + 1) for n in range(5)]
    df = frame(
        "key string, day date",
        [*(("a", d) for d in days), ("a", days[4]), (None, days[4])],
    )
    updates = [("a", days[1], 5), ("a", days[2], 3), ("a", days[4], 6)]
    updates_df = frame("key string, day date, item int", updates)
    joined = asof_max_join(df, updates_df, "key", "day", "item").orderBy("key", "day")
    assert [row.item for row in joined.collect()] == [None, None, 5, 5, 5, 6, 6]


def test_connected_components_handle_long_chains_and_hot_keys(frame, many_tasks):
    chain = [f"c{n:03}" for n in range(300)]
    random.Random(1).shuffle(chain)
    edges = [
        (code, f"link {n + step}") for n, code in enumerate(chain) for step in (0, 1)
    ]
    edges += [(f"h{n:03}", "hot") for n in range(300)] + [
        ("x", None),
        ("y", None),
        ("y", "own"),
    ]
    expected = [(code, "c000", 300) for code in chain] + [("x", "x", 1), ("y", "y", 1)]
    expected += [(f"h{n:03}", "h000", 300) for n in range(300)]
    assert_same_rows(
        group_by_shared_values(
            frame("code string, name string", edges), "code", "name"
        ),
        expected,
    )


def test_fuzzy_match_finds_exactly_the_pairs_within_two_edits(frame):
    rng, letters = random.Random(2), "abé😀"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *letters]) + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(letters, k=n)) for n in [0, 1, 2, 3, 6, *range(44, 53), 120]
    ]
    texts = {add_typos(text) for text in originals * 6} | {
        text + "ab" for text in originals
    }
    candidates = {add_typos(text) for text in originals * 6} | {
        "ba" + text for text in originals
    }
    distances = [(a, b, edit_distance(a, b)) for a, b in product(texts, candidates)]
    matches = fuzzy_match(
        frame("a string", zip(texts)), frame("b string", zip(candidates))
    )
    assert_same_rows(matches, [pair for pair in distances if pair[2] <= 2])


def test_blocked_correlation_returns_each_pair_once(frame):
    rng = np.random.default_rng(3)
    values = np.where(rng.random((20, 30)) < 0.2, np.nan, rng.normal(size=(20, 30)))
    names = [f"m{n:02}" for n in range(20)]
    expected = []
    for a, b in combinations(range(20), 2):
        common = values[[a, b]][:, ~np.isnan(values[a] + values[b])]
        if common.shape[1] >= 18:
            expected.append(
                ("g", names[a], names[b], common.shape[1], np.corrcoef(common)[0, 1])
            )
    points = [
        (names[m], t, x) for (m, t), x in np.ndenumerate(values) if np.isfinite(x)
    ]
    series = frame("member string, time int, value double", points)
    members = frame("member string, group string", [(name, "g") for name in names])
    assert_same_rows(correlate_members(series, members, 18, block_size=3), expected)


def test_factor_merged_across_blocks_matches_svd(frame):
    vectors = make_cycle_vectors(400)
    rows = [("g", f"o{n}", "m", range(40), vector) for n, vector in enumerate(vectors)]
    rows += [("few", "o", "m", [3], [1.0])]
    (factor,) = compute_leading_factors(
        frame(PROFILES_SCHEMA, rows), min_profiles=3, block_size=10
    ).collect()
    assert abs(np.linalg.svd(vectors).Vh[0] @ factor.weights) == pytest.approx(
        1, abs=1e-12
    )


@pytest.mark.parametrize("options, recall", [({"reach": 1.0}, 1.0), ({}, 0.97)])
def test_neighbour_recall_in_large_group_with_owner_skew_and_duplicates(
    frame, options, recall
):
    vectors = make_cycle_vectors(1500)
    vectors[:200] = vectors[0]
    vectors[200:500] = vectors[200] + 0.01 * vectors[200:500]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    owners = np.array(["hot" if 100 <= n < 500 else f"o{n}" for n in range(1500)])
    rows = [
        ("g", owners[n], str(n), range(40), vector) for n, vector in enumerate(vectors)
    ]
    result = find_nearest_neighbours(
        frame(PROFILES_SCHEMA, rows), 5, cell_size=60, **options
    ).toPandas()
    similarity = np.where(owners[:, None] != owners, vectors @ vectors.T, -np.inf)
    query_idx = result.name.astype(int)
    match_idx = result.other_name.astype(int)
    assert (
        len(result.drop_duplicates(["name", "other_name"])) == len(result) == 5 * 1500
    )
    assert np.allclose(result.similarity, similarity[query_idx, match_idx])
    assert (
        result.similarity >= np.sort(similarity)[query_idx, -5] - 1e-9
    ).mean() >= recall


def test_fraction_of_pairs_compared_decreases_with_group_size(spark, frame):
    fractions = []
    for count in (500, 6000, 18_000):
        vectors, comparisons = make_cycle_vectors(
            count
        ), spark.sparkContext.accumulator(0)
        rows = [
            ("g", str(n), "", range(40), vector) for n, vector in enumerate(vectors)
        ]
        result = find_nearest_neighbours(
            frame(PROFILES_SCHEMA, rows), 5, compared=comparisons
        ).toPandas()
        chunks = np.array_split(vectors, count // 500)
        fifth_best = np.concatenate(
            [np.partition(x @ vectors.T, -6)[:, -6].copy() for x in chunks]
        )
        assert (
            result.similarity >= fifth_best[result.owner.astype(int)] - 1e-9
        ).sum() >= 4.8 * count
        fractions.append(comparisons.value / count**2)
    assert fractions[1] < fractions[0] / 2
    assert fractions[2] < min(0.25, fractions[1])


def test_hodrick_prescott_preserves_linear_trend_across_large_gaps(frame):
    months = [12, 13, *range(24000, 24030), 119_000]
    series = frame(
        "key string, month int, value double", [("a", m, m / 7) for m in months]
    )
    expected = [("a", m, m / 7, m / 7) for m in months]
    packed = pack(series, ["key"], "month", "value")
    assert_same_rows(hodrick_prescott(packed, ["key"], 14400), expected)


def test_smoothed_factor_matches_dense_posterior():
    rng = np.random.default_rng(4)
    evidence = []
    expected = []
    sizes = np.array([9, 3, 14])
    for size in sizes:
        months = np.arange(size)
        precision, information = rng.random((size, 2)), rng.normal(size=(size, 2))
        design = np.vstack(
            [np.eye(size), sum(np.eye(size, k=-k) for k in range(3))[2:] / 3]
        )
        weights, info_vector = (
            np.r_[arr[:, 0], arr[2:, 1]] for arr in (precision, information)
        )
        prior_precision = np.linalg.inv(0.9 ** np.abs(months[:, None] - months))
        covariance = (
            design
            @ np.linalg.inv(prior_precision + design.T * weights @ design)
            @ design.T
        )
        mean = covariance @ info_vector
        variance = covariance.diagonal()
        evidence.append(np.c_[months, precision, information])
        for t in range(2, size):
            indices = [t, size + t - 2]
            expected.append([*mean[indices], *variance[indices]])
    months, *inputs = np.vstack(evidence).T
    moments = np.transpose(compute_factor_moments(*inputs, sizes, 0.9))
    assert moments[months >= 2] == pytest.approx(np.array(expected), abs=1e-9)


def test_dynamic_factor_is_recovered_from_ragged_mixed_frequency_signals(frame):
    rng = np.random.default_rng(5)
    observations = []
    true_factors = {}
    for location in map(str, range(12)):
        factor = true_factors[location] = 1.4 * np.sin(
            np.arange(90) / 7 + int(location)
        )
        for month in range(90):
            noise = 0.4 * rng.normal(size=3)
            if month % 3 == 2:
                quarter_mean = factor[month - 2 : month + 1].mean()
                observations.append(
                    (location, "jobless", month, True, -0.9 * quarter_mean + noise[0])
                )
            if location != "0" and month < 70:
                observations.append(
                    (location, "output", month, False, 0.9 * factor[month] + noise[1])
                )
                observations.append((location, "weather", month, False, 2.5 * noise[2]))
    schema = (
        "location string, signal string, month int, quarterly boolean, value double"
    )
    factor, loadings = fit_dynamic_factor(frame(schema, observations), "output")
    fitted = dict(collect_rows(loadings.select("signal", "loading")))
    assert fitted == pytest.approx(
        {"output": 0.9, "jobless": -0.9, "weather": 0}, abs=0.15
    )
    _, converged = fit_dynamic_factor(
        frame(schema, observations), "output", tolerance=1e-8
    )
    assert_same_rows(loadings, converged, tolerance=1e-3)
    result = factor.toPandas()
    result["truth"] = [
        true_factors[row.location][row.month] for row in result.itertuples()
    ]
    quarterly_only = (result.location == "0") | (result.month >= 70)
    assert len(result) == 12 * 90
    assert result[quarterly_only].factor.corr(result.truth) > 0.9
    assert (
        result[quarterly_only].std_error.mean()
        > result[~quarterly_only].std_error.mean()
    )


def test_robust_regression_ignores_target_and_feature_outliers(frame):
    rng = np.random.default_rng(6)
    x = rng.normal(size=500)
    y = 2 + 3 * x + 0.1 * rng.normal(size=500)
    x[:15], y[15:30] = 900, -9000
    train_df = frame("x double, y double", zip(x, y))
    fitted = fit_robust_regression(train_df, ["x"], "y")
    predictions = frame("x double", [(0.0,), (1.0,)]).select(fitted)
    assert_same_rows(predictions, [(2.0,), (5.0,)], tolerance=0.02)
    converged = fit_robust_regression(train_df, ["x"], "y", tolerance=1e-9)
    assert_same_rows(
        train_df.select(fitted), train_df.select(converged), tolerance=1e-5
    )


def test_forecast_extrapolates_trend_and_seasonality_despite_outlier(frame):
    def true_value(month: int) -> float:
        return 100 + month / 2 + month % 12

    rows = [
        ("a", m, true_value(m) * (100 if m == 47 else 1)) for m in range(48) if m != 20
    ]
    rows += [("januaries", m, 5.0) for m in range(0, 48, 12)] + [("short", 1, 1.0)]
    result = forecast_next_year(
        frame("key string, month int, value double", rows), ["key"], 48, 4
    )
    expected = [("a", m, None, true_value(m)) for m in range(48, 60)]
    assert_same_rows(
        result, expected + [("januaries", m, None, 5.0) for m in range(48, 60)]
    )
