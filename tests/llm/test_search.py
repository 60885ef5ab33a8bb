"""Tests for block-max top-k search against a brute-force reference."""

from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from macropanel.llm.queries import nearest_vectors
from macropanel.llm.search import BlockIndex, quantise, top_k_search
from macropanel.llm.sql import NEAREST_VECTORS
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], k: int):
    valid_rows = [
        (vec_id, tuple(v))
        for vec_id, v in rows
        if None not in (vec_id, v) and None not in v
    ]
    for query_id, query in set(valid_rows):
        if query_id % 5 == 0:
            scored = [
                (-sum(a * b for a, b in zip(query, v)), vec_id)
                for vec_id, v in valid_rows
            ]
            candidates = sorted(pair for pair in scored if pair[1] != query_id)
            for rank, (negated_score, vec_id) in enumerate(candidates[:k], 1):
                yield query_id, rank, vec_id, -negated_score


def search(spark, rows: list[tuple], **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "position", "shard", "score"
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(vectors_df, queries_df, **options)


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS).fetchall()
    assert_same_rows(nearest_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize("reach", [2, 2**30])
def test_handles_ties_edge_cases_and_large_values_across_tiles(spark, reach):
    rng = Random(0)
    rows = [
        (i, [rng.randint(-reach, reach) for _ in range(4)]) for i in range(-20, 200)
    ]
    rows += [(i, [1, 1, 1, 1]) for i in range(200, 300)] + rows[:7]
    rows += [(300, None), (305, [1, None]), (310, []), (315, [3]), (None, [9, 9, 9, 9])]
    actual_df = search(spark, rows, k=7, block_rows=4, shard_rows=30, query_rows=25)
    assert_same_rows(actual_df, brute_force_top_k(rows, 7))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(i, [-i - 1, 2]) for i in range(count)]
    assert_same_rows(search(spark, rows), brute_force_top_k(rows, 10))


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (50, 16))
    vectors = (
        np.repeat(centroids, 32, axis=0) + rng.integers(-20, 20, (1600, 16))
    ).astype(float)
    scores = BlockIndex(np.arange(1600), vectors, 32).scores(
        np.array([-1]), vectors[[700]], 10
    )
    assert np.isfinite(scores).sum() <= 3 * 32
    assert sorted(scores[0])[-10:] == sorted(vectors @ vectors[700])[-10:]


def test_prunes_most_shards_and_blocks_for_clustered_vectors_with_shuffled_ids(
    spark, frame
):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (30, 32))
    points = centroids[rng.integers(30, size=20_000)] + rng.integers(
        -20, 20, (20_000, 32)
    )
    vectors_df = frame("vec_id bigint, vector array<int>", enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 100 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    work_accumulator = spark.sparkContext.accumulator(
        np.zeros(2, int), AddingAccumulatorParam(0)
    )

    scores = points[::100] @ points.T
    scores[range(200), range(0, 20_000, 100)] = -(2**62)
    expected = [
        (100 * i, rank, int(vec_id), int(query_scores[vec_id]))
        for i, query_scores in enumerate(scores)
        for rank, vec_id in enumerate(np.argsort(-query_scores, kind="stable")[:10], 1)
    ]
    assert_same_rows(
        top_k_search(vectors_df, queries_df, shard_rows=1000, work=work_accumulator),
        expected,
    )
    candidate_fraction, scored_fraction = work_accumulator.value / scores.size
    assert 0 < scored_fraction < 0.08 and candidate_fraction < 0.25, (
        candidate_fraction,
        scored_fraction,
    )


def test_high_dimensional_outlier_does_not_pad_other_vectors(spark):
    rows = [(i, [i % 7 - 3, i % 4]) for i in range(400)]
    rows += [(i, [1, -1] * 100_000) for i in (400, 401)]
    assert_same_rows(search(spark, rows, k=3), brute_force_top_k(rows, 3))


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001], [float("nan")], [1.0, float("-inf")], [None], None, []]
    vectors_df = spark.createDataFrame(list(zip(rows)), "x array<float>")
    actual = [row[0] for row in vectors_df.select(quantise(vectors_df.x)).collect()]
    assert actual == [[512, -1], None, None, None, None, []]
