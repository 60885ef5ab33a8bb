"""Tests that integer k-means matches a pure Python reference regardless of partitioning."""

from hashlib import sha256
from itertools import product
from math import isqrt
from random import Random

import duckdb
import pytest

from macropanel.llm.centroids import (
    MAX_SQUARED_DISTANCE,
    assign_clusters,
    fit_centroids,
    with_inertia,
)
from macropanel.llm.queries import embedding_clusters
from macropanel.llm.sql import EMBEDDING_CLUSTERS
from tests.llm.corpus import with_conflicting_columns, write_table
from tests.support.compare import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distances = (
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    )
    return min(
        (min(distance, MAX_SQUARED_DISTANCE), i) for i, distance in enumerate(distances)
    )


def reference_centroids(
    rows: list[tuple], num_clusters: int, num_iterations: int
) -> list[list[int]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            "z" if row[0] is None else sha256(f"3:{row[0]}".encode()).hexdigest()
        ), row[1]

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:num_clusters]]
    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[find_nearest_centroid(vector, centroids)[1]].append(vector)
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or centroid
            for members, centroid in zip(clusters, centroids)
        ]
    return centroids


@pytest.mark.parametrize(
    "extent, count", [(2, 200), (1000, 200), (1000, 3), (2**63 - 1, 40)]
)
def test_matches_reference_with_ties_duplicates_few_vectors_and_large_values(
    spark, extent, count
):
    rng = Random(extent)
    rows = [
        (i // 2, [rng.randint(-extent, extent) for _ in range(3)]) for i in range(count)
    ]
    rows += [rows[0]] * (count // 2) + [(None, [1, -1, 0])]
    invalid_rows = [
        (900, None),
        (901, []),
        (902, [1, None, 3]),
        (903, [1] * 5000),
        (None, None),
    ]
    vectors = spark.createDataFrame(rows + invalid_rows, VECTORS_SCHEMA).repartition(5)
    vectors = with_conflicting_columns(vectors, "cluster", "distance", "inertia")

    centroids = fit_centroids(vectors, 3, clusters=6, passes=4)
    assert centroids == reference_centroids(rows, 6, 4)

    assignments = [find_nearest_centroid(vector, centroids) for _, vector in rows]
    inertia = min(sum(distance for distance, _ in assignments), MAX_SQUARED_DISTANCE)
    cluster_inertias = [
        min(sum(d for d, cluster in assignments if cluster == i), MAX_SQUARED_DISTANCE)
        for i in range(6)
    ]
    expected = [
        (vec_id, *nearest, cluster_inertias[nearest[1]], inertia)
        for (vec_id, _), nearest in zip(rows, assignments)
    ]
    expected += [(vec_id, None, None, None, inertia) for vec_id, _ in invalid_rows]
    result = with_inertia(assign_clusters(vectors, centroids)).filter("`a.b` = 'mine'")
    columns = "vec_id", "distance", "cluster", "cluster_inertia", "inertia"
    assert_same_rows(result.select(*columns), expected)


@pytest.mark.parametrize(
    "extent", [isqrt(MAX_SQUARED_DISTANCE // 8), isqrt(MAX_SQUARED_DISTANCE // 8) + 1]
)
def test_matches_reference_at_distance_overflow_boundary(spark, extent):
    corners = [[x * extent, y * extent] for x in (-1, 1) for y in (-1, 0, 1)]
    rows = list(enumerate(corners))
    centroids = fit_centroids(
        spark.createDataFrame(rows, VECTORS_SCHEMA), 2, clusters=2, passes=2
    )
    assert centroids == reference_centroids(rows, 2, 2)


@pytest.mark.parametrize("extent", [0, 1, 511, 512, 2**14, 2**29 - 1])
def test_extreme_dot_products_do_not_corrupt_packed_centroids(spark, extent):
    corners = [list(corner) for corner in product((-extent, extent), repeat=4)]
    rows = list(
        enumerate([*corners, [0] * 4, [extent, 0, 0, 0], [0, -extent // 3, 0, 0]])
    )
    centroids = fit_centroids(
        spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(1), 4, 11, passes=2
    )
    assert centroids == reference_centroids(rows, 11, 2)


def test_empty_cluster_keeps_its_centroid_and_assignment_avoids_shuffle(spark, capsys):
    vectors = spark.createDataFrame([(i, [7, -7]) for i in range(4)], VECTORS_SCHEMA)
    centroids = fit_centroids(vectors, 2, clusters=2)
    assert centroids == [[7, -7]] * 2
    assigned = assign_clusters(vectors, centroids)
    assert set(collect_rows(assigned.select("cluster", "distance"))) == {(0, 0)}
    assigned.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    rng = Random(1)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(64)]) for i in range(60)]
    invalid_vectors = [None, [], [0.5] * 63, [0.5] * 65]
    invalid_vectors += [
        [0.5] * 63 + [last] for last in (None, float("nan"), float("-inf"))
    ]
    edge_case_dir = write_table(
        tmp_path,
        "embeddings",
        EMBEDDINGS_SCHEMA,
        [*rows, rows[0], *enumerate(invalid_vectors, 100)],
    )
    for folder in (sample_dir, edge_case_dir):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
                "embeddings"
            )
            expected = connection.sql(EMBEDDING_CLUSTERS).arrow().read_all()
        actual = embedding_clusters(spark, folder).toArrow()
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)


def test_empty_table_has_no_clusters(spark, tmp_path):
    assert embedding_clusters(
        spark, write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, [])
    ).isEmpty()
