"""K-means on whole-number vectors, in built-in expressions only.

All arithmetic is on integers, so a result does not depend on partitioning or on the order of sums.
A pass is one scan with the centroids as literals in its plan, and each task hands on one row of
column sums per cluster. No vector is shuffled, however large a cluster is.
"""

from collections.abc import Iterable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import long_array_literal

Centroids = Sequence[Sequence[int]]

# Distances and their sums stop at the greatest 64-bit number.
MAX_SQUARED_DISTANCE = 2**63 - 1

# Turns a length computed in floating point into a sure upper bound.
_ROUNDING_MARGIN = 1 + 1e-6


def filter_complete_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """The rows whose ``vector`` has exactly so many components, none of them null."""
    return rows.filter(_is_complete(dimensions))


def fit_centroids(
    vectors: DataFrame,
    dimensions: int,
    clusters: int = 8,
    passes: int = 10,
    seed: int = 3,
) -> list[list[int]]:
    """Learn centroids from ``vec_id`` and a whole-number array ``vector``, read once per pass.

    They start as the vectors with the least SHA-256 of ``<seed>:<vec_id>``; null ids come last, and
    equal ids in the order of their vectors. A pass moves each centroid to the mean of its vectors,
    rounded down, and leaves one without vectors where it is. Repeated rows all count. Vectors that
    are null, hold a null or have another length take no part, and other columns are ignored. With
    fewer vectors than ``clusters`` there are fewer centroids, and none for an empty table.
    """
    points = filter_complete_vectors(vectors, dimensions).select(
        "vec_id", F.col("vector").cast("array<bigint>")
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "vector").limit(clusters)
    centroids = [row.vector for row in first.collect()]
    if not centroids:
        return []
    length = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    rows, longest = points.selectExpr("count(*)", f"max({length})").first()
    radius = int(longest * _ROUNDING_MARGIN) + 1
    sums = _component_sums(dimensions, rows * radius)
    for _ in range(passes):
        assigned = _assign_clusters_fast(points.select("vector"), centroids, radius)
        moved = list(centroids)
        for cluster, count, totals in (
            assigned.groupBy("cluster").agg(F.count("*"), sums).collect()
        ):
            moved[cluster] = [int(total) // count for total in totals]
        if moved == centroids:
            break
        centroids = moved
    return centroids


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest ``cluster`` and the squared ``distance`` to it, replacing such columns.

    Ties go to the smaller number. Both are null for a vector that is null, holds a null or has
    another length than the centroids, and if there are none. Every row stays; nothing is shuffled.
    """
    nearest = F.lit(None).cast("struct<distance: bigint, cluster: int>")
    if centroids:
        nearest = F.when(
            _is_complete(len(centroids[0])),
            _nearest_centroid(map(_squared_distance, centroids)),
        )
    return vectors.drop("cluster", "distance").select(
        "*", F.inline_outer(F.array(nearest))
    )


def with_inertia(assigned: DataFrame) -> DataFrame:
    """Add or replace the distances summed over the row's cluster and over all rows.

    ``assigned`` is read twice. ``cluster_inertia`` is null for a row without a cluster.
    """
    totals = assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38)"))
    )
    sums = {cluster: int(total) for cluster, total in totals.dropna().collect()}
    each = (
        min(sums.get(no, 0), MAX_SQUARED_DISTANCE)
        for no in range(max(sums, default=0) + 1)
    )
    return assigned.withColumns(
        {
            "cluster_inertia": long_array_literal(each)[F.col("cluster")],
            "inertia": F.lit(min(sum(sums.values()), MAX_SQUARED_DISTANCE)).cast(
                "bigint"
            ),
        }
    )


def _is_complete(dimensions: int) -> Column:
    return (F.size("vector") == dimensions) & F.forall(
        "vector", lambda x: x.isNotNull()
    )


def _nearest_centroid(distances: Iterable[Column]) -> Column:
    """``(distance, cluster)`` of the nearest centroid, as the least of all such structs."""
    choices = (
        F.struct(distance.alias("distance"), F.lit(no).alias("cluster"))
        for no, distance in enumerate(distances)
    )
    return F.array_min(F.array(*choices))


def _squared_distance(centroid: Sequence[int]) -> Column:
    literal = F.expr(_array_literal_sql(centroid))
    gaps = F.zip_with("vector", literal, lambda x, centre: F.try_subtract(x, centre))
    total = F.aggregate(
        gaps, F.expr("0L"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x))
    )
    return F.coalesce(total, F.lit(MAX_SQUARED_DISTANCE))


def _assign_clusters_fast(
    vectors: DataFrame, centroids: Centroids, radius: int
) -> DataFrame:
    """The ``cluster`` of ``assign_clusters`` in fewer steps, for vectors no longer than ``radius``.

    The distance less the vector's own squared length ranks centroids alike, and needs only an inner
    product. That is at most the product of the two lengths, so it seldom needs 64 bits. Centroids
    therefore share a literal array, each in bits of its own, and one walk gives all their products.
    """
    literals, starts, distances, used = [], [], [], MAX_SQUARED_DISTANCE.bit_length()
    for centroid in centroids:
        square = sum(c * c for c in centroid)
        bound = radius * (isqrt(square) + 1)
        if square + 2 * bound > MAX_SQUARED_DISTANCE // 2:
            return assign_clusters(vectors, centroids)
        bits = (2 * bound).bit_length()
        if used + bits > MAX_SQUARED_DISTANCE.bit_length():
            literals.append([0] * len(centroid))
            starts.append(0)
            used = 0
        literals[-1] = [
            shared + (c << used) for shared, c in zip(literals[-1], centroid)
        ]
        # Starting from its bound, a sum is never negative and so never borrows from the next.
        starts[-1] += bound << used
        product = (
            f"((shiftright(sum{len(starts)}, {used}) & {2**bits - 1}L) - {bound}L)"
        )
        distances.append(F.expr(f"{square}L - 2 * {product}"))
        used += bits
    terms = (
        f"zip_with(vector, {_array_literal_sql(shared)}, (x, c) -> x * c)"
        for shared in literals
    )
    sums = (
        f"aggregate({own}, {start}L, (total, x) -> total + x) AS sum{no}"
        for no, (own, start) in enumerate(zip(terms, starts), 1)
    )
    walked = vectors.selectExpr("vector", *sums)
    return walked.select(
        "vector", _nearest_centroid(distances)["cluster"].alias("cluster")
    )


def _array_literal_sql(components: Iterable[int]) -> str:
    return f"array({', '.join(f'{component}L' for component in components)})"


def _component_sums(dimensions: int, bound: int) -> Column:
    """One plain sum per component: in 64 bits if their ``bound`` fits, else in decimals."""
    kind = "bigint" if bound <= MAX_SQUARED_DISTANCE else "decimal(38)"
    sums = (f"sum(CAST(vector[{no}] AS {kind}))" for no in range(dimensions))
    return F.expr(f"array({', '.join(sums)})")
