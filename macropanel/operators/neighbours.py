"""Nearest-neighbour search by dot product among unit-norm profiles of the same group.

Every group, regardless of size, is partitioned into Voronoi cells around pivots sampled from it.
The number of cells grows with the square root of the group size, which balances routing cost
against search cost. Each profile is first compared with the others in its home cell, giving an
upper bound on the distance to its neighbours. It then probes the cells whose boundary is close
relative to that bound. Large cells are split into tiles, never truncated. Tasks return only each
profile's top matches, never all pairs.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from macropanel.operators.arrays import (
    repartition_and_group,
    densify,
    flatten,
    list_lengths,
    to_list_array,
)
from macropanel.operators.lookups import lookup
from macropanel.operators.ranking import top_n_per_group
from macropanel.storage.scratch import stage_to_parquet

_ID_COLUMNS = ["owner", "name"]
_PROFILE_COLUMNS = ["group", *_ID_COLUMNS, "months", "weights"]
_TILE_KEYS = ["group", "cell", "query_shard", "member_shard"]
_MATCH_SCHEMA = "other_owner string, other_name string, similarity double"
_ID_SCHEMA = "group string, owner string, name string"
_ASSIGNED_PROFILE_SCHEMA = (
    f"{_ID_SCHEMA}, months array<int>, weights array<double>, home int"
)

# Profiles at least this similar are identical up to floating-point error.
_IDENTICAL_THRESHOLD = 1 - 1e-12

# A group of n profiles gets about sqrt(n) / _CELL_FACTOR cells.
_CELL_FACTOR = 4

# Most neighbours outside the home cell are in adjacent cells, so this many of the nearest
# boundaries are exempt from ``reach`` scaling.
_NUM_NEAREST_BOUNDARIES = 3


def find_nearest_neighbours(
    profiles_df: DataFrame,
    count: int,
    cell_size: int = 2048,
    reach: float = 0.5,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Find each profile's ``count`` most similar profiles in its group with a different owner.

    ``profiles_df`` has columns ``(group, owner, name, months, weights)`` and is read more than
    once. The result has ``group``, ``owner``, ``name``, ``other_owner``, ``other_name``,
    ``similarity`` and ``position``.

    With ``reach=1``, every cell that could contain a neighbour is searched and the result is exact.
    Neighbours rarely lie directly across a boundary, so the default gives near-complete recall at
    much lower cost. A task compares at most about ``cell_size`` by ``cell_size`` profiles at a
    time. ``compared`` accumulates the number of pairs compared, including those with pivots.
    """

    def count_pairs(left: pa.Table, right: pa.Table) -> None:
        if compared is not None:
            compared.add(len(left) * len(right))

    def search_home_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_profiles in _batch_by_home_cell(batches, cell_size):
            count_pairs(cell_profiles, cell_profiles)
            yield from _prune_routes(cell_profiles, count).to_batches()

    # Rebalancing keeps each cell in one partition unless it is too large for a single task.
    by_cell_df = _route_profiles(
        profiles_df, count, cell_size, reach, count_pairs
    ).hint("rebalance", "group", "home")
    schema = f"{_ASSIGNED_PROFILE_SCHEMA}, visits array<int>, needed boolean, copies array<struct<{_MATCH_SCHEMA}>>"
    routes_df = stage_to_parquet(
        by_cell_df.sortWithinPartitions("group", "home").mapInArrow(
            search_home_cells, schema
        )
    )
    exact_matches_df = routes_df.select("group", *_ID_COLUMNS, F.inline("copies"))
    matches_df = _search_cells(routes_df, count, cell_size, count_pairs).union(
        exact_matches_df
    )
    order_by = [F.desc("similarity"), "other_owner", "other_name"]
    return top_n_per_group(matches_df, ["group", *_ID_COLUMNS], order_by, count)


def _route_profiles(
    profiles_df: DataFrame,
    count: int,
    cell_size: int,
    reach: float,
    count_pairs: Callable,
) -> DataFrame:
    """Add each profile's ``home`` cell, candidate ``cells`` and the ``radii`` to probe them at."""
    owner_hash = F.xxhash64("owner") / 2.0**64 + 0.5
    sample_fraction = F.sqrt(F.count("*")) / _CELL_FACTOR / F.count_distinct("owner")
    group_stats_df = profiles_df.groupBy("group").agg(
        F.ceil(F.count("*") / cell_size).alias("shards"),
        F.greatest(sample_fraction, F.min(owner_hash)).alias("pivot_share"),
    )
    with_stats_df = lookup(profiles_df, group_stats_df, ["group"], "inner")
    # At most one pivot per owner, or an owner with many similar profiles would fill entire cells.
    sampled_df = with_stats_df.where(owner_hash <= F.col("pivot_share"))
    pivots_df = top_n_per_group(
        sampled_df, ["group", "owner"], [F.xxhash64("name"), "name"], 1
    )
    pivots_df = pivots_df.select(
        *_PROFILE_COLUMNS, _explode_shards("shards").alias("shard")
    )
    sharded_df = with_stats_df.select(
        *_PROFILE_COLUMNS, _hash_shard("shards").alias("shard")
    )

    def assign_cells(shard: pa.Table, pivots: pa.Table) -> pa.Table:
        count_pairs(shard, pivots)
        return _route_shard(
            shard.select(_PROFILE_COLUMNS), pivots.sort_by("owner"), count, reach
        )

    schema = f"{_ASSIGNED_PROFILE_SCHEMA}, cells array<int>, radii array<double>"
    return _cogroup(sharded_df, pivots_df, ["group", "shard"]).applyInArrow(
        assign_cells, schema
    )


def _search_cells(
    routes_df: DataFrame, count: int, cell_size: int, count_pairs: Callable
) -> DataFrame:
    members_df = routes_df.where("needed").select(
        *_PROFILE_COLUMNS, F.col("home").alias("cell")
    )
    queries_df = routes_df.select(*_PROFILE_COLUMNS, F.explode("visits").alias("cell"))

    def search_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
        count_pairs(queries, members)
        return _top_k_matches(queries, members, count)

    cell_keys = ["group", "cell"]
    is_query = F.col("asks")
    combined_df = queries_df.withColumn("asks", F.lit(True)).union(
        members_df.withColumn("asks", F.lit(False))
    )
    shard_counts_df = combined_df.groupBy(*cell_keys).agg(
        F.ceil(F.count_if(is_query) / cell_size).alias("rows"),
        F.ceil(F.count_if(~is_query) / cell_size).alias("columns"),
    )
    grid_df = stage_to_parquet(shard_counts_df.where("rows > 0 AND columns > 0"))
    query_tiles_df = queries_df.join(grid_df, cell_keys).select(
        "*",
        _hash_shard("rows").alias("query_shard"),
        _explode_shards("columns").alias("member_shard"),
    )
    member_tiles_df = members_df.join(grid_df, cell_keys).select(
        "*",
        _explode_shards("rows").alias("query_shard"),
        _hash_shard("columns").alias("member_shard"),
    )
    return _cogroup(query_tiles_df, member_tiles_df, _TILE_KEYS).applyInArrow(
        search_tile, f"{_ID_SCHEMA}, {_MATCH_SCHEMA}"
    )


def _hash_shard(num_shards_col: str) -> Column:
    return F.pmod(F.xxhash64(*_ID_COLUMNS), num_shards_col)


def _explode_shards(num_shards_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_shards_col) - 1))


def _cogroup(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> PandasCogroupedOps:
    """Cogroup DataFrames with shared lineage, re-aliasing the right side to avoid ambiguity."""
    return repartition_and_group(left_df, *keys).cogroup(
        repartition_and_group(right_df.toDF(*right_df.columns), *keys)
    )


def _pairwise_similarities(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the similarity matrix, a mask of pairs whose owners differ, and ``right`` densified."""
    tables = [left.select(_PROFILE_COLUMNS), right.select(_PROFILE_COLUMNS)]
    combined = pa.concat_tables(tables, promote_options="default")
    matrix, _ = densify(combined["months"], combined["weights"])
    owner_ids = (
        combined["owner"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    num_left = len(left)
    return (
        matrix[:num_left] @ matrix[num_left:].T,
        owner_ids[:num_left, None] != owner_ids[num_left:],
        matrix[num_left:],
    )


def _route_shard(
    shard: pa.Table, pivots: pa.Table, count: int, reach: float
) -> pa.Table:
    similarity, is_eligible, pivot_vectors = _pairwise_similarities(shard, pivots)
    home_cell = similarity.argmax(axis=1)
    margin = similarity.max(axis=1, keepdims=True) - similarity
    # Pivots are candidates too, so the k-th nearest eligible pivot bounds the search radius.
    pivot_distances = np.sort(
        np.where(is_eligible, _similarity_to_distance(similarity), np.inf), axis=1
    )
    search_radius = (
        pivot_distances[:, count - 1 : count] if len(pivots) >= count else np.inf
    )
    boundary_distances = margin / np.maximum(
        _similarity_to_distance(pivot_vectors[home_cell] @ pivot_vectors.T), 1e-6
    )
    is_adjacent = (
        boundary_distances.argsort(axis=1).argsort(axis=1) <= _NUM_NEAREST_BOUNDARIES
    )
    radii = np.minimum(
        np.where(is_adjacent, boundary_distances, boundary_distances / reach),
        _similarity_to_distance(similarity),
    )
    should_probe = radii <= search_radius
    cell_ids = np.nonzero(should_probe)[1].astype(np.int32)
    probe_counts = should_probe.sum(axis=1)
    return (
        shard.append_column("home", pa.array(home_cell, pa.int32()))
        .append_column("cells", to_list_array(cell_ids, probe_counts))
        .append_column("radii", to_list_array(radii[should_probe], probe_counts))
    )


def _batch_by_home_cell(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Yield tables of at most ``max_rows`` consecutive profiles that share a home cell."""
    for batch in batches:
        start = 0
        for _, run in groupby(
            zip(batch["group"].to_pylist(), batch["home"].to_pylist())
        ):
            end = start + sum(1 for _ in run)
            for offset in range(start, end, max_rows):
                yield pa.table(batch[offset : min(offset + max_rows, end)])
            start = end


def _prune_routes(profiles: pa.Table, count: int) -> pa.Table:
    """Prune each profile's candidate cells using the other profiles in its home cell.

    Adds ``visits`` (the cells left to probe), ``needed`` (whether the profile must remain a
    candidate for other queries) and ``copies``. A profile with at least ``count`` duplicates from
    other owners is already resolved: its matches go in ``copies`` and it probes no cells.
    """
    similarity, is_eligible, _ = _pairwise_similarities(profiles, profiles)
    is_identical = similarity >= _IDENTICAL_THRESHOLD
    # Duplicates are interchangeable, so keep only enough to fill any other owner's top k.
    is_earlier_duplicate = np.tril(is_identical, -1)
    is_needed = (is_earlier_duplicate & ~is_eligible).sum(axis=1) < count
    is_needed &= (is_earlier_duplicate & is_needed).sum(axis=1) < 2 * count

    is_exact_match = is_identical & is_eligible
    is_resolved = is_exact_match.sum(axis=1) >= count
    query_idx, match_idx = np.nonzero(
        is_exact_match & (is_exact_match.cumsum(axis=1) <= count) & is_resolved[:, None]
    )
    match_ids = (
        profiles.select(_ID_COLUMNS)
        .take(match_idx)
        .rename_columns(["other_owner", "other_name"])
    )
    match_table = match_ids.append_column(
        "similarity", pa.array(similarity[query_idx, match_idx])
    )
    matches = pa.StructArray.from_arrays(
        [x.combine_chunks() for x in match_table], match_table.column_names
    )

    distances = np.where(is_eligible, _similarity_to_distance(similarity), np.inf)
    search_radius = np.full(len(profiles), np.inf)
    if len(profiles) > count:
        search_radius = np.partition(distances, count - 1, axis=1)[:, count - 1]
    profile_idx = np.repeat(np.arange(len(profiles)), list_lengths(profiles["cells"]))
    should_probe = (
        flatten(profiles["radii"]) <= search_radius[profile_idx]
    ) & ~is_resolved[profile_idx]
    probe_counts = np.bincount(profile_idx[should_probe], minlength=len(profiles))
    return (
        profiles.drop_columns(["cells", "radii"])
        .append_column(
            "visits",
            to_list_array(flatten(profiles["cells"])[should_probe], probe_counts),
        )
        .append_column("needed", pa.array(is_needed))
        .append_column("copies", to_list_array(matches, count * is_resolved))
    )


def _top_k_matches(queries: pa.Table, members: pa.Table, count: int) -> pa.Table:
    similarity, is_eligible, _ = _pairwise_similarities(queries, members)
    similarity[~is_eligible] = -np.inf
    if len(members) > count:
        excluded_idx = np.argpartition(similarity, -count, axis=1)[:, :-count]
        np.put_along_axis(is_eligible, excluded_idx, False, axis=1)
    query_idx, match_idx = np.nonzero(is_eligible)
    return (
        queries.select(["group", *_ID_COLUMNS])
        .take(query_idx)
        .append_column("other_owner", members["owner"].take(match_idx))
        .append_column("other_name", members["name"].take(match_idx))
        .append_column("similarity", pa.array(similarity[query_idx, match_idx]))
    )


def _similarity_to_distance(similarity: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarity, 0))
