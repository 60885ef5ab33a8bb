"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are renumbered so that similar ones are neighbours. Each dimension is then a term and each
run of consecutive numbers a block. A block's bound for a query is the sum over terms of the most
that any of its vectors adds: the block's maximum under a positive query weight, its minimum under a
negative one. A query scores blocks in falling order of bound and stops when the bound is below its
k-th best score. The same test, on coarser ranges, decides which shards it is sent to at all.
"""

from collections.abc import Iterator
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.documents import broadcast
from macropanel.llm.ordering import (
    bisection_order,
    order_by_similarity,
    padded,
    score_upper_bounds,
)
from macropanel.operators.arrays import (
    repartition_and_group,
    list_lengths,
    get_shuffle_partitions,
    spans,
)
from macropanel.operators.lookups import lookup
from macropanel.operators.ranking import top_n_per_group
from macropanel.storage.scratch import stage_to_parquet

# Scores that a task holds at a time.
_SCORE_BATCH_SIZE = 2**22

_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null if any is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = 32,
    shard_rows: int = 32_768,
    query_rows: int = 16_384,
    work: Accumulator | None = None,
) -> DataFrame:
    """Each query's ``k`` best vectors, as ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``queries`` has ``query_id``, and both a whole-number array
    ``vector``. A query never finds its own id, and ties go to the smaller id. Rows with a null id,
    vector or component take no part. A shorter or empty vector counts as padded with zeros, and a
    very long one costs only its own length. Scores are exact, and stop at the ends of the 64-bit
    range. A repeated vector row is a candidate each time; a repeated query row is asked once. Other
    columns are ignored, and an empty table on either side gives no rows.

    A query first searches the shard of its greatest bound, and then only those whose bound reaches
    the k-th score found there. A task meets at most ``shard_rows`` vectors with about
    ``query_rows`` queries. ``work`` adds up an array of the pairs that met in a task and those that
    were scored.
    """
    asked = stage_to_parquet(_select_valid_vectors(queries, "query_id").distinct())
    candidates = stage_to_parquet(_select_valid_vectors(vectors, "vec_id"))
    if not (count := candidates.count()):
        return candidates.selectExpr(
            "vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score"
        )
    ordered, cells = order_by_similarity(candidates)
    shard_rows = min(
        shard_rows, max(ceil(count / get_shuffle_partitions(ordered)), block_rows)
    )
    index = ordered.withColumn("shard", F.expr(f"(position - 1) DIV {shard_rows}"))
    shared = broadcast(ordered, cells)

    def bounds_of(vector: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(vector), 256):
            yield from np.maximum(
                shared.value.bounds(vector.slice(start, 256)), _INT64_INFO.min
            )

    @F.arrow_udf("bigint")
    def best_shard(vector: pa.Array) -> pa.Array:
        middles = (shared.value.first + shared.value.last) // 2 - 1
        return pa.array(
            middles[[bounds.argmax() for bounds in bounds_of(vector)]] // shard_rows
        )

    def other_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = (
            (ends - 1) // shard_rows for ends in (shared.value.first, shared.value.last)
        )
        for batch in batches:
            for no, bounds in enumerate(bounds_of(batch["vector"])):
                reached = bounds >= batch["floor"][no].as_py()
                shards = spans(first[reached], (last - first + 1)[reached])
                shards = np.setdiff1d(shards, batch["shard"][no].as_py())
                yield batch.slice(no, 1).append_column("others", pa.array([shards]))

    def search(shard: pa.Table, lot: pa.Table) -> pa.Table:
        found, scored = _search_tile(shard, lot, k, block_rows)
        if work is not None:
            work.add(np.array([len(shard) * len(lot), scored]))
        return found

    def visit(probes: DataFrame) -> DataFrame:
        """Each shard meets its visitors, and is copied only if they are too many for one task."""
        lots = stage_to_parquet(
            probes.groupBy("shard").agg(F.ceil(F.count("*") / query_rows).alias("lots"))
        )
        shards = index.join(lots, "shard").selectExpr(
            "*", "explode(sequence(0L, lots - 1)) AS lot"
        )
        own_lot = F.pmod(F.xxhash64("query_id"), "lots")
        visitors = (
            lookup(probes, lots, ["shard"], "inner")
            .withColumn("lot", own_lot)
            .drop("lots")
        )
        tiles = repartition_and_group(shards, "shard", "lot").cogroup(
            repartition_and_group(visitors, "shard", "lot")
        )
        return tiles.applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )

    def best_of(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k)

    no_floor = F.lit(int(_INT64_INFO.min))
    at_home = stage_to_parquet(asked.withColumn("shard", best_shard("vector")))
    near = stage_to_parquet(best_of(visit(at_home.withColumn("floor", no_floor))))
    kth = near.filter(F.col("position") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    floored = at_home.join(kth, "query_id", "left").withColumn(
        "floor", F.nvl("floor", no_floor)
    )
    routed = floored.mapInArrow(
        other_shards, f"{floored.schema.toDDL()}, others array<bigint>"
    )
    far = visit(
        stage_to_parquet(routed).withColumn("shard", F.explode("others")).drop("others")
    )
    best = best_of(near.drop("position").union(far))
    return best.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


class BlockIndex:
    """The forward index of each block of similar vectors, with its extremes per term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = bisection_order(vectors.astype(float), block_rows)
        starts = range(0, len(ids), block_rows)
        self.ids = ids
        self.blocks = [order[start : start + block_rows] for start in starts]
        self.forward = [vectors[block].T for block in self.blocks]
        self.maxima = np.maximum.reduceat(vectors[order], starts)
        self.minima = np.minimum.reduceat(vectors[order], starts)

    def scores(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | float = -np.inf,
    ) -> np.ndarray:
        """``[query, vector]``, with minus infinity for what was pruned and for a query's own id.

        ``floors`` are k-th scores known from elsewhere. All queries advance together, by twice as
        many blocks each turn, so that one matrix product serves all that have come to a block.
        """
        bounds = score_upper_bounds(queries, self.minima, self.maxima)
        place = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
        place[np.maximum(bounds, _INT64_INFO.min) < np.reshape(floors, (-1, 1))] = -1
        scores = np.full((len(ids), len(self.ids)), -np.inf, queries.dtype)
        best = np.full((len(ids), k), -np.inf, queries.dtype)
        done = 0
        # A bound equal to the k-th score may still hide a tie with a smaller id.
        while (
            due := (place >= done) & (place <= 2 * done) & (bounds >= best[:, :1])
        ).any():
            for no in np.flatnonzero(due.any(axis=0)):
                asking = np.flatnonzero(due[:, no])
                block = self.blocks[no]
                found = queries[asking] @ self.forward[no]
                found[ids[asking, None] == self.ids[block]] = -np.inf
                scores[asking[:, None], block] = found
                best[asking] = np.sort(np.hstack([best[asking], found]), axis=1)[:, -k:]
            done = 2 * done + 1
        return scores


def _search_tile(
    shard: pa.Table, lot: pa.Table, k: int, block_rows: int
) -> tuple[pa.Table, int]:
    """The best vectors of each query, and how many pairs were scored."""
    found, scored = [np.empty((3, 0), np.int64)], 0
    for members, asking in product(
        _bucket_by_length(shard.sort_by("vec_id")), _bucket_by_length(lot)
    ):
        vectors, queries = _to_aligned_matrices(members["vector"], asking["vector"])
        index = BlockIndex(members["vec_id"].to_numpy(), vectors, block_rows)
        query_ids = asking["query_id"].to_numpy()
        floors = asking["floor"].to_numpy()
        step = ceil(_SCORE_BATCH_SIZE / len(members))
        for some in (
            slice(start, start + step) for start in range(0, len(asking), step)
        ):
            scores = index.scores(query_ids[some], queries[some], k, floors[some])
            rows, columns = _top_k_indices(scores, k)
            kept = np.clip(
                scores[rows, columns], _INT64_INFO.min, _INT64_INFO.max
            ).astype(np.int64)
            found.append(np.array([query_ids[some][rows], index.ids[columns], kept]))
            scored += np.count_nonzero(scores > -np.inf)
    return pa.table(list(np.hstack(found)), ["query_id", "vec_id", "score"]), scored


def _bucket_by_length(rows: pa.Table) -> list[pa.Table]:
    """Groups of vectors whose lengths are within a factor of two, so that padding stays small."""
    classes = np.frexp(list_lengths(rows["vector"]))[1] if len(rows) else []
    return [rows.filter(classes == own) for own in np.unique(classes)]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``k`` highest scores of each row are, taking ties from the left."""
    k = min(k, scores.shape[1])
    kth = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth
    tied = (scores == kth) & (scores > -np.inf)
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= room))


def _to_aligned_matrices(*sides: pa.ChunkedArray) -> list[np.ndarray]:
    """The terms that both sides have: as doubles if all sums are exact in them, else integers."""
    width = max(min(int(list_lengths(side).max()) for side in sides), 1)
    matrices, reach = [padded(side, width) for side in sides], float(width)
    for matrix in matrices:
        reach *= max(float(matrix.max()), -float(matrix.min()), 1)
    return [
        matrix.astype(np.float64 if reach < 2**53 else object) for matrix in matrices
    ]


def _select_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    whole = F.col(id_column).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return rows.filter(whole).select(
        F.col(id_column).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
