"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge ``(node, parent)`` always points to the smaller node. Each step is one aggregation and one
join and never increases the edge count. Paths shrink quickly, so their length has little effect on
the number of iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookups import lookup
from macropanel.storage.scratch import stage_to_parquet


def group_by_shared_values(df: DataFrame, node_col: str, shared_col: str) -> DataFrame:
    """Group string nodes that are transitively connected by non-null ``shared_col`` values.

    Returns ``(node, root, size)``, where ``root`` is the smallest node in the group. Nodes that
    share a value are linked to the smallest of them rather than pairwise.
    """
    node_values_df = stage_to_parquet(
        df.select(
            F.col(node_col).alias("node"), F.col(shared_col).alias("shared")
        ).distinct()
    )
    min_nodes_df = (
        node_values_df.dropna().groupBy("shared").agg(F.min("node").alias("parent"))
    )
    edges_df = connected_components(
        lookup(node_values_df, min_nodes_df, ["shared"], "inner")
    )
    sizes_df = edges_df.groupBy(F.col("parent").alias("root")).count()
    nodes_df = node_values_df.select("node").distinct().join(edges_df, "node", "left")
    node_roots_df = nodes_df.select("node", F.coalesce("parent", "node").alias("root"))
    size = (F.coalesce("count", F.lit(0)) + 1).alias("size")
    return lookup(node_roots_df, sizes_df, ["root"]).select("node", "root", size)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one per node, pointing to the root of its component.

    The root is the smallest node and has no row of its own. Nodes may be strings or numbers.
    """
    edges_df = _compress_and_stage(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = _compress_and_stage(_small_star(_large_star(edges_df)))
    return edges_df


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup(edges_df, grandparents_df, ["parent"])
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent and link its other parents to that parent."""
    return lookup(edges_df, _min_parents(edges_df), ["node"]).selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("loose")
    )
    return node_flags_df.filter("loose").isEmpty()


def _compress_and_stage(edges_df: DataFrame) -> DataFrame:
    distinct_edges_df = (
        edges_df.select("node", "parent").filter("node != parent").distinct()
    )
    return stage_to_parquet(
        distinct_edges_df.mapInArrow(_compress_paths, distinct_edges_df.schema)
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress paths within each batch using union-find, to reduce distributed iterations."""
    for batch in batches:
        parents = {}
        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted(_root(parents, endpoint) for endpoint in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        roots = [_root(parents, node) for node in parents]
        yield pa.record_batch([list(parents), roots], schema=batch.schema)


def _root(parents: dict[str, str], node: str) -> str:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
