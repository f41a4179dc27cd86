"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Each iteration doubles the distance covered (pointer jumping), so a chain of a million edges takes
twenty iterations. The input has one row per node: its `id` and its parent `up`, which is null or
another node's id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from coursemart.sources.scratch import IterationState


def parent_links(nodes: DataFrame, parent_column: str) -> DataFrame:
    """Build (`id`, `up`) edges from a parent column. Unknown parent ids become null."""
    node_ids = nodes.selectExpr("id AS up")
    return nodes.join(node_ids, col(parent_column) == col("up"), "left").select(
        "id", "up"
    )


def find_roots(edges: DataFrame, *, with_trail: bool = False) -> DataFrame:
    """Return the root (`top`) of each `id` and the distance to it (`steps`).

    Nodes in or below a cycle are excluded. With `with_trail`, `trail` holds the path of ids from
    the root (exclusive) down to the node, each prefixed with '/'.
    """
    state = IterationState()
    path_segment = concat(lit("/"), col("id").cast("string")) if with_trail else lit("")
    initial_paths = edges.select(
        "id",
        coalesce("up", "id").alias("top"),
        isnotnull("up").cast("int").alias("steps"),
        when(isnull("up"), "").otherwise(path_segment).alias("trail"),
        isnull("up").alias("ended"),
    )
    pending_count_expr = count_if(~col("ended"))
    paths, pending_count = state.save(initial_paths, pending_count_expr)
    previous_count = None
    # If an iteration resolves no new paths, all remaining nodes are in or below a cycle.
    while pending_count not in (0, previous_count):
        next_hops = paths.selectExpr(
            "id AS top", "struct(top, steps, trail, ended) AS rest"
        )
        extended = (
            paths.filter("NOT ended")
            .join(next_hops, "top")
            .selectExpr(
                "id",
                "rest.top",
                "steps + rest.steps AS steps",
                "concat(rest.trail, trail) AS trail",
                "rest.ended",
            )
        )
        previous_count = pending_count
        paths, pending_count = state.save(
            paths.filter("ended").unionByName(extended), pending_count_expr
        )
    return paths.filter("ended").drop("ended")


def ancestor_closure(edges: DataFrame) -> DataFrame:
    """Return all (`id`, `ancestor`) pairs, including self-pairs, with their shortest `distance`."""
    state = IterationState()
    self_pairs = edges.selectExpr("id", "id AS ancestor", "0 AS distance")
    parent_pairs = edges.filter("up <> id").selectExpr(
        "id", "up AS ancestor", "1 AS distance"
    )
    search_depth = 1
    pairs, max_distance = state.save(
        self_pairs.unionByName(parent_pairs), F.max("distance")
    )
    while max_distance == search_depth:
        next_hops = pairs.selectExpr(
            "id AS ancestor", "ancestor AS higher", "distance AS further"
        )
        new_pairs = (
            pairs.filter(col("distance") == search_depth)
            .join(next_hops, "ancestor")
            .selectExpr("id", "higher AS ancestor", "distance + further AS distance")
        )
        shortest_pairs = (
            pairs.unionByName(new_pairs)
            .groupBy("id", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        search_depth *= 2
        pairs, max_distance = state.save(shortest_pairs, F.max("distance"))
    return pairs
