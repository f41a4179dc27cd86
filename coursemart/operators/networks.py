"""Iterative graph algorithms built from joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from coursemart.functions.columns import or_zero, sum_or_zero
from coursemart.operators.joins import join_totals
from coursemart.session import get_shuffle_partitions
from coursemart.sources.scratch import IterationState, materialize

# Nodes with a higher out-degree than this have their edges salted across several tasks.
LINKS_PER_LANE = 25_000
LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges with `high` > `low`, return an edge from each node to its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long paths shrink geometrically, and a node's neighbours are only
    aggregated to their minimum, never collected.
    """

    def with_min_neighbour(df: DataFrame, node_col: str) -> DataFrame:
        min_neighbours = df.groupBy(col("high").alias(node_col)).agg(
            F.min("low").alias("least")
        )
        return join_totals(df, min_neighbours, node_col, "left")

    state = IterationState()
    edges, num_changed = state.save(edges, count("*"))
    while num_changed:
        large_star = with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star = with_min_neighbour(large_star, "high").selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
        merged = small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        edges, num_changed = state.save(merged, count_if("moved"))
    return edges.select("high", "low")


def pagerank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank `score` to nodes (`id`), given their edges (`source`, `target`, `weight`).

    A score is a base shared by all nodes plus the damped sum of the node's incoming contributions.
    Only those sums are shuffled between iterations; edges are partitioned once, with high-degree
    nodes salted. The score of dangling nodes is redistributed through the next iteration's base.
    """
    num_nodes = max(nodes.count(), 1)
    source_stats = links.groupBy(col("source").alias("id")).agg(
        F.sum("weight").alias("outgoing"),
        ceil(count("*") / LINKS_PER_LANE).alias("lanes"),
    )
    hubs = source_stats.filter("lanes > 1").selectExpr(
        "id AS target", "lanes AS target_lanes"
    )
    edges = materialize(
        join_totals(links.withColumnRenamed("source", "id"), source_stats, "id")
        .transform(join_totals, hubs, "target", "left")
        .selectExpr(
            "id",
            "pmod(xxhash64(target), lanes) AS lane",
            "weight / outgoing AS share",
            "target",
            "coalesce(target_lanes, 1) AS target_lanes",
        )
    )
    num_tasks = min(
        edges.count() // LINKS_PER_TASK + 1, get_shuffle_partitions(links.sparkSession)
    )
    edges = (
        edges.repartition(num_tasks, "id", "lane")
        .sortWithinPartitions("id", "lane")
        .persist()
    )

    state = IterationState()
    contribs = nodes.selectExpr("id", "1L AS lanes", "0D AS received").limit(0)
    score = lit(1 / num_nodes)
    try:
        for _ in range(iterations):
            salted = contribs.selectExpr(
                "id", "explode(sequence(0, lanes - 1)) AS lane", "received"
            )
            next_contribs = (
                edges.join(salted, ["id", "lane"], "left")
                .groupBy(col("target").alias("id"), col("target_lanes").alias("lanes"))
                .agg(F.sum(score * col("share")).alias("received"))
            )
            contribs, total_contrib = state.save(next_contribs, sum_or_zero("received"))
            score = (1 - damping * total_contrib) / num_nodes + damping * or_zero(
                "received"
            )
    finally:
        edges.unpersist()
    return nodes.join(contribs, "id", "left").select(
        *nodes.columns, score.alias("score")
    )


def propagate_labels(links: DataFrame, max_passes: int = 1000) -> DataFrame:
    """Assign each connected node (`id`) the `label` with the highest weight among its neighbours.

    `links` (`source`, `target`, `weight`) must contain both directions of each edge, with integer
    weights so that sums are order-independent. A node keeps its label on a tie. Each iteration
    skips a different quarter of the nodes, which prevents labels from oscillating between
    neighbours. Raises `ArithmeticError` if labels do not converge within `max_passes` iterations.
    """
    self_loops = links.selectExpr(
        "source", "source AS target", "0L AS weight"
    ).distinct()
    edges = materialize(links.unionByName(self_loops))
    labels = edges.filter("source = target").selectExpr(
        "source AS id", "source AS label"
    )
    state = IterationState()
    for iteration in range(max_passes):
        skip_update = xxhash64("id", lit(iteration)).bitwiseAND(3) == 0
        next_labels = (
            edges.join(labels, expr("source = id"))
            .groupBy("target", "label")
            .agg(
                F.sum("weight").alias("weight"),
                expr("bool_or(source = target) AS held"),
            )
            .groupBy(col("target").alias("id"))
            .agg(
                expr("min_by(label, struct(-weight, NOT held, label)) AS winner"),
                expr("max(if(held, label, NULL)) AS own"),
            )
            .withColumn("label", when(skip_update, col("own")).otherwise(col("winner")))
        )
        labels, num_unconverged = state.save(
            next_labels, expr("count_if(winner <> own)")
        )
        if not num_unconverged:
            return labels.select("id", "label")
    raise ArithmeticError(f"the labels did not settle in {max_passes} passes")
