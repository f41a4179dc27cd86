"""Segment learners by tool usage with k-means clustering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
)

from coursemart.functions.codes import CONFERENCE_COMPONENT
from coursemart.plans.events import user_events
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store, Target

# Maps each feature column to the log component whose events it counts.
TOOLS = {
    "resource_share": "mod_resource",
    "forum_share": "mod_forum",
    "quiz_share": "mod_quiz",
    "assign_share": "mod_assign",
    "conference_share": CONFERENCE_COMPONENT,
}

Centroids = list[list[float]]


def compute_tool_shares(log: DataFrame) -> DataFrame:
    """Compute each tool's share of a user's events across `TOOLS`, with one row per `user_id`."""
    component = col("component")
    shares = (
        avg((component == tool).cast("int")).alias(name) for name, tool in TOOLS.items()
    )
    return (
        user_events(log)
        .filter(component.isin(*TOOLS.values()))
        .groupBy(col("userid").alias("user_id"))
        .agg(*shares)
    )


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {x:.17e}, 2)"
            for name, x in zip(TOOLS, centroid, strict=True)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _assign_segments(shares: DataFrame, centroids: Centroids) -> DataFrame:
    min_distance = array_min("distances")
    segment = (array_position("distances", min_distance) - 1).cast("int")
    return shares.withColumn("distances", _squared_distances(centroids)).select(
        *shares.columns, segment.alias("segment"), min_distance.alias("cost")
    )


def fit_centres(
    shares: DataFrame, tolerance: float = 1e-3, max_passes: int = 1000
) -> Centroids:
    """Fit k-means centroids, initialized by grouping users by their most-used tool.

    MLlib's DataFrame API does not accept initial centroids. Iterating can only improve on this
    initialization, which also keeps segment meanings stable across runs. Each iteration is a single
    aggregation into five rows.
    """
    centroids = [[float(name == dominant) for name in TOOLS] for dominant in TOOLS]
    cost = float("inf")
    for _ in range(max_passes):
        clusters = (
            _assign_segments(shares, centroids)
            .groupBy("segment")
            .agg(
                array(*map(avg, TOOLS)).alias("mean"),
                F.sum("cost").alias("cost"),
                F.max(array("cost", *TOOLS)).alias("worst_fit"),
            )
            .collect()
        )
        means = {cluster.segment: cluster.mean for cluster in clusters}
        # Reseed an empty cluster with a point that is farthest from its own cluster's centroid.
        farthest_points = sorted(cluster.worst_fit for cluster in clusters)
        centroids = [
            means.get(segment)
            or (farthest_points.pop()[1:] if farthest_points else centroid)
            for segment, centroid in enumerate(centroids)
        ]
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        if previous_cost - cost <= tolerance * cost:
            return centroids
    raise ArithmeticError(f"the segments did not settle in {max_passes} passes")


def learner_segments(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Cluster users into five segments and write their sizes and mean shares to `segments`."""
    shares = materialize(compute_tool_shares(Platform(spark, source).log))
    store = Store(spark, target)
    segmented = store.publish(
        "learner_segments", _assign_segments(shares, fit_centres(shares)).drop("cost")
    )
    summary = segmented.groupBy("segment").agg(
        count("*").alias("users"), *(avg(name).alias(name) for name in TOOLS)
    )
    store.mart("segments").replace(summary)
    return segmented
