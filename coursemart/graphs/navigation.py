"""Navigation graph of course activities, built from the user clickstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from coursemart.defaults import SESSION_GAP
from coursemart.functions.codes import CONTEXT_LEVELS
from coursemart.functions.columns import or_zero
from coursemart.operators.networks import pagerank
from coursemart.plans.events import with_next_session_event, user_events
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def activity_pagerank(
    spark: SparkSession, source: Source, *, passes: int = 20
) -> DataFrame:
    """Compute the PageRank of each course activity in the navigation graph.

    Edges are weighted by the number of transitions from one activity to another within a session.
    """
    visits = (
        user_events(Platform(spark, source).log)
        .filter(col("contextlevel") == CONTEXT_LEVELS["activity"])
        .selectExpr("id", "timecreated", "userid", "contextinstanceid AS source")
        .filter("source IS NOT NULL")
    )
    # Visits not followed by a different activity get a null target, keeping the node in the graph.
    transitions = materialize(
        with_next_session_event(visits, SESSION_GAP, "source")
        .groupBy("source", expr("nullif(next.source, source) AS target"))
        .agg(count("*").alias("weight"))
    )
    edges = transitions.filter("target IS NOT NULL")
    in_weights = edges.groupBy(col("target").alias("id")).agg(
        F.sum("weight").alias("arrivals")
    )
    return (
        pagerank(transitions.selectExpr("source AS id").distinct(), edges, passes)
        .join(in_weights, "id", "left")
        .select(
            col("id").alias("activity_id"),
            "score",
            or_zero("arrivals").alias("arrivals"),
        )
    )
