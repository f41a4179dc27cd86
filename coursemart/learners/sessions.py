"""Sessionization of user events by inactivity gap, and within-session metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dense_rank,
    expr,
    when,
)

from coursemart.defaults import SESSION_GAP
from coursemart.functions.columns import floor_div, sum_or_zero
from coursemart.functions.epochs import utc_date, utc_time, week_start
from coursemart.operators.intervals import with_span_start
from coursemart.operators.timeline import event_struct
from coursemart.plans.events import with_next_session_event, user_events
from coursemart.plans.membership import rename_member_keys
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def user_sessions(
    spark: SparkSession, source: Source, *, gap: int = SESSION_GAP
) -> DataFrame:
    """Group each user's events into sessions separated by more than `gap` seconds of inactivity.

    Events in the same `gap`-second bucket always share a session, so the log is aggregated by bucket
    before sorting. Rows per user are then bounded by the time range rather than the event volume.
    """
    course_id = when(col("course_id") > 0, col("course_id")).alias("course_id")
    event = event_struct("component")
    bucket_stats = materialize(
        rename_member_keys(user_events(Platform(spark, source).log))
        .groupBy("user_id", floor_div("timecreated", gap).alias("cell"), course_id)
        .agg(
            F.min(event).alias("entry"),
            F.max(event).alias("exit"),
            count("*").alias("events"),
        )
    )
    bucket_key = ["user_id", "cell"]
    session_key = ["user_id", "session_number"]
    bucket_intervals = bucket_stats.groupBy(*bucket_key).agg(
        F.min("entry.timecreated").alias("start"),
        F.max("exit.timecreated").alias("end"),
    )
    session_number = dense_rank().over(
        Window.partitionBy("user_id").orderBy("span_start")
    )
    session_lookup = with_span_start(bucket_intervals, ["user_id"], gap).select(
        *bucket_key, session_number.alias("session_number")
    )
    sessions = (
        bucket_stats.join(session_lookup, bucket_key)
        .groupBy(*session_key)
        .agg(
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
            F.sum("events").alias("events"),
            count_distinct("course_id").alias("courses"),
        )
    )
    return sessions.select(
        *session_key,
        utc_time("entry.timecreated").alias("started"),
        utc_time("exit.timecreated").alias("ended"),
        "events",
        "courses",
        col("entry.component").alias("entry_component"),
        col("exit.component").alias("exit_component"),
    )


def study_time(
    spark: SparkSession, source: Source, *, gap: int = SESSION_GAP
) -> DataFrame:
    """Estimate study time per user, course and week from the intervals between events.

    An interval of up to `gap` seconds is attributed to the course of the preceding event. A longer
    interval ends the session and is not counted.
    """
    events_with_next = with_next_session_event(
        user_events(Platform(spark, source).log), gap
    )
    return (
        rename_member_keys(events_with_next)
        .filter("course_id > 0")
        .groupBy(
            "user_id",
            "course_id",
            utc_date(week_start("timecreated")).alias("week_start"),
        )
        .agg(sum_or_zero("seconds").alias("seconds"), count("*").alias("events"))
    )


def component_transitions(
    spark: SparkSession, source: Source, *, gap: int = SESSION_GAP
) -> DataFrame:
    """Compute counts and probabilities of component transitions within a session."""
    events = user_events(Platform(spark, source).log).filter("component IS NOT NULL")
    transitions = (
        with_next_session_event(events, gap, "component")
        .filter("next IS NOT NULL")
        .groupBy(
            expr("component AS from_component"), expr("next.component AS to_component")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("userid").alias("users"),
            avg("seconds").alias("mean_seconds"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_component"))
    return transitions.select(
        "from_component",
        "to_component",
        "transitions",
        "users",
        (col("transitions") / outgoing_total).alias("probability"),
        "mean_seconds",
    )
