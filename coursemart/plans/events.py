"""Views of the event log. Their filters are pushed down to the scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from coursemart.functions.codes import (
    CONFERENCE_COMPONENT,
    context_label,
    is_read,
    is_write,
)
from coursemart.functions.epochs import local_time
from coursemart.operators.timeline import Timeline

# The log columns required by `to_mart_events`.
EVENT_SOURCE_COLUMNS = (
    "id",
    "timecreated",
    "component",
    "eventname",
    "contextlevel",
    "action",
    "origin",
    "ip",
    "courseid",
    "userid",
)


def user_events(log: DataFrame) -> DataFrame:
    """Return events triggered by a user."""
    return log.filter("userid > 0")


def course_events(log: DataFrame) -> DataFrame:
    """Return events triggered by a user within a course."""
    return user_events(log).filter("courseid > 0")


def component_log(log: DataFrame, component: str = CONFERENCE_COMPONENT) -> DataFrame:
    """Return the events of one component, by default video conferencing.

    The match is case- and whitespace-sensitive.
    """
    return log.filter(col("component") == component)


def room_events(log: DataFrame) -> DataFrame:
    """Return conference events with a non-null `room_id`."""
    conference_events = component_log(log).withColumnRenamed(
        "contextinstanceid", "room_id"
    )
    return conference_events.filter("room_id IS NOT NULL")


def with_next_session_event(
    events: DataFrame, session_gap: int, *fields: str
) -> DataFrame:
    """Add `fields` of the user's next event in the session as `next`, and `seconds` until it."""
    with_next = (
        Timeline.of(events, "userid")
        .with_next("next", *fields, within=session_gap)
        .events
    )
    return with_next.withColumn("seconds", expr("next.timecreated - timecreated"))


def to_mart_events(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Map log rows to the event mart schema, with a local timestamp and a context label."""
    return log.select(
        "id",
        local_time("timecreated", zone).alias("time"),
        "component",
        "eventname",
        context_label("contextlevel").alias("event_context"),
        "action",
        "origin",
        col("ip").alias("ip_address"),
        col("courseid").alias("course_id"),
        col("userid").alias("user_id"),
    )


def read_write_counts() -> list[Column]:
    """Return aggregates that count reads and writes the same way as the platform's counters."""
    return [
        count_if(is_read()).alias("statsreads"),
        count_if(is_write()).alias("statswrites"),
    ]
