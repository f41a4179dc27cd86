"""Entry point for running any of the streaming jobs against an input directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coursemart.marts.events import LIVE_EVENTS
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store
from coursemart.streaming import counts, enrolments, ingest, rooms, visits
from coursemart.streaming.runner import PERIOD, FileStreamSource, run_until_stopped


def follow(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    table: str,
    inbox: str,
    every: str | None = None,
    period: str = PERIOD,
) -> DataFrame:
    """Stream new files from `inbox` into a live table, and return the table when the query stops.

    Supported tables are live_conference_events, hourly_event_counts, live_course_weeks,
    failed_login_alerts, live_course_visits, live_rooms, live_room_views and live_enrolment_counts.
    If `every` sets a trigger interval, such as '1 minute', the job runs until a file named _STOP
    appears in the inbox. Otherwise it processes the files added since its last run and exits.
    """
    platform = Platform(spark, source)
    store = Store(spark, target)
    streams = {
        LIVE_EVENTS: ingest.follow_conference_events,
        ingest.HOURLY_COUNTS: ingest.follow_log_lines,
        counts.COURSE_WEEKS: partial(counts.follow_course_activity, platform=platform),
        counts.LOGIN_ALERTS: counts.follow_failed_logins,
        visits.VISITS: visits.follow_course_visits,
        rooms.ROOMS: rooms.follow_room_occupancy,
        rooms.VIEWS: rooms.follow_room_views,
        enrolments.ENROLMENT_COUNTS: partial(
            enrolments.follow_enrolment_changes, platform=platform
        ),
    }
    if table not in streams:
        raise ValueError(f"{table} is not one of {', '.join(streams)}")
    run_until_stopped(
        streams[table], FileStreamSource(inbox, every, period=period), store
    )
    sink = (
        store.ledger(table, col("time")) if table == LIVE_EVENTS else store.table(table)
    )
    return sink.read() if sink.exists() else spark.range(0).select()
