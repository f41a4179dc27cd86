"""Event marts for the video-conference module.

`conference_events` has the nine reporting columns and no key. The other marts also store the log
id, so incremental loads can skip existing events. Every load redacts erased accounts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coursemart.defaults import CAMPUS_ZONE
from coursemart.functions.codes import CONFERENCE_COMPONENT
from coursemart.functions.epochs import (
    format_timestamp,
    local_time,
    utc_midnight_seconds,
    utc_time,
)
from coursemart.operators.appends import append_new_rows, multiset_difference
from coursemart.operators.layout import Layout
from coursemart.plans.erasure import apply_erasures
from coursemart.plans.events import component_log, to_mart_events
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store, Target

EVENTS = "conference_events"
KEYED_EVENTS = "keyed_conference_events"
LIVE_EVENTS = "live_conference_events"
FED_EVENTS = "fed_conference_events"
ERASABLE_EVENTS = "erasable_conference_events"
EVENT_MARTS = (EVENTS, KEYED_EVENTS, LIVE_EVENTS, FED_EVENTS, ERASABLE_EVENTS)
EVENT_LAYOUT = Layout()


def event_rows(platform: Platform, zone: str) -> DataFrame:
    """Build the rows of the keyless event mart in its storage schema."""
    return EVENT_LAYOUT.apply(
        to_mart_events(component_log(platform.log), zone).drop("id")
    )


def component_events(
    spark: SparkSession,
    source: Source,
    *,
    component: str = CONFERENCE_COMPONENT,
    zone: str = "UTC",
) -> DataFrame:
    """Return a component's events with readable timestamps and contexts, without storing them."""
    return to_mart_events(component_log(Platform(spark, source).log, component), zone)


def conference_events(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    zone: str = "UTC",
    only_missing: bool = False,
) -> DataFrame:
    """Append all conference events in the log to the keyless event mart.

    Not idempotent by default: a second run duplicates every event. With `only_missing`, only the
    multiset difference between the log and the mart is appended.
    """
    store = Store(spark, target)
    events_df = apply_erasures(store, event_rows(Platform(spark, source), zone))
    mart = store.event_mart(EVENTS, col("time"))
    if only_missing and mart.exists():
        events_df = multiset_difference(events_df, apply_erasures(store, mart.read()))
    mart.append(events_df)
    return mart.read()


def load_new_events(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    before: date | None = None,
) -> DataFrame:
    """Append conference events missing from the keyed mart, including late-arriving events.

    The load is idempotent, even after an interrupted run. `before` restricts it to events created
    before that date.
    """
    log_df = component_log(Platform(spark, source).log)
    if before:
        log_df = log_df.filter(col("timecreated") < utc_midnight_seconds(before))
    store = Store(spark, target)
    mart = store.event_mart(KEYED_EVENTS, col("time"))
    append_new_rows(mart, apply_erasures(store, to_mart_events(log_df)), "id")
    return mart.read()


def append_new_events(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    history_before: date = date(2024, 4, 1),
) -> DataFrame:
    """Populate the keyed event mart in three loads: historical backfill, full log and catch-up.

    The first gives a long backfill a point to resume from. The last re-reads the source and
    appends only the events logged during the first two.
    """
    target = Store(spark, target).target
    load_new_events(spark, source, target, before=history_before)
    load_new_events(spark, source, target)
    return load_new_events(spark, source, target)


def conference_events_local_time(
    spark: SparkSession, source: Source, *, zone: str = CAMPUS_ZONE
) -> DataFrame:
    """Return conference events with their UTC time and their local time and date in `zone`."""
    local_ts = local_time("timecreated", zone)
    return component_log(Platform(spark, source).log).select(
        "id",
        utc_time("timecreated").alias("time_utc"),
        local_ts.alias("time"),
        format_timestamp(local_ts).alias("time_text"),
        local_ts.cast("date").alias("local_date"),
        "action",
        col("courseid").alias("course_id"),
        col("userid").alias("user_id"),
    )
