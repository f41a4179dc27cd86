"""Streaming event ingestion with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, pmod, try_subtract
from pyspark.sql.streaming import StreamingQuery

from coursemart.functions.epochs import HOUR, utc_time
from coursemart.marts.events import FED_EVENTS, LIVE_EVENTS
from coursemart.operators.appends import append_new_rows, filter_new_rows
from coursemart.operators.joins import anti_join_stored
from coursemart.operators.merges import apply_count_deltas
from coursemart.plans.erasure import apply_erasures
from coursemart.plans.events import EVENT_SOURCE_COLUMNS, component_log, to_mart_events
from coursemart.plans.log_lines import (
    LATE_THRESHOLD_SECONDS,
    LINE_SCHEMA,
    validate_lines,
    delivery_delay,
    deduplicate_events,
    get_rejected_lines,
    get_valid_events,
)
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import staged
from coursemart.sources.store import Store
from coursemart.streaming.runner import (
    PERIOD,
    Backfill,
    FileStreamSource,
    in_ascending_order,
    run_until_stopped,
)

HOURLY_COUNTS = "hourly_event_counts"


def follow_conference_events(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Append conference events from incoming log files to `live_conference_events`.

    Events already in the mart are skipped, so replaying a batch after a restart is idempotent.
    """
    mart = store.ledger(LIVE_EVENTS, col("time"))

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        append_new_rows(mart, apply_erasures(store, events_df), "id")

    events_df = to_mart_events(
        component_log(feed.read_log(store, EVENT_SOURCE_COLUMNS))
    )
    return feed.for_each_batch(events_df, store, LIVE_EVENTS, process_batch)


def stream_component_events(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the log into the live conference event mart, and return that mart."""
    log_df = component_log(Platform(spark, source).log)
    store = Store(spark, target)
    Backfill(store, LIVE_EVENTS, log_df.select(*EVENT_SOURCE_COLUMNS)).replay(
        follow_conference_events
    )
    return store.ledger(LIVE_EVENTS, col("time")).read()


def follow_shipped_events(
    feed: FileStreamSource, store: Store, platform: Platform
) -> StreamingQuery:
    """Backfill `fed_conference_events` from the log, then append new events from incoming lines.

    Events are deduplicated by id across all components: the log row takes precedence, followed by
    the first valid line. All accepted ids are therefore tracked in `fed_event_ids`. Invalid lines
    go to `fed_quarantine`.
    """
    mart = store.ledger(FED_EVENTS, col("time"))
    accepted_table = store.ledger("fed_event_ids", utc_time("received_at"))
    quarantine_table = store.ledger("fed_quarantine", utc_time("received_at"))

    def append_events(log_df: DataFrame, loaded_by: str) -> None:
        events_df = to_mart_events(component_log(log_df)).withColumn(
            "loaded_by", lit(loaded_by)
        )
        append_new_rows(mart, apply_erasures(store, events_df), "id")

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        append_new_rows(quarantine_table, get_rejected_lines(validated_df), "line_id")
        unmatched_df = anti_join_stored(
            get_valid_events(validated_df), platform.log, "id"
        )
        with staged(
            deduplicate_events(filter_new_rows(accepted_table, unmatched_df, "id"))
        ) as events_df:
            append_events(events_df, "feed")
            accepted_table.append(events_df.select("id", "received_at"))

    append_events(platform.log, "backfill")
    lines_df = validate_lines(feed.read(store, LINE_SCHEMA))
    return feed.for_each_batch(lines_df, store, FED_EVENTS, process_batch)


def live_event_feed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    inbox: str | None = None,
    every: str = "10 seconds",
) -> DataFrame:
    """Backfill a conference event mart from the log, then stream shipped log lines into it.

    The job processes files arriving in `inbox` until a file named _STOP appears there. Without an
    inbox, it replays the source's `log_lines`, delivering the first portion while the query is
    running and the rest while it is stopped. Returns the mart.
    """
    platform = Platform(spark, source)
    store = Store(spark, target)
    start_query = partial(follow_shipped_events, platform=platform)
    if inbox:
        run_until_stopped(start_query, FileStreamSource(inbox, every), store)
    else:
        backfill = Backfill(
            store, FED_EVENTS, platform.log_lines, "line_id", in_ascending_order
        )
        backfill.replay_live(start_query)
    return store.ledger(FED_EVENTS, col("time")).read()


def follow_log_lines(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Validate incoming log lines and update `hourly_event_counts` with the new events.

    Accepted events are stored in `streamed_events`, which is also used to detect duplicates no
    matter how late they arrive. Invalid lines go to `streamed_quarantine`.
    """
    accepted_table = store.ledger("streamed_events", utc_time("received_at"))
    quarantine_table = store.ledger("streamed_quarantine", utc_time("received_at"))
    counts_table = store.table(HOURLY_COUNTS, partition=feed.period_of("hour_start"))
    hour_start = utc_time(try_subtract("timecreated", pmod("timecreated", HOUR)))

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        append_new_rows(quarantine_table, get_rejected_lines(validated_df), "line_id")
        with staged(
            deduplicate_events(
                filter_new_rows(accepted_table, get_valid_events(validated_df), "id")
            )
        ) as events_df:
            deltas_df = events_df.groupBy(
                hour_start.alias("hour_start"), "component"
            ).agg(
                count("*").alias("events"),
                count_if(delivery_delay() > LATE_THRESHOLD_SECONDS).alias(
                    "late_events"
                ),
            )
            # Commit counts first: once events are stored, a replay no longer counts them as new.
            apply_count_deltas(
                counts_table, deltas_df, batch_id, ["hour_start", "component"]
            )
            accepted_table.append(events_df)

    lines_df = validate_lines(feed.read(store, LINE_SCHEMA))
    return feed.for_each_batch(lines_df, store, HOURLY_COUNTS, process_batch)


def stream_log_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: str = PERIOD,
) -> DataFrame:
    """Stream the shipped log lines into hourly counts of events and late events per component."""
    lines_df = Platform(spark, source).log_lines
    store = Store(spark, target)
    backfill = Backfill(store, HOURLY_COUNTS, lines_df, "line_id", in_ascending_order)
    backfill.replay(follow_log_lines, period)
    return store.table(HOURLY_COUNTS).read()
