"""Streaming jobs for conference room occupancy and for matching page views to room joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from coursemart.functions.codes import is_action, is_view_of
from coursemart.functions.columns import floor_div, positive_id_or_null
from coursemart.functions.epochs import utc_date, utc_time
from coursemart.operators.joins import join_totals, aggregate_after_join
from coursemart.operators.merges import replace_keys, read_affected_partitions
from coursemart.operators.timeline import event_struct
from coursemart.plans.events import component_log, room_events, user_events
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import staged
from coursemart.sources.store import Store
from coursemart.sources.tables import RANGE_BYTES
from coursemart.streaming.runner import PERIOD, Backfill, FileStreamSource

ROOMS = "live_rooms"
VIEWS = "live_room_views"

# A join event matches a view of the room's page if it follows within this many seconds.
JOIN_WINDOW_SECONDS = 600

_COLUMNS = (
    "id",
    "timecreated",
    "component",
    "contextinstanceid",
    "action",
    "target",
    "userid",
)
_VISITOR_KEY = ["room_id", "userid"]


def _create_backfill(store: Store, name: str, source: Source) -> Backfill:
    return Backfill(
        store, name, component_log(Platform(store.spark, source).log).select(*_COLUMNS)
    )


def _occupancy(marks: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute occupancy per room in the batch. `marks` is joined once, splitting skewed rooms."""
    last_resets = (
        marks.groupBy("room_id")
        .agg(F.max("emptied").alias("since"))
        .join(batch.select("room_id").distinct(), "room_id", "left_semi")
    )
    is_present = expr(
        "userid > 0 AND latest.action = 'joined' AND (since IS NULL OR latest > since)"
    )
    return aggregate_after_join(
        join_totals(marks, last_resets, "room_id"),
        ["room_id"],
        count_if(is_present).alias("present"),
        count_if(expr("userid > 0 AND joined")).alias("visitors"),
        F.max("latest").alias("latest"),
    )


def follow_room_occupancy(
    feed: FileStreamSource, store: Store, range_bytes: int = RANGE_BYTES
) -> StreamingQuery:
    """Maintain one row per room in `live_rooms`, handling out-of-order events.

    The state table `live_room_marks` holds each user's latest join or leave per room, with the
    room's other events under a null user. Both tables are range-partitioned by room, and a batch
    recomputes only the rooms it contains. State is merged with max, so replays are idempotent.
    """
    rooms = store.ranged_table(ROOMS, "room_id", range_bytes)
    marks = store.ranged_table("live_room_marks", "room_id", range_bytes)

    def update_rooms(batch: DataFrame, batch_id: int) -> None:
        if rooms.has_batch(batch_id):
            return
        existing_marks, partitions = read_affected_partitions(marks, batch)
        max_exprs = (
            F.max(name).alias(name) for name in ("latest", "emptied", "joined")
        )
        marks.replace(
            existing_marks.unionByName(batch).groupBy(*_VISITOR_KEY).agg(*max_exprs),
            partitions=partitions,
        )
        merged_marks, _ = read_affected_partitions(marks, batch)
        with staged(_occupancy(merged_marks, batch)) as updates:
            replace_keys(rooms, updates.select("room_id"), updates, batch_id)

    is_reset = is_action("created", "ended")
    events = (
        room_events(feed.read_log(store, _COLUMNS))
        .filter(is_reset | is_action("joined", "left"))
        .select(
            "room_id",
            when(~is_reset, positive_id_or_null("userid")).alias("userid"),
            event_struct("action").alias("latest"),
            when(is_reset, event_struct("action")).alias("emptied"),
            is_action("joined").alias("joined"),
        )
    )
    return feed.for_each_batch(events, store, ROOMS, update_rooms)


def stream_room_occupancy(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the log as a stream and return the current occupancy of each conference room."""
    store = Store(spark, target)
    _create_backfill(store, ROOMS, source).replay(follow_room_occupancy)
    rooms = store.table(ROOMS).read()
    return rooms.select(
        "room_id",
        "present",
        "visitors",
        col("latest.action").alias("last_action"),
        utc_time("latest.timecreated").alias("last_event"),
    )


def _deduplicate_joins(joins: DataFrame) -> DataFrame:
    return joins.groupBy(*_VISITOR_KEY, "timecreated").agg(F.min("id").alias("id"))


def _match_views_to_joins(views: DataFrame, joins: DataFrame) -> DataFrame:
    """Add a `join` column to each view: the user's first join of that room within the window.

    Candidate joins are collected into one array per room, user and time bucket, with at most one
    per second. Each view searches a single array, which avoids a many-to-many join.
    """
    time_bucket = floor_div("timecreated", JOIN_WINDOW_SECONDS)
    candidate_joins = (
        _deduplicate_joins(joins)
        .withColumn("cell", explode(array(time_bucket - 1, time_bucket)))
        .groupBy(*_VISITOR_KEY, "cell")
        .agg(collect_list(event_struct()).alias("nearby"))
    )
    joins_in_window = F.filter(
        "nearby",
        lambda join: (join.timecreated - col("timecreated")).between(
            0, JOIN_WINDOW_SECONDS
        ),
    )
    return join_totals(
        views.withColumn("cell", time_bucket),
        candidate_joins,
        [*_VISITOR_KEY, "cell"],
        "left",
    ).select(*views.columns, array_min(joins_in_window).alias("join"))


def follow_room_views(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Upsert every room page view into `live_room_views`, with its matching join event if any.

    A stream-stream outer join would need a watermark and drop late rows, so join events are
    appended to `live_room_joins`. Each batch matches new views to the same visitors' stored joins,
    and new joins to stored views. Only partitions with a new view or earlier match are rewritten.
    """
    views = store.table(VIEWS, partition=feed.period_of(utc_date("timecreated")))
    joins = store.ledger("live_room_joins", utc_date("timecreated"))

    def shift_timestamps(events: DataFrame, *offsets_seconds: int) -> DataFrame:
        timestamps = array(*(col("timecreated") + offset for offset in offsets_seconds))
        return events.select(explode(timestamps).alias("timecreated"))

    def upsert_views(events: DataFrame, batch_id: int) -> None:
        if views.has_batch(batch_id):
            return
        new_joins = events.filter("joined").drop("joined")
        new_views = events.filter("NOT joined").drop("joined")
        # A replayed batch may append duplicate join events, which do not affect the matches.
        joins.append(new_joins)
        stored_joins = joins.read(
            joins.months_of(shift_timestamps(new_views, 0, JOIN_WINDOW_SECONDS))
        )
        candidate_joins = join_totals(
            stored_joins,
            new_views.select(_VISITOR_KEY).distinct(),
            _VISITOR_KEY,
            "left_semi",
        )
        changed_views = _match_views_to_joins(new_views, candidate_joins)
        if views.exists():
            stored_views, _ = read_affected_partitions(
                views, shift_timestamps(new_joins, -JOIN_WINDOW_SECONDS, 0)
            )
            rematched = _match_views_to_joins(
                stored_views.withColumnRenamed("join", "before"), new_joins
            )
            improved_matches = rematched.filter(
                "`join` IS NOT NULL AND (before IS NULL OR `join` < before)"
            )
            changed_views = changed_views.unionByName(improved_matches.drop("before"))
        with staged(changed_views) as updates:
            replace_keys(views, updates.select("id", "timecreated"), updates, batch_id)

    events = (
        user_events(room_events(feed.read_log(store, _COLUMNS)))
        .filter(is_action("joined") | is_view_of("activity"))
        .select("id", "timecreated", *_VISITOR_KEY, is_action("joined").alias("joined"))
    )
    return feed.for_each_batch(events, store, VIEWS, upsert_views)


def stream_view_to_join(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: str = PERIOD
) -> DataFrame:
    """Replay the log as a stream and match room page views to joins, showing who did not join."""
    store = Store(spark, target)
    _create_backfill(store, VIEWS, source).replay(follow_room_views, period)
    views = store.table(VIEWS).read()
    return views.select(
        col("id").alias("view_id"),
        "room_id",
        col("userid").alias("user_id"),
        utc_time("timecreated").alias("viewed_at"),
        col("join.id").alias("join_id"),
        (col("join.timecreated") - col("timecreated")).alias("wait_seconds"),
    )
