"""Streaming sessionization of user events into course visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr
from pyspark.sql.streaming import StreamingQuery

from coursemart.defaults import SESSION_GAP
from coursemart.functions.codes import is_write
from coursemart.functions.columns import floor_div
from coursemart.functions.epochs import utc_date, utc_time
from coursemart.operators.intervals import with_span_start
from coursemart.operators.joins import join_totals, stack
from coursemart.operators.merges import replace_keys
from coursemart.plans.events import course_events
from coursemart.plans.membership import MEMBER_KEY, rename_member_keys
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import staged
from coursemart.sources.store import Store
from coursemart.streaming.runner import PERIOD, Backfill, FileStreamSource

VISITS = "live_course_visits"

_COLUMNS = ("id", "timecreated", "courseid", "userid", "crud")


def _get_changed_visits(
    events: DataFrame, stored_visits: DataFrame | None, gap: int
) -> DataFrame:
    """Return visits containing these events, with superseded visits' end times in `replaces`."""
    partial_visits = events.groupBy(
        *MEMBER_KEY, floor_div("timecreated", gap).alias("cell")
    ).agg(
        F.min("timecreated").alias("start"),
        F.max("timecreated").alias("end"),
        count("*").alias("events"),
        count_if(is_write()).alias("writes"),
    )
    if stored_visits is not None:
        time_bounds = events.groupBy(*MEMBER_KEY).agg(
            (F.min("timecreated") - gap).alias("since"),
            (F.max("timecreated") + gap).alias("until"),
        )
        candidate_visits = join_totals(stored_visits, time_bounds, MEMBER_KEY).filter(
            "end >= since AND start <= until"
        )
        partial_visits = stack(
            [partial_visits, candidate_visits.select(stored_visits.columns)]
        )
    return (
        with_span_start(partial_visits, MEMBER_KEY, gap)
        .groupBy(*MEMBER_KEY, col("span_start").alias("start"))
        .agg(
            F.max("end").alias("end"),
            F.sum("events").alias("events"),
            F.sum("writes").alias("writes"),
            expr("collect_list(if(cell IS NULL, end, NULL)) AS replaces"),
            count("cell").alias("new_pieces"),
        )
        .filter("new_pieces > 0")
        .drop("new_pieces")
    )


def follow_course_visits(
    feed: FileStreamSource, store: Store, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Maintain `live_course_visits`, merging two visits when a late event bridges their gap.

    Spark finalizes session windows at the watermark, so the stored visits serve as the state
    instead, partitioned by end time. Each batch merges only the visits for its own users and
    courses, and rewrites only the partitions in which a visit changes.
    """
    table = store.table(VISITS, partition=feed.period_of(utc_date("end")))

    def upsert_visits(events: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        stored_visits = None
        if table.exists():
            min_partition_expr = feed.period_of(
                utc_date(F.min("timecreated") - gap)
            ).cast("string")
            min_partition, max_start = events.agg(
                min_partition_expr, F.max("timecreated") + gap
            ).first()
            if min_partition is None:
                return
            partitions = [
                value
                for value in table.partitions()
                if _parse_date_parts(value) >= _parse_date_parts(min_partition)
            ]
            # Visit length is unbounded, so read all later partitions and skip files by statistics.
            stored_visits = table.read(partitions).filter(col("start") <= max_start)
        with staged(_get_changed_visits(events, stored_visits, gap)) as updates:
            replaced_keys = updates.select(
                *MEMBER_KEY, explode("replaces").alias("end")
            )
            replace_keys(table, replaced_keys, updates.drop("replaces"), batch_id)

    events = rename_member_keys(course_events(feed.read_log(store, _COLUMNS))).drop(
        "id"
    )
    return feed.for_each_batch(events, store, VISITS, upsert_visits)


def _parse_date_parts(partition_value: str) -> list[int]:
    """Return [year, month, day], which sorts correctly even for signed or extended years."""
    return [int(part) for part in partition_value.rsplit("-", 2)]


def stream_course_visits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: str = PERIOD
) -> DataFrame:
    """Replay the log as a stream and return the visits for each user and course."""
    log = Platform(spark, source).log
    store = Store(spark, target)
    Backfill(store, VISITS, log.select(*_COLUMNS)).replay(follow_course_visits, period)
    visits = store.table(VISITS).read()
    return visits.select(
        "user_id",
        "course_id",
        utc_time("start").alias("started"),
        utc_time("end").alias("ended"),
        "events",
        "writes",
    )
