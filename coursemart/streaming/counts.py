"""Streaming aggregations of weekly course activity and failed logins.

Both compute exact distinct user counts. A set of users per key would grow without bound, so state
is stored as one row per key and user. Each batch is reduced to that grain before any shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from coursemart.functions.codes import is_failed_login
from coursemart.functions.columns import floor_div, positive_id_or_null, sum_or_zero
from coursemart.functions.epochs import utc_time, week_end
from coursemart.operators.joins import join_totals, aggregate_after_join, stack
from coursemart.operators.merges import (
    apply_count_deltas,
    replace_keys,
    read_affected_partitions,
)
from coursemart.plans.events import course_events, read_write_counts
from coursemart.plans.hierarchy import course_names
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize, staged
from coursemart.sources.store import Store
from coursemart.streaming.runner import PERIOD, Backfill, FileStreamSource

COURSE_WEEKS = "live_course_weeks"
LOGIN_ALERTS = "failed_login_alerts"

# Minimum failures per window to trigger an alert. Windows slide by half their duration.
ALERT_FAILURE_THRESHOLD = 10
ALERT_WINDOW_SECONDS = 600

_ACTIVITY_COLUMNS = ("id", "timecreated", "courseid", "userid", "crud")
_LOGIN_COLUMNS = ("id", "timecreated", "action", "target", "ip", "userid")
_WEEK_KEY = ["courseid", "timeend"]
_WEEK_COUNT_COLUMNS = ["users", "statsreads", "statswrites"]
_WINDOW_KEY = ["ip", "window_start"]


def _load_course_names(platform: Platform) -> DataFrame:
    return course_names(platform.courses, platform.categories).drop("main_category")


def follow_course_activity(
    feed: FileStreamSource, store: Store, platform: Platform
) -> StreamingQuery:
    """Update `live_course_weeks`, partitioned by week, from incoming log files.

    Weeks updated by a batch get the course names loaded at query start. Users new to a course and
    week are appended to `live_course_week_users`, and only they increment its user count.
    """
    names_df = materialize(_load_course_names(platform))
    weeks_table = store.table(COURSE_WEEKS, partition=col("timeend").cast("date"))
    users_table = store.ledger("live_course_week_users", col("timeend"))
    key = [*_WEEK_KEY, "userid"]

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        seen_df = (
            users_table.read(users_table.months_of(events_df))
            if users_table.exists()
            else events_df.select(key).limit(0)
        )
        user_counts_df = (
            events_df.groupBy(*key)
            .agg(*read_write_counts())
            .join(seen_df.withColumn("users", lit(0)), key, "left")
            .fillna({"users": 1})
        )
        with staged(user_counts_df) as deltas_df:
            # Commit counts first: once users are stored, a replay no longer counts them as new.
            if not weeks_table.has_batch(batch_id):
                existing_df, affected_partitions = read_affected_partitions(
                    weeks_table, deltas_df
                )
                sum_exprs = (
                    sum_or_zero(name).alias(name) for name in _WEEK_COUNT_COLUMNS
                )
                totals_df = (
                    stack([existing_df, deltas_df]).groupBy(*_WEEK_KEY).agg(*sum_exprs)
                )
                enriched_df = totals_df.join(names_df, "courseid", "left")
                weeks_table.replace(
                    enriched_df, partitions=affected_partitions, batch_id=batch_id
                )
            users_table.append(deltas_df.filter("users = 1").select(key))

    events_df = course_events(feed.read_log(store, _ACTIVITY_COLUMNS)).select(
        "courseid", utc_time(week_end("timecreated")).alias("timeend"), "userid", "crud"
    )
    return feed.for_each_batch(events_df, store, COURSE_WEEKS, process_batch)


def stream_course_activity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the log into weekly user, read and write counts per course, and return them."""
    platform = Platform(spark, source)
    store = Store(spark, target)
    backfill = Backfill(store, COURSE_WEEKS, platform.log.select(*_ACTIVITY_COLUMNS))
    backfill.replay(partial(follow_course_activity, platform=platform))
    totals_df = (
        store.table(COURSE_WEEKS).read().select(*_WEEK_KEY, *_WEEK_COUNT_COLUMNS)
    )
    return totals_df.join(_load_course_names(platform), "courseid", "left")


def follow_failed_logins(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Upsert a row into `failed_login_alerts` per IP address and window that reaches the threshold.

    `failed_login_counts` holds failure counts per IP address, window and account, including those
    below the threshold.
    """
    counts_table = store.table(
        "failed_login_counts", partition=feed.period_of("window_start")
    )
    alerts_table = store.table(LOGIN_ALERTS, partition=feed.period_of("window_start"))

    def process_batch(failures_df: DataFrame, batch_id: int) -> None:
        deltas_df = failures_df.groupBy(failures_df.columns).agg(
            count("*").alias("failures")
        )
        apply_count_deltas(counts_table, deltas_df, batch_id, failures_df.columns)
        counts_df, _ = read_affected_partitions(counts_table, failures_df)
        affected_df = join_totals(
            counts_df,
            failures_df.select(_WINDOW_KEY).distinct(),
            _WINDOW_KEY,
            "left_semi",
        )
        agg_exprs = F.sum("failures").alias("failures"), count("account").alias(
            "accounts"
        )
        alerts_df = aggregate_after_join(affected_df, _WINDOW_KEY, *agg_exprs).filter(
            col("failures") >= ALERT_FAILURE_THRESHOLD
        )
        with staged(alerts_df) as staged_df:
            replace_keys(alerts_table, staged_df.select(_WINDOW_KEY), staged_df)

    slide_seconds = ALERT_WINDOW_SECONDS // 2
    latest_start = floor_div("timecreated", slide_seconds) * slide_seconds
    window_starts = array(
        utc_time(latest_start - slide_seconds), utc_time(latest_start)
    )
    failures_df = (
        feed.read_log(store, _LOGIN_COLUMNS)
        .filter(is_failed_login() & col("ip").isNotNull())
        .select(
            "ip",
            explode(window_starts).alias("window_start"),
            positive_id_or_null("userid").alias("account"),
        )
    )
    return feed.for_each_batch(failures_df, store, LOGIN_ALERTS, process_batch)


def stream_failed_login_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: str = PERIOD
) -> DataFrame:
    """Stream the log into alerts for IP addresses with ten or more failed logins in ten minutes."""
    log_df = Platform(spark, source).log
    store = Store(spark, target)
    backfill = Backfill(
        store, LOGIN_ALERTS, log_df.filter(is_failed_login()).select(*_LOGIN_COLUMNS)
    )
    backfill.replay(follow_failed_logins, period)
    return store.table(LOGIN_ALERTS).read()
