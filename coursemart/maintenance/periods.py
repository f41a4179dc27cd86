"""Weekly and monthly aggregate tables, maintained incrementally by period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, create_map, explode, expr, lit, when

from coursemart.defaults import WINDOW_DAYS, resolve_reporting_date
from coursemart.functions.epochs import (
    DAY,
    utc_midnight_seconds,
    month_end,
    utc_date,
    week_end,
)
from coursemart.marts.activity import MEASURES, activity_totals
from coursemart.plans.counters import GRAINS, PERIOD_KEY, both_grains
from coursemart.plans.events import course_events, read_write_counts
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store

_RUNNING = "running"


class ActivityWindow:
    """Persisted activity totals over a rolling window.

    Periods that are closed at load time are partitioned by closing date and stay immutable until
    they expire. Open periods share one partition, which every load overwrites.
    """

    def __init__(self, store: Store, days: int = WINDOW_DAYS) -> None:
        closing_date = expr("date_add(CAST(timeend - INTERVAL 1 SECOND AS date), 1)")
        partition_key = when(
            closing_date <= col("loaded_as_of"), closing_date.cast("string")
        ).otherwise(_RUNNING)
        self.table = store.table("activity_window", partition=partition_key)
        self._days = days

    def advance(self, counters: DataFrame, as_of: date) -> None:
        """Load periods after the latest closed partition and drop expired ones in a single step."""
        closed_dates = [
            date.fromisoformat(day)
            for day in self.table.partitions()
            if day != _RUNNING
        ]
        if closed_dates:
            counters = counters.filter(
                col("timeend") > utc_midnight_seconds(max(closed_dates))
            )
        new_totals_df = activity_totals(counters, as_of, self._days).select(
            *PERIOD_KEY, *MEASURES, lit(as_of).alias("loaded_as_of")
        )
        expired_partitions = [
            str(day)
            for day in closed_dates
            if day <= as_of - timedelta(days=self._days)
        ]
        self.table.replace(new_totals_df, partitions=[*expired_partitions, _RUNNING])


def activity_window_advance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Advance the stored 180-day totals to `as_of` without rewriting retained closed periods.

    If the table does not exist, it is first backfilled with periods that ended by the last day of
    the previous month. Expired periods are dropped from the table immediately;
    `Table.retired_folders` lists their files.
    """
    as_of = resolve_reporting_date(as_of)
    counters_df = both_grains(Platform(spark, source))
    window = ActivityWindow(Store(spark, target))
    if not window.table.exists():
        prev_month_end = as_of - timedelta(days=as_of.day)
        window.advance(
            counters_df.filter(col("timeend") <= utc_midnight_seconds(prev_month_end)),
            prev_month_end,
        )
    window.advance(counters_df, as_of)
    return window.table.read()


def counters_from_log(log: DataFrame) -> DataFrame:
    """Count weekly and monthly reads and writes per user and course in a single log scan."""
    period_ends = create_map(
        lit("weekly"), week_end("timecreated"), lit("monthly"), month_end("timecreated")
    )
    return (
        course_events(log)
        .select(
            "courseid",
            "userid",
            "crud",
            explode(period_ends).alias("type_stat", "timeend"),
        )
        .groupBy("type_stat", "courseid", "userid", "timeend")
        .agg(*read_write_counts())
    )


def rebuild_user_stats(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    ending: date | None = None,
) -> DataFrame:
    """Recompute per-user counters from the raw log to backfill periods that the platform missed.

    With `ending`, only the week or month that ends on that date is read and replaced.
    """
    partition_key = concat_ws("-", "type_stat", utc_date("timeend").cast("string"))
    table = Store(spark, target).table("user_counters", partition=partition_key)
    log_df = Platform(spark, source).log
    if ending is None:
        table.replace(counters_from_log(log_df))
    else:
        period_end = utc_midnight_seconds(ending)
        lookback_df = log_df.filter(
            col("timecreated").between(period_end - 31 * DAY, period_end - 1)
        )
        counters_df = counters_from_log(lookback_df).filter(
            col("timeend") == period_end
        )
        table.replace(counters_df, partitions=[f"{grain}-{ending}" for grain in GRAINS])
    return table.read()
