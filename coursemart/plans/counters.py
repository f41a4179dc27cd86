"""The platform's weekly and monthly counters of reads and writes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
)

from coursemart.defaults import WINDOW_DAYS
from coursemart.functions.columns import sum_or_zero
from coursemart.functions.epochs import (
    WEEK,
    utc_midnight_seconds,
    utc_date,
    week_end,
    window_start,
)
from coursemart.sources.platform import Platform

GRAINS = ("monthly", "weekly")

# Grouping key of the activity totals.
PERIOD_KEY = ["type_stat", "courseid", "timeend", "stattype"]


def with_grain(counters: DataFrame, grain: str) -> DataFrame:
    """Add a `type_stat` column holding the grain, 'weekly' or 'monthly'."""
    return counters.withColumn("type_stat", lit(grain))


def both_grains(platform: Platform) -> DataFrame:
    """Union the monthly and weekly counters. Summing across grains would double-count activity."""
    monthly = with_grain(platform.monthly, "monthly")
    return monthly.unionByName(with_grain(platform.weekly, "weekly"))


def filter_recent(
    counters: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Keep counters whose period ends after the window start, including periods in progress."""
    return counters.filter(col("timeend") > window_start(as_of, days))


def filter_course_activity(counters: DataFrame) -> DataFrame:
    """Keep course activity counters, excluding logins."""
    return counters.filter("stattype = 'activity'")


def aggregate_period_totals(counters: DataFrame) -> DataFrame:
    """Aggregate counters by grain, course, period and type.

    `total_users` counts rows with a non-null user, so duplicate counters are counted twice.
    """
    return counters.groupBy(*PERIOD_KEY).agg(
        count("userid").alias("total_users"),
        F.sum("statsreads").alias("statsreads"),
        F.sum("statswrites").alias("statswrites"),
    )


def aggregate_weekly_reads(
    weekly: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Build a `reads` map from week end to read count for each `courseid`, between two Mondays.

    A counter is assigned to the first week that ends at or after its `timeend`. The map has at
    most one entry per week and omits weeks without counters.
    """
    in_range = col("timeend").between(
        utc_midnight_seconds(first_monday) - WEEK + 1, utc_midnight_seconds(last_monday)
    )
    return (
        filter_course_activity(weekly)
        .filter(in_range & col("courseid").isNotNull())
        .groupBy("courseid", utc_date(week_end(col("timeend") - 1)).alias("week_end"))
        .agg(sum_or_zero("statsreads").alias("reads"))
        .groupBy("courseid")
        .agg(map_from_entries(collect_list(struct("week_end", "reads"))).alias("reads"))
    )
