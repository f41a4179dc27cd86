"""Course enrolment, first access and participation metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lead,
    least,
    lit,
    when,
)

from coursemart.defaults import WINDOW_DAYS, resolve_reporting_date
from coursemart.functions.columns import or_zero
from coursemart.functions.epochs import (
    DAY,
    from_epoch_day,
    utc_midnight_seconds,
    utc_time,
)
from coursemart.operators.intervals import merge_intervals, open_end
from coursemart.operators.joins import join_totals, aggregate_after_join
from coursemart.operators.running import value_counts
from coursemart.plans.counters import filter_course_activity, filter_recent
from coursemart.plans.membership import (
    MEMBER_KEY,
    rename_member_keys,
    get_course_enrolments,
    get_course_students,
)
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def course_participation(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Compute the share of each course's students who read or wrote in each month of the window."""
    as_of = resolve_reporting_date(as_of)
    platform = Platform(spark, source)
    students = get_course_students(platform)
    user_activity = (
        rename_member_keys(
            filter_course_activity(filter_recent(platform.monthly, as_of))
        )
        .groupBy(*MEMBER_KEY, "timeend")
        .agg(
            expr("bool_or(statsreads > 0) AS read"),
            expr("bool_or(statswrites > 0) AS wrote"),
        )
    )
    monthly_counts = (
        user_activity.join(
            students.withColumn("student", lit(True)), MEMBER_KEY, "left"
        )
        .groupBy("course_id", "timeend")
        .agg(
            expr("count_if(student AND read) AS readers"),
            expr("count_if(student AND wrote) AS writers"),
            expr("count_if(student AND (read OR wrote)) AS active_students"),
        )
    )
    course_sizes = students.groupBy("course_id").agg(count("*").alias("students"))
    return monthly_counts.join(course_sizes, "course_id").select(
        col("course_id").alias("courseid"),
        utc_time("timeend").alias("timeend"),
        "students",
        "readers",
        "writers",
        "active_students",
        expr("active_students / students AS participation"),
    )


def daily_enrolment_headcount(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the users with an active enrolment in each course at 00:00 UTC of each recent day.

    To avoid exploding enrolments into daily rows, intervals are merged per user and course. The
    headcount is a running sum of +1 at each interval start and -1 at each end.
    """
    as_of = resolve_reporting_date(as_of)
    last_day = utc_midnight_seconds(as_of) // DAY
    intervals = (
        get_course_enrolments(Platform(spark, source))
        .filter("status = 0")
        .select(
            *MEMBER_KEY,
            greatest(ceil(col("timestart") / DAY), lit(last_day - days + 1)).alias(
                "start"
            ),
            least(ceil(open_end("timeend") / DAY), lit(last_day + 1)).alias("end"),
        )
        .filter("start < end")
        .distinct()
    )
    window = Window.partitionBy("course_id").orderBy("day")
    headcounts = (
        merge_intervals(intervals, MEMBER_KEY)
        .selectExpr("course_id", "explode(map(start, 1, end, -1)) AS (day, step)")
        .groupBy("course_id", "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"headcount": F.sum("step").over(window), "until": lead("day").over(window)}
        )
    )
    return (
        headcounts.filter("headcount > 0")
        .selectExpr(
            "course_id", "explode(sequence(day, until - 1)) AS day", "headcount"
        )
        .withColumn("day", from_epoch_day("day"))
    )


def first_access_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Count the enrolled users who accessed each course and measure their time to first access.

    Delays are measured from the enrolment start. The median and 90th percentile are exact and are
    derived from counts per delay, so a skewed course (e.g. one with a third of all users) is not
    sorted in a single task.
    """
    platform = Platform(spark, source)
    starts = materialize(
        get_course_enrolments(platform)
        .filter("user_id > 0 AND timestart > 0")
        .groupBy(*MEMBER_KEY)
        .agg(F.min("timestart").alias("start"))
    )
    visits = (
        rename_member_keys(platform.log)
        .join(starts, MEMBER_KEY)
        .filter("timecreated >= start")
    )
    min_delay = expr("min(timecreated - start) AS delay")
    delays = materialize(aggregate_after_join(visits, MEMBER_KEY, min_delay))
    started_counts = delays.groupBy("course_id").agg(count("*").alias("started"))

    def percentile(percent: int) -> Column:
        reaches_rank = (col("below") + col("equal")) * 100 >= col("started") * percent
        return F.min(when(reaches_rank, col("delay")))

    delay_percentiles = (
        join_totals(
            value_counts(delays, ["course_id"], "delay", DAY),
            started_counts,
            "course_id",
        )
        .groupBy("course_id", "started")
        .agg(percentile(50).alias("median_delay"), percentile(90).alias("p90_delay"))
    )
    enrolled_counts = starts.groupBy("course_id").agg(count("*").alias("enrolled"))
    return enrolled_counts.join(delay_percentiles, "course_id", "left").withColumn(
        "started", or_zero("started")
    )
