"""Course usage trends over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lit,
    median,
    sequence,
)

from coursemart.defaults import WINDOW_DAYS, resolve_reporting_date
from coursemart.functions.columns import or_zero, sum_or_zero
from coursemart.functions.epochs import monday_after, utc_time, window_start
from coursemart.plans.counters import filter_course_activity, aggregate_weekly_reads
from coursemart.plans.events import user_events
from coursemart.plans.membership import with_enrolment_method
from coursemart.sources.platform import Platform, Source


def course_weekly_trend(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Build a zero-filled weekly series of reads for each course active in the reporting window.

    Each row includes the week-over-week change, a four-week moving average and the running total.
    """
    as_of = resolve_reporting_date(as_of)
    first_week_end = monday_after(as_of - timedelta(days=WINDOW_DAYS))
    last_week_end = monday_after(as_of - timedelta(days=1))
    weeks = sequence(lit(first_week_end), lit(last_week_end), expr("INTERVAL 7 DAYS"))
    weekly_reads = (
        aggregate_weekly_reads(
            Platform(spark, source).weekly, first_week_end, last_week_end
        )
        .select("courseid", "reads", explode(weeks).alias("week_end"))
        .select(
            "courseid", "week_end", or_zero(expr("reads[week_end]")).alias("statsreads")
        )
    )
    course_window = Window.partitionBy("courseid").orderBy("week_end")
    return weekly_reads.withColumns(
        {
            "change": col("statsreads") - lag("statsreads").over(course_window),
            "moving_average": avg("statsreads").over(course_window.rowsBetween(-3, 0)),
            "running_reads": F.sum("statsreads").over(course_window),
        }
    )


def course_activity_outliers(
    spark: SparkSession, source: Source, *, min_weeks: int = 8, deviations: float = 5.0
) -> DataFrame:
    """Detect outliers in each course's weekly reads using the median absolute deviation (MAD).

    The median and MAD are robust to the spikes being detected, such as exams or crawler traffic.
    Both are computed exactly, since aggregation leaves only one row per course and period.
    """
    course_window = Window.partitionBy("courseid")
    residual = col("statsreads") - col("median_reads")
    mad = col("median_deviation")
    return (
        filter_course_activity(Platform(spark, source).weekly)
        .dropna(subset=["courseid", "timeend"])
        .groupBy("courseid", "timeend")
        .agg(sum_or_zero("statsreads").alias("statsreads"))
        .withColumns(
            {
                "weeks": count("*").over(course_window),
                "median_reads": median("statsreads").over(course_window),
            }
        )
        .filter(col("weeks") >= min_weeks)
        .withColumn("median_deviation", median(F.abs(residual)).over(course_window))
        .filter((mad > 0) & (F.abs(residual) > deviations * mad))
        .withColumns({"timeend": utc_time("timeend"), "score": residual / mad})
        .drop("weeks")
    )


def dormant_courses(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """List older courses with no user activity in the last `days` days as archiving candidates."""
    as_of = resolve_reporting_date(as_of)
    platform = Platform(spark, source)
    last_activity = (
        user_events(platform.log)
        .groupBy(col("courseid").alias("course_id"))
        .agg(F.max("timecreated").alias("last_used"))
    )
    enrolment_counts = (
        with_enrolment_method(
            platform.enrolments.groupBy("enrolid").count(), platform.methods
        )
        .groupBy("course_id")
        .agg(F.sum("count").alias("enrolments"))
    )
    cutoff = lit(window_start(as_of, days))
    return (
        platform.courses.filter(greatest("timecreated", "startdate", cutoff) == cutoff)
        .selectExpr("id AS course_id", "fullname AS course_name", "category")
        .join(last_activity, "course_id", "left")
        .filter(coalesce("last_used", cutoff) <= cutoff)
        .join(enrolment_counts, "course_id", "left")
        .withColumns(
            {"last_used": utc_time("last_used"), "enrolments": or_zero("enrolments")}
        )
    )
