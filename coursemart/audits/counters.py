"""Accuracy checks for the platform counters that feed the activity mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, max_by, when

from coursemart.functions.columns import or_zero, sum_or_zero
from coursemart.functions.epochs import week_end
from coursemart.operators.layout import with_utc_times
from coursemart.plans.counters import PERIOD_KEY, both_grains, filter_course_activity
from coursemart.plans.events import course_events, read_write_counts
from coursemart.sources.platform import Platform, Source


def stats_overcount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find totals inflated by duplicate counter rows and report the overcount.

    For each user, course, period and type, the row with the highest id is authoritative.
    """

    def compute_overcount(measure: str) -> Column:
        return sum_or_zero(measure) - max_by(or_zero(measure), "id")

    user_totals = (
        both_grains(Platform(spark, source))
        .filter("userid IS NOT NULL")
        .groupBy(*PERIOD_KEY, "userid")
        .agg(
            count("*").alias("counters"),
            compute_overcount("statsreads").alias("reads"),
            compute_overcount("statswrites").alias("writes"),
        )
    )
    period_totals = user_totals.groupBy(*PERIOD_KEY).agg(
        F.sum("counters").alias("total_users"),
        count("*").alias("distinct_users"),
        F.sum("reads").alias("surplus_reads"),
        F.sum("writes").alias("surplus_writes"),
    )
    return with_utc_times(
        period_totals.filter("total_users > distinct_users"), ["timeend"]
    )


def stats_log_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each course's weekly counters with read and write counts from the raw log."""
    platform = Platform(spark, source)
    counter_totals = (
        filter_course_activity(platform.weekly)
        .filter("userid > 0 AND courseid > 0 AND timeend IS NOT NULL")
        .groupBy("courseid", "timeend")
        .agg(
            sum_or_zero("statsreads").alias("stats_reads"),
            sum_or_zero("statswrites").alias("stats_writes"),
        )
    )
    log_totals = (
        course_events(platform.log)
        .groupBy("courseid", week_end("timecreated").alias("timeend"))
        .agg(*read_write_counts())
        .withColumnsRenamed({"statsreads": "log_reads", "statswrites": "log_writes"})
    )
    match_status = (
        when(isnull("log_reads"), "only_stats")
        .when(isnull("stats_reads"), "only_log")
        .when(expr("stats_reads = log_reads AND stats_writes = log_writes"), "match")
        .otherwise("differs")
    )
    weekly_totals = counter_totals.join(log_totals, ["courseid", "timeend"], "full")
    return with_utc_times(weekly_totals, ["timeend"]).withColumn(
        "verdict", match_status
    )
