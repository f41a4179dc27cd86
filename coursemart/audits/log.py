"""Completeness and timeliness checks for the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, shiftright

from coursemart.functions.columns import floor_div, or_zero
from coursemart.functions.epochs import DAY, HOUR, utc_month
from coursemart.operators.layout import with_utc_times
from coursemart.operators.running import with_preceding
from coursemart.plans.log_lines import (
    LATE_THRESHOLD_SECONDS,
    validate_lines,
    delivery_delay,
    deduplicate_events,
)
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def log_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count malformed, invalid, duplicate, accepted and late lines in each delivered log file."""
    validated_lines = materialize(
        validate_lines(Platform(spark, source).log_lines).select(
            "file_name",
            "line_id",
            "received_at",
            "reason",
            "event.id",
            "event.timecreated",
        )
    )
    file_stats = validated_lines.groupBy("file_name").agg(
        count("*").alias("lines"),
        count_if(col("reason") == "malformed").alias("malformed"),
        count_if(col("reason") == "invalid").alias("invalid"),
    )
    accepted_stats = (
        deduplicate_events(validated_lines.filter("reason IS NULL"))
        .groupBy("file_name")
        .agg(
            count("*").alias("accepted"),
            count_if(delivery_delay() > LATE_THRESHOLD_SECONDS).alias("late"),
            F.max(delivery_delay()).alias("max_delay_seconds"),
        )
    )
    return file_stats.join(accepted_stats, "file_name", "left").select(
        *file_stats.columns,
        (expr("lines - malformed - invalid") - or_zero("accepted")).alias("repeated"),
        or_zero("accepted").alias("accepted"),
        or_zero("late").alias("late"),
        "max_delay_seconds",
    )


def log_silences(
    spark: SparkSession, source: Source, *, longer_than: int = HOUR
) -> DataFrame:
    """Find gaps in the event log that may indicate outages or missing extracts.

    The event count for the preceding hour distinguishes a peak-time outage from low overnight
    traffic. Events are aggregated into time buckets too short to contain a reportable gap, so only
    the buckets need sorting.
    """
    counts_per_second = Platform(spark, source).log.groupBy("timecreated").count()
    buckets = counts_per_second.groupBy(
        floor_div("timecreated", longer_than).alias("cell")
    ).agg(
        F.min("timecreated").alias("silent_until"), F.max("timecreated").alias("latest")
    )
    gaps = (
        with_preceding(
            buckets,
            keys=[],
            slices=[shiftright("cell", 10)],
            order=["cell"],
            aggregates={"silent_from": (F.max, "latest")},
        )
        .selectExpr(
            "silent_from", "silent_until", "silent_until - silent_from AS seconds"
        )
        .filter(col("seconds") > longer_than)
    )
    gap_start_hour = floor_div("silent_from", HOUR)
    gaps_with_counts = (
        gaps.withColumn("hour", explode(array(gap_start_hour - 1, gap_start_hour)))
        .join(
            counts_per_second.withColumn("hour", floor_div("timecreated", HOUR)), "hour"
        )
        .filter(expr("silent_from - timecreated").between(0, HOUR - 1))
        .groupBy(*gaps.columns)
        .agg(F.sum("count").alias("events_hour_before"))
    )
    return with_utc_times(gaps_with_counts, ["silent_from", "silent_until"])


def log_lateness_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise by month the late-arriving events that a time-based incremental load would miss.

    Ids are assigned in arrival order, so lateness is how far an event's timestamp lags the maximum
    timestamp among events with a lower id.
    """
    events = with_preceding(
        Platform(spark, source).log,
        keys=[],
        slices=[shiftright("id", 30), shiftright("id", 15)],
        order=["id"],
        aggregates={"clock": (F.max, "timecreated")},
    )
    lateness = expr("greatest(clock - timecreated, 0)")
    return events.groupBy(utc_month("timecreated").alias("month")).agg(
        count("*").alias("events"),
        count_if(lateness > HOUR).alias("over_an_hour"),
        count_if(lateness > DAY).alias("over_a_day"),
        F.max(lateness).alias("max_seconds"),
    )
