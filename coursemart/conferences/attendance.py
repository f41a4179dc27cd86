"""Live attendance and recording views for video classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence, when

from coursemart.functions.codes import is_action, is_view_of
from coursemart.functions.columns import or_zero
from coursemart.functions.epochs import from_epoch_day, to_epoch_day, utc_date
from coursemart.operators.joins import join_totals
from coursemart.plans.events import component_log, room_events, user_events
from coursemart.plans.membership import (
    MEMBER_KEY,
    rename_member_keys,
    get_course_students,
)
from coursemart.sources.platform import Platform, Source


def conference_attendance_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of a course's class days on which each student joined a meeting."""
    platform = Platform(spark, source)
    events = rename_member_keys(component_log(platform.log)).withColumn(
        "day", utc_date("timecreated")
    )
    class_days = (
        events.filter(is_action("created")).select("course_id", "day").distinct()
    )
    join_days = events.filter(is_action("joined")).select(*MEMBER_KEY, "day").distinct()
    class_day_counts = class_days.groupBy("course_id").agg(
        count("*").alias("class_days")
    )
    attendance = (
        join_totals(join_days, class_days, ["course_id", "day"])
        .groupBy(*MEMBER_KEY)
        .agg(count("*").alias("days"), F.max("day").alias("last_attended"))
    )
    students = get_course_students(platform).join(attendance, MEMBER_KEY, "left")
    return join_totals(students, class_day_counts, "course_id").select(
        *MEMBER_KEY,
        "class_days",
        or_zero("days").alias("attended_days"),
        (or_zero("days") / col("class_days")).alias("attendance"),
        "last_attended",
    )


def recording_catch_up(
    spark: SparkSession, source: Source, *, days: int = 7
) -> DataFrame:
    """Count each class's live attendees and its recording viewers within `days` calendar days.

    Each view is exploded into its candidate class dates, which avoids a range join between a
    room's views and its classes.
    """
    events = room_events(Platform(spark, source).log).withColumn(
        "day", to_epoch_day("timecreated")
    )
    class_days = events.filter(is_action("created")).select("room_id", "day").distinct()
    earliest_day = when(col("live"), col("day")).otherwise(col("day") - (days - 1))
    audience_counts = (
        user_events(events)
        .filter(is_action("joined") | is_view_of("recording"))
        .select("room_id", "userid", "day", is_action("joined").alias("live"))
        .withColumn("day", explode(sequence(earliest_day, "day")))
        .groupBy("room_id", "day", "userid")
        .agg(expr("bool_or(live) AS attended"), expr("bool_or(NOT live) AS watched"))
        .groupBy("room_id", "day")
        .agg(
            expr("count_if(attended) AS live_users"),
            expr("count_if(watched AND NOT attended) AS catch_up_users"),
            expr("count_if(watched AND attended) AS rewatch_users"),
        )
    )
    return class_days.join(audience_counts, ["room_id", "day"], "left").select(
        "room_id",
        from_epoch_day("day").alias("class_day"),
        *(or_zero(column).alias(column) for column in audience_counts.columns[2:]),
    )
