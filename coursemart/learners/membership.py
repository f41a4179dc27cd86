"""Course enrolment intervals and detection of activity outside them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from coursemart.functions.columns import or_zero
from coursemart.functions.epochs import to_epoch_day, utc_time
from coursemart.operators.intervals import (
    NO_END,
    NO_START,
    merge_intervals,
    open_end,
    with_max_covering_value,
)
from coursemart.operators.joins import aggregate_after_join
from coursemart.plans.events import user_events
from coursemart.plans.membership import (
    MEMBER_KEY,
    rename_member_keys,
    get_course_enrolments,
)
from coursemart.sources.platform import Platform, Source


def _merge_enrolment_intervals(enrolments: DataFrame, start: Column) -> DataFrame:
    """Merge each member's overlapping or adjacent enrolment intervals.

    Intervals are merged by start second, then by start day. This pre-aggregation limits skew when
    a member with many enrolments reaches the final merge, which handles each member in one task.
    """
    by_second = (
        enrolments.select(
            *MEMBER_KEY, start.alias("start"), open_end("timeend").alias("end")
        )
        .filter("start < end")
        .groupBy(*MEMBER_KEY, "start")
        .agg(F.max("end").alias("end"), count("*").alias("enrolments"))
        .withColumn("day", to_epoch_day("start"))
    )
    by_day = merge_intervals(by_second, [*MEMBER_KEY, "day"], sums=["enrolments"])
    return merge_intervals(by_day, MEMBER_KEY, sums=["enrolments"])


def enrolment_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping or adjacent enrolments into continuous spans per user and course."""
    enrolments = get_course_enrolments(Platform(spark, source))
    return _merge_enrolment_intervals(enrolments, or_zero("timestart")).select(
        "user_id",
        "course_id",
        col("start").alias("span_start"),
        nullif("end", lit(NO_END)).alias("span_end"),
        "enrolments",
    )


def access_outside_enrolment(spark: SparkSession, source: Source) -> DataFrame:
    """Find users with course activity outside all of their enrolment intervals for that course.

    Courses outside the category tree, such as the front page, are public and therefore excluded.
    """
    platform = Platform(spark, source)
    enrolments = get_course_enrolments(platform)
    spans = _merge_enrolment_intervals(enrolments, coalesce("timestart", lit(NO_START)))
    events = rename_member_keys(user_events(platform.log)).select(
        *MEMBER_KEY, "timecreated"
    )
    flagged_events = with_max_covering_value(
        events, "timecreated", spans.withColumn("cover", lit(True)), MEMBER_KEY
    )
    unenrolled_activity = aggregate_after_join(
        flagged_events.filter("cover IS NULL"),
        MEMBER_KEY,
        count("*").alias("events"),
        utc_time(F.min("timecreated")).alias("first_event"),
        utc_time(F.max("timecreated")).alias("last_event"),
    )
    restricted_courses = platform.courses.filter("category > 0").selectExpr(
        "id AS course_id"
    )
    enrolled_members = enrolments.selectExpr(*MEMBER_KEY, "true AS enrolled").distinct()
    reason = when(col("enrolled"), "outside_dates").otherwise("never_enrolled")
    return (
        unenrolled_activity.join(enrolled_members, MEMBER_KEY, "left")
        .join(restricted_courses, "course_id", "left_semi")
        .select(
            *MEMBER_KEY, reason.alias("reason"), "events", "first_event", "last_event"
        )
    )
