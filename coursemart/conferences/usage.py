"""Conference usage by course category and user role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from coursemart.functions.codes import NO_ROLE, is_action, is_view_of
from coursemart.functions.columns import or_zero, positive_id_or_null
from coursemart.functions.epochs import utc_month, utc_time
from coursemart.operators.intervals import open_end, with_max_covering_value
from coursemart.operators.joins import join_totals_null_safe
from coursemart.plans.events import component_log
from coursemart.plans.hierarchy import course_names
from coursemart.plans.membership import (
    MEMBER_KEY,
    rename_member_keys,
    get_enrolments_with_roles,
)
from coursemart.sources.platform import Platform, Source


def conference_usage_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly conference usage and course adoption for each principal category."""
    platform = Platform(spark, source)
    courses = course_names(platform.courses, platform.categories).selectExpr(
        "courseid", "courseid AS known_course", "principal_category"
    )
    participant_id = when(is_action("joined"), positive_id_or_null("userid"))
    monthly_usage = (
        component_log(platform.log)
        .groupBy(
            utc_month("timecreated").alias("month"),
            "courseid",
            participant_id.alias("participant"),
        )
        .agg(
            count_if(is_action("created")).alias("created"),
            count_if(is_action("joined")).alias("joined"),
            count_if(is_view_of("recording")).alias("watched"),
        )
        .join(courses, "courseid", "left")
        .groupBy("month", "principal_category")
        .agg(
            F.sum("created").alias("meetings"),
            F.sum("joined").alias("joins"),
            F.sum("watched").alias("recording_views"),
            count_distinct("participant").alias("participants"),
            expr(
                "count(DISTINCT if(created > 0, known_course, NULL)) AS meeting_courses"
            ),
        )
    )
    course_counts = courses.groupBy("principal_category").count()
    return (
        join_totals_null_safe(
            monthly_usage, course_counts, ["principal_category"], "left"
        )
        .withColumn("adoption", try_divide("meeting_courses", "count"))
        .drop("count")
    )


def conference_event_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each conference event with the user's course role as of the event time.

    If several enrolments are active, the latest start is used, with ties broken by highest id.
    """
    platform = Platform(spark, source)
    enrolments = (
        get_enrolments_with_roles(platform)
        .withColumns({"start": or_zero("timestart"), "end": open_end("timeend")})
        .select(
            *MEMBER_KEY,
            "start",
            "end",
            struct("start", "id", "role_name").alias("cover"),
        )
    )
    events = rename_member_keys(component_log(platform.log)).select(
        "id", "timecreated", "action", *MEMBER_KEY
    )
    return with_max_covering_value(
        events, "timecreated", enrolments, MEMBER_KEY
    ).select(
        "id",
        utc_time("timecreated").alias("time"),
        "action",
        *MEMBER_KEY,
        col("cover.id").alias("enrolment_id"),
        coalesce("cover.role_name", lit(NO_ROLE)).alias("role_name"),
    )
