"""Per-learner engagement metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    row_number,
    when,
)

from coursemart.defaults import resolve_reporting_date
from coursemart.functions.codes import CONFERENCE_COMPONENT, is_action
from coursemart.functions.columns import floor_div, or_zero, sum_or_zero
from coursemart.functions.epochs import (
    DAY,
    to_epoch_day,
    utc_midnight_seconds,
    utc_time,
    window_start,
)
from coursemart.operators.intervals import open_end
from coursemart.operators.joins import join_totals
from coursemart.operators.running import value_counts
from coursemart.plans.counters import filter_course_activity, filter_recent
from coursemart.plans.events import course_events
from coursemart.plans.membership import (
    MEMBER_KEY,
    active_users,
    rename_member_keys,
    get_course_enrolments,
    get_course_students,
)
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def inactive_students(
    spark: SparkSession, source: Source, *, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """List students with no activity in an ongoing course for `days` days, for tutor follow-up.

    Only courses that have been running for at least that long are included.
    """
    as_of = resolve_reporting_date(as_of)
    platform = Platform(spark, source)
    as_of_seconds = utc_midnight_seconds(as_of)
    cutoff = window_start(as_of, days)
    ongoing_courses = platform.courses.filter(
        (col("startdate") <= cutoff) & (open_end("enddate") > as_of_seconds)
    )
    last_visits = (
        rename_member_keys(platform.log)
        .filter(col("timecreated") < as_of_seconds)
        .groupBy(*MEMBER_KEY)
        .agg(F.max("timecreated").alias("seen"))
    )
    return (
        get_course_students(platform)
        .join(ongoing_courses.selectExpr("id AS course_id"), "course_id", "left_semi")
        .join(last_visits, MEMBER_KEY, "left")
        .filter(isnull("seen") | (col("seen") < cutoff))
        .join(platform.users.selectExpr("id AS user_id", "email"), "user_id")
        .select(
            *MEMBER_KEY,
            "email",
            utc_time("seen").alias("last_seen"),
            floor_div(as_of_seconds - col("seen"), DAY)
            .cast("int")
            .alias("days_inactive"),
        )
    )


def student_engagement_rank(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Rank students within each course by total reads and writes in the reporting window.

    Ranks are derived from a histogram of action counts to avoid sorting a course in a single task.
    """
    as_of = resolve_reporting_date(as_of)
    platform = Platform(spark, source)
    action_counts = (
        rename_member_keys(
            filter_course_activity(filter_recent(platform.weekly, as_of))
        )
        .groupBy(*MEMBER_KEY)
        .agg((sum_or_zero("statsreads") + sum_or_zero("statswrites")).alias("actions"))
    )
    students = materialize(
        get_course_students(platform)
        .join(action_counts, MEMBER_KEY, "left")
        .withColumn("actions", or_zero("actions"))
    )
    course_stats = students.groupBy("course_id").agg(
        count("*").alias("students"), avg("actions").alias("course_mean")
    )
    action_histogram = join_totals(
        value_counts(students, ["course_id"], "actions", slice_width=4096),
        course_stats,
        "course_id",
    )
    return students.join(action_histogram, ["course_id", "actions"]).selectExpr(
        *MEMBER_KEY,
        "actions",
        "students - below - equal + 1 AS place",
        "below / students AS share_below",
        "course_mean",
    )


def learner_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize enrolments and activity for each active user, including those with no events."""
    platform = Platform(spark, source)
    log = rename_member_keys(platform.log)
    is_conference_join = (col("component") == CONFERENCE_COMPONENT) & is_action(
        "joined"
    )
    component_usage = log.groupBy("user_id", "component").agg(
        count("*").alias("uses"),
        collect_set(to_epoch_day("timecreated")).alias("days"),
        count_if(is_conference_join).alias("joins"),
        F.min("timecreated").alias("first"),
        F.max("timecreated").alias("last"),
    )
    activity = component_usage.groupBy("user_id").agg(
        F.sum("uses").alias("events"),
        expr("bigint(size(array_distinct(flatten(collect_set(days))))) AS active_days"),
        F.sum("joins").alias("conference_joins"),
        utc_time(F.min("first")).alias("first_seen"),
        utc_time(F.max("last")).alias("last_seen"),
        expr(
            "min_by(component, struct(component IS NULL, -uses, component)) AS top_component"
        ),
    )
    course_counts = (
        get_course_enrolments(platform)
        .groupBy("user_id")
        .agg(count_distinct("course_id").alias("courses"))
    )
    profile = active_users(platform.users).selectExpr("id AS user_id", "username")
    for metrics in (course_counts, activity):
        profile = profile.join(metrics, "user_id", "left")
    return profile.fillna(0, ["courses", "events", "active_days", "conference_joins"])


def study_streaks(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return each user's longest streak of consecutive study days, as a measure of consistency.

    `current_days` is the length of the streak ending the day before the reporting date. Events are
    deduplicated first, so each user has at most one row per day.
    """
    as_of = resolve_reporting_date(as_of)
    as_of_seconds = utc_midnight_seconds(as_of)
    streak_id = col("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        rename_member_keys(course_events(Platform(spark, source).log))
        .filter(col("timecreated") < as_of_seconds)
        .select("user_id", to_epoch_day("timecreated").alias("day"))
        .distinct()
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(count("*").alias("days"), F.max("day").alias("last_day"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("study_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        sum_or_zero(
            when(col("last_day") == as_of_seconds // DAY - 1, col("days"))
        ).alias("current_days"),
    )
