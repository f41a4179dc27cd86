"""Completion funnel for quizzes and assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from coursemart.functions.codes import CONTEXT_LEVELS, is_action
from coursemart.functions.epochs import DAY
from coursemart.operators.joins import join_totals, aggregate_after_join
from coursemart.operators.running import value_counts
from coursemart.plans.membership import (
    MEMBER_KEY,
    rename_member_keys,
    get_course_students,
)
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize

COURSEWORK_COMPONENTS = ("mod_quiz", "mod_assign")

_ACTIVITY_KEY = ["course_id", "component", "activity_id"]
_ATTEMPT_KEY = [*_ACTIVITY_KEY, "user_id"]


def _summarise_attempts(log: DataFrame) -> DataFrame:
    """Return `first_view`, `handed_in` and time to submission (`seconds`) per activity and user."""
    events = (
        rename_member_keys(log)
        .withColumnRenamed("contextinstanceid", "activity_id")
        .filter(col("component").isin(*COURSEWORK_COMPONENTS))
        .filter(col("contextlevel") == CONTEXT_LEVELS["activity"])
        .filter("course_id > 0 AND activity_id IS NOT NULL")
    )
    is_submission = is_action("submitted", "created")
    event_time = col("timecreated")
    attempts = materialize(
        events.groupBy(*_ATTEMPT_KEY).agg(
            F.min(when(is_action("viewed"), event_time)).alias("first_view"),
            bool_or(is_submission).alias("handed_in"),
        )
    )
    submissions = (
        events.filter(is_submission)
        .join(attempts, _ATTEMPT_KEY)
        .filter("timecreated >= first_view")
    )
    durations = aggregate_after_join(
        submissions, _ATTEMPT_KEY, expr("min(timecreated - first_view) seconds")
    )
    return attempts.join(durations, _ATTEMPT_KEY, "left")


def coursework_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the enrolled students who opened and submitted each quiz and assignment.

    `completed` counts students who submitted at or after their first view. `median_seconds` is the
    exact lower median of the time from first view to submission, computed from value counts to
    avoid collecting all of an activity's rows.
    """
    platform = Platform(spark, source)
    students = materialize(get_course_students(platform)).withColumn(
        "studies", lit(True)
    )
    attempts = materialize(
        _summarise_attempts(platform.log).join(students, MEMBER_KEY, "left")
    )
    funnel = attempts.groupBy(*_ACTIVITY_KEY).agg(
        expr("count_if(studies AND first_view IS NOT NULL) AS opened"),
        expr("count_if(studies AND handed_in) AS handed_in"),
        expr("count_if(studies AND seconds IS NOT NULL) AS completed"),
    )
    durations = attempts.filter("studies AND seconds IS NOT NULL")
    medians = (
        join_totals(
            value_counts(durations, _ACTIVITY_KEY, "seconds", DAY),
            funnel,
            _ACTIVITY_KEY,
        )
        .filter("2 * below < completed AND 2 * (below + equal) >= completed")
        .selectExpr(*_ACTIVITY_KEY, "seconds AS median_seconds")
    )
    student_counts = students.groupBy("course_id").agg(count("*").alias("students"))
    return (
        join_totals(
            funnel.join(medians, _ACTIVITY_KEY, "left"),
            student_counts,
            "course_id",
            "left",
        )
        .fillna({"students": 0})
        .select(
            *_ACTIVITY_KEY,
            "students",
            "opened",
            "handed_in",
            "completed",
            "median_seconds"
        )
    )
