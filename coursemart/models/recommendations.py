"""Course recommendations for each student, based on co-enrolment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, shiftright

from coursemart.functions.columns import or_zero
from coursemart.models.quality import is_held_out, report_quality
from coursemart.operators.joins import join_totals, repeat_rows, stack
from coursemart.operators.running import top_n_per_key, with_global_row_number
from coursemart.plans.co_enrolment import find_course_pairs
from coursemart.plans.membership import MEMBER_KEY, get_student_enrolments
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store, Target


def _split_student_courses(platform: Platform) -> DataFrame:
    """Return student courses, flagging the latest as `hidden` for held-out students with 2+."""
    enrolments = (
        get_student_enrolments(platform)
        .groupBy(*MEMBER_KEY)
        .agg(F.max("id").alias("enrolment"))
    )
    per_user = enrolments.groupBy("user_id").agg(
        F.max("enrolment").alias("newest"), count("*").alias("courses")
    )
    is_test = is_held_out("user_id") & expr("courses > 1 AND enrolment = newest")
    return join_totals(enrolments, per_user, "user_id").select(
        *MEMBER_KEY, is_test.alias("hidden")
    )


def _rank_by_popularity(train: DataFrame) -> DataFrame:
    """Assign each course a 1-based `rank` by descending student count, then by ascending id."""
    sizes = train.groupBy("course_id").count()
    slices = [-col("count"), shiftright("course_id", 20)]
    return with_global_row_number(
        sizes, "rank", slices=slices, order=["course_id"]
    ).drop("count")


def _compute_rule_votes(train: DataFrame, min_confidence: float) -> DataFrame:
    """Apply association rules to each user's courses, emitting one `vote` per matching rule.

    A rule A -> B holds if at least `min_confidence` of A's students also take B. This bounds the
    number of rules for a course by its students' mean course count, regardless of course size.
    """
    rules = (
        find_course_pairs(train)
        .selectExpr(
            "stack(2, course_a, course_b, students_a, course_b, course_a, students_b)"
            " AS (course_id, leads_to, students)",
            "shared",
        )
        .filter(col("shared") >= min_confidence * col("students"))
        .selectExpr("course_id", "leads_to", "shared / (students + 2) AS vote")
    )
    return train.join(rules, "course_id").selectExpr(
        "user_id", "leads_to AS course_id", "vote"
    )


def course_recommendations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    places: int = 5,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Compute and publish the top `places` course recommendations for each student.

    A course's score is the summed confidence of the rules leading to it from the user's courses.
    Ties, including scores of 0, are broken by popularity. For evaluation, one course of every
    fifth student is held out, and the hit rate is reported alongside a popularity baseline.
    """
    store = Store(spark, target)
    enrolments = materialize(_split_student_courses(Platform(spark, source)))
    train = enrolments.filter("NOT hidden").drop("hidden")
    test = enrolments.filter("hidden").selectExpr(
        "user_id", "course_id AS hidden_course"
    )
    popularity = materialize(_rank_by_popularity(train))

    # Courses without votes are ordered by popularity alone, so a user enrolled in n courses
    # only needs the top n + `places` ranks as fallback candidates.
    ranks = repeat_rows(train.groupBy("user_id").count(), col("count") + places, "rank")
    popular = materialize(
        ranks.join(popularity, "rank").join(train, MEMBER_KEY, "left_anti")
    )
    scores = (
        stack([_compute_rule_votes(train, min_confidence), popular.select(*MEMBER_KEY)])
        .groupBy(*MEMBER_KEY)
        .agg(F.round(or_zero(F.sum("vote")), 9).alias("score"))
        .join(train, MEMBER_KEY, "left_anti")
        .join(popularity, "course_id")
    )
    top_courses = top_n_per_key(
        scores, ["user_id"], [desc("score"), asc("rank")], places
    )
    recommendations = store.publish(
        "course_recommendations",
        top_courses.join(test, "user_id", "left").select(
            "user_id", "place", "course_id", "score", "hidden_course"
        ),
    )

    baseline = top_n_per_key(popular, ["user_id"], [asc("rank")], places).join(
        test, "user_id"
    )
    outcomes = stack(
        [
            test.selectExpr("true AS tested"),
            recommendations.selectExpr("course_id = hidden_course AS hit"),
            baseline.selectExpr("course_id = hidden_course AS baseline_hit"),
        ]
    )
    metrics = outcomes.selectExpr(
        "count(tested) AS hidden_courses",
        "try_divide(count_if(hit), count(tested)) AS hit_rate",
        "try_divide(count_if(baseline_hit), count(tested)) AS baseline_hit_rate",
    )
    report_quality(store, "course_recommendations", metrics)
    return recommendations
