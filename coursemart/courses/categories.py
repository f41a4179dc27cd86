"""Activity and enrolment metrics aggregated over the category hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping,
    transform,
    try_divide,
    when,
)

from coursemart.defaults import resolve_reporting_date
from coursemart.functions.columns import sum_or_zero
from coursemart.functions.epochs import utc_time
from coursemart.functions.paths import ancestor_segments
from coursemart.operators.joins import join_totals_null_safe
from coursemart.operators.running import top_n_per_key
from coursemart.plans.counters import both_grains, filter_course_activity, filter_recent
from coursemart.plans.hierarchy import course_names
from coursemart.plans.membership import get_course_enrolments, filter_by_active_users
from coursemart.sources.platform import Platform, Source


def category_activity_rollup(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Roll up each period's activity to main category, principal category and platform totals.

    `level` distinguishes subtotal rows from groups of courses with an unknown category.
    """
    as_of = resolve_reporting_date(as_of)
    platform = Platform(spark, source)
    period_keys = ["type_stat", "timeend"]
    sum_exprs = [
        sum_or_zero(measure).alias(measure) for measure in ("statsreads", "statswrites")
    ]
    course_totals = (
        filter_course_activity(filter_recent(both_grains(platform), as_of))
        .groupBy(*period_keys, "courseid")
        .agg(*sum_exprs)
        .join(course_names(platform.courses, platform.categories), "courseid", "left")
    )
    group_keys = [*period_keys, "principal_category", "main_category"]
    level = (
        when(grouping("main_category") == 0, "main")
        .when(grouping("principal_category") == 0, "principal")
        .otherwise("total")
    )
    return (
        course_totals.groupingSets(
            [group_keys, group_keys[:-1], period_keys], *group_keys
        )
        .agg(level.alias("level"), count("courseid").alias("courses"), *sum_exprs)
        .withColumn("timeend", utc_time("timeend"))
        .select(
            *period_keys,
            "level",
            *group_keys[2:],
            "courses",
            "statsreads",
            "statswrites"
        )
    )


def category_subtree_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the courses and the distinct enrolled users under every category, at any depth."""
    platform = Platform(spark, source)
    categories = platform.categories
    ancestors = transform(
        ancestor_segments("path"), lambda segment: segment.try_cast("long")
    )
    self_and_ancestors = array_union(
        array("id"), coalesce(array_compact(ancestors), array("id"))
    )
    ancestor_lookup = categories.select(
        col("id").alias("category"), self_and_ancestors.alias("above")
    )

    def explode_ancestors(df: DataFrame) -> DataFrame:
        return df.join(ancestor_lookup, "category").withColumn(
            "categoryid", explode("above")
        )

    courses = platform.courses.selectExpr("id AS course_id", "category")
    course_counts = (
        explode_ancestors(courses.groupBy("category").count())
        .groupBy("categoryid")
        .agg(
            expr("sum(if(category = categoryid, count, 0)) AS own_courses"),
            F.sum("count").alias("subtree_courses"),
        )
    )
    enrolments = (
        get_course_enrolments(platform)
        .join(courses, "course_id")
        .select("category", "user_id")
    )
    user_counts = (
        explode_ancestors(filter_by_active_users(enrolments.distinct(), platform.users))
        .groupBy("categoryid")
        .agg(count_distinct("user_id").alias("subtree_users"))
    )
    return (
        categories.selectExpr("id AS categoryid", "name AS category_name")
        .join(course_counts, "categoryid", "left")
        .join(user_counts, "categoryid", "left")
        .fillna(0, ["own_courses", "subtree_courses", "subtree_users"])
    )


def top_courses_per_category(
    spark: SparkSession, source: Source, *, as_of: date | None = None, places: int = 5
) -> DataFrame:
    """List the top courses by reads per month and principal category, with their share of reads."""
    as_of = resolve_reporting_date(as_of)
    platform = Platform(spark, source)
    group_keys = ["timeend", "principal_category"]
    course_totals = (
        filter_course_activity(filter_recent(platform.monthly, as_of))
        .groupBy("timeend", "courseid")
        .agg(sum_or_zero("statsreads").alias("statsreads"))
        .join(course_names(platform.courses, platform.categories), "courseid")
    )
    top_courses = top_n_per_key(
        course_totals, group_keys, [desc("statsreads"), asc("courseid")], places
    )
    category_totals = course_totals.groupBy(*group_keys).agg(
        F.sum("statsreads").alias("all_reads")
    )
    return join_totals_null_safe(top_courses, category_totals, group_keys).select(
        utc_time("timeend").alias("timeend"),
        "principal_category",
        "place",
        "courseid",
        "course_name",
        "statsreads",
        try_divide("statsreads", "all_reads").alias("share"),
    )
