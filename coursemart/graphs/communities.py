"""Community detection on the course co-enrolment graph, to infer study programmes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct, try_divide

from coursemart.operators.joins import join_totals
from coursemart.operators.networks import propagate_labels
from coursemart.plans.co_enrolment import find_course_pairs
from coursemart.plans.hierarchy import course_names
from coursemart.plans.membership import rename_member_keys, get_course_students
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def course_communities(
    spark: SparkSession, source: Source, *, min_shared: int = 2
) -> DataFrame:
    """Detect course communities by label propagation, for comparison with the category tree.

    Edges are weighted by the fraction of students two courses share, so a course taken by everyone
    does not merge unrelated programmes. Returns one row per course with students. `community_id` is
    the lowest course id in the community. `cohesion` is the fraction of the course's edge weight
    within its community, or null if the course has no edges.
    """
    students = materialize(get_course_students(Platform(spark, source)))
    edges = materialize(
        find_course_pairs(students, min_shared).selectExpr(
            "explode(map(course_a, course_b, course_b, course_a)) AS (source, target)",
            "ceil(overlap * 1e9) AS weight",
        )
    )
    labels = propagate_labels(edges)
    cohesion = (
        edges.join(labels.selectExpr("id AS source", "label"), "source")
        .join(labels.selectExpr("id AS target", "label AS far_label"), "target")
        .groupBy(col("source").alias("course_id"), "label")
        .agg(expr("sum(if(label = far_label, weight, 0)) / sum(weight) AS cohesion"))
    )
    courses = (
        students.groupBy("course_id")
        .agg(count("*").alias("students"))
        .join(cohesion, "course_id", "left")
        .withColumn("label", coalesce("label", "course_id"))
    )
    communities = courses.groupBy("label").agg(
        F.min("course_id").alias("community_id"), count("*").alias("community_size")
    )
    return join_totals(courses, communities, "label").select(
        "course_id", "community_id", "community_size", "students", "cohesion"
    )


def community_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare course communities with the category tree to find programmes that span categories.

    `principal_category` is the most frequent one among the community's courses. `alignment` is the
    fraction of its courses in that category, ignoring those with no known principal category.
    """
    platform = Platform(spark, source)
    names = rename_member_keys(course_names(platform.courses, platform.categories))
    known_count = expr("if(principal_category IS NULL, 0, count)")
    return (
        course_communities(spark, source)
        .join(names, "course_id", "left")
        .groupBy("community_id", "principal_category")
        .count()
        .groupBy("community_id")
        .agg(
            F.sum("count").alias("courses"),
            count("principal_category").alias("categories"),
            min_by(
                "principal_category", struct(-known_count, "principal_category")
            ).alias("top"),
            try_divide(F.max(known_count), F.sum(known_count)).alias("alignment"),
        )
        .withColumnRenamed("top", "principal_category")
    )
