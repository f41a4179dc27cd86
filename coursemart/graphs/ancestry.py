"""Category hierarchy and course copy lineage, derived from parent links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from coursemart.functions.columns import or_zero
from coursemart.operators.joins import join_totals
from coursemart.operators.trees import ancestor_closure, parent_links, find_roots
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store, Target


def _category_links(categories: DataFrame) -> DataFrame:
    return parent_links(
        categories.selectExpr("id", "nullif(parent, 0) AS parent"), "parent"
    )


def category_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Build the category-ancestor closure table for reports that cannot rely on stored paths."""
    categories = Platform(spark, source).categories
    ancestor_names = categories.selectExpr("id AS ancestor", "name AS ancestor_name")
    return (
        ancestor_closure(_category_links(categories))
        .join(ancestor_names, "ancestor")
        .selectExpr(
            "id AS categoryid", "ancestor AS ancestor_id", "distance", "ancestor_name"
        )
    )


def category_path_rebuild(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Recompute each category's path and depth, and count the courses affected by stale paths.

    Writes the `corrected_categories` mart. Categories that cannot reach a root, because of a
    missing parent or a cycle, have no valid path and are written unchanged.
    """
    platform = Platform(spark, source)
    categories = platform.categories
    root_flags = categories.selectExpr("id AS top", "parent <=> 0 AS rooted")
    new_paths = (
        find_roots(_category_links(categories), with_trail=True)
        .join(root_flags, "top")
        .selectExpr(
            "id",
            "if(rooted, 'rooted', 'orphan') AS state",
            "if(rooted, concat('/', top, trail), NULL) AS new_path",
            "if(rooted, steps + 1, NULL) AS new_depth",
        )
    )
    rebuilt = categories.join(new_paths, "id", "left")
    corrected = rebuilt.withColumns(
        {"path": coalesce("new_path", "path"), "depth": coalesce("new_depth", "depth")}
    )
    Store(spark, target).mart("corrected_categories").replace(
        corrected.select(categories.columns)
    )

    course_counts = platform.courses.groupBy(col("category").alias("id")).count()
    is_stale = expr("new_path IS NOT NULL AND new_path IS DISTINCT FROM path")
    return rebuilt.join(course_counts, "id", "left").select(
        col("id").alias("categoryid"),
        coalesce("state", lit("loop")).alias("state"),
        "new_path",
        "new_depth",
        is_stale.alias("stale"),
        or_zero(when(is_stale, col("count"))).alias("affected_courses"),
    )


def course_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each course's copy lineage back to the original, so its editions can be compared.

    A course whose lineage contains a cycle has no original, so its lineage columns are null.
    """
    courses = Platform(spark, source).courses
    copies = courses.selectExpr("id", "nullif(originalcourseid, id) AS copied_from")
    course_roots = find_roots(parent_links(copies, "copied_from"))
    families = (
        course_roots.groupBy("top")
        .agg(count("*").alias("family_size"))
        .join(courses.selectExpr("id AS top", "fullname AS origin_name"), "top")
    )
    return (
        courses.select("id")
        .join(join_totals(course_roots, families, "top"), "id", "left")
        .selectExpr(
            "id AS course_id",
            "top AS origin_id",
            "origin_name",
            "steps AS generation",
            "family_size",
        )
    )
