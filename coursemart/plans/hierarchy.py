"""The category tree, flattened from its materialised paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from coursemart.functions.paths import ancestor_id, piece_count


def level_id_columns(levels: int) -> list[str]:
    """Return the names of the ancestor id columns, root first."""
    return [f"lvl_{level}" for level in range(1, levels + 1)]


def level_name_columns(levels: int) -> list[str]:
    """Return the names of the ancestor name columns, root first."""
    return [f"category_lvl{level}" for level in range(1, levels + 1)]


def get_max_path_depth(categories: DataFrame) -> DataFrame:
    """Return one row with the longest path's segment count and its number of ancestor `levels`."""
    max_length = categories.agg(F.max(piece_count("path")).alias("lenght"))
    return max_length.withColumn("levels", col("lenght") - 2)


def with_ancestor_ids(categories: DataFrame, levels: int) -> DataFrame:
    """Add the ids of the first ancestors. A category is not its own ancestor: a root has none."""
    columns = enumerate(level_id_columns(levels), start=1)
    return categories.withColumns(
        {name: ancestor_id("path", level) for level, name in columns}
    )


def build_category_tree(categories: DataFrame, levels: int) -> DataFrame:
    """Return one row per category with the ids and names of its first `levels` ancestors.

    `lenght` is the number of path segments. The misspelling is kept for the marts' consumers.
    """
    tree = with_ancestor_ids(categories, levels).withColumnsRenamed(
        {"id": "categoryid", "name": "category_name", "visible": "category_visible"}
    )
    for id_column, name_column in zip(
        level_id_columns(levels), level_name_columns(levels), strict=True
    ):
        name_lookup = categories.selectExpr(
            f"id AS {id_column}", f"name AS {name_column}"
        )
        tree = tree.join(name_lookup, id_column, "left")
    return tree.select(
        "categoryid",
        "category_name",
        *level_id_columns(levels),
        *level_name_columns(levels),
        "depth",
        "parent",
        "path",
        piece_count("path").alias("lenght"),
        "category_visible",
    )


def join_course_categories(
    courses: DataFrame, categories: DataFrame, levels: int
) -> DataFrame:
    """Left join courses to the category tree. Its columns are null for an unknown category."""
    tree = build_category_tree(categories, levels)
    return courses.join(tree, expr("category = categoryid"), "left")


def course_names(courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each `courseid` with its name and top two ancestors (principal and main category)."""
    return join_course_categories(courses, categories, levels=2).selectExpr(
        "id AS courseid",
        "fullname AS course_name",
        "category_lvl1 AS principal_category",
        "category_lvl2 AS main_category",
    )
