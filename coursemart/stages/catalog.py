"""Stages that build the course catalog from category paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from coursemart.functions.paths import ancestor_id, path_segments, piece_count
from coursemart.marts.catalog import TIME_COLUMNS, UNREPORTED_COLUMNS, reported_courses
from coursemart.plans.hierarchy import (
    build_category_tree,
    get_max_path_depth,
    join_course_categories,
    with_ancestor_ids,
)
from coursemart.sources.platform import Platform, Source


def _load_category_paths(spark: SparkSession, source: Source) -> DataFrame:
    return Platform(spark, source).categories.select("id", "path")


def split_path(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each category path into segments with zero-based positions."""
    segments = posexplode(path_segments("path")).alias("position", "piece")
    return _load_category_paths(spark, source).select("id", segments)


def path_length(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of segments in each category path."""
    return _load_category_paths(spark, source).withColumn("lenght", piece_count("path"))


def path_element(spark: SparkSession, source: Source, *, level: int = 1) -> DataFrame:
    """Return each category's ancestor id at the given level."""
    return _load_category_paths(spark, source).withColumn(
        "ancestor_id", ancestor_id("path", level)
    )


def max_path_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return the longest path's segment count and the number of ancestor levels it requires."""
    return get_max_path_depth(_load_category_paths(spark, source))


def ancestor_columns(
    spark: SparkSession, source: Source, *, levels: int = 3
) -> DataFrame:
    """Return each category's ancestor ids, one column per level."""
    return with_ancestor_ids(_load_category_paths(spark, source), levels)


def rename_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Rename the category columns to match the catalog schema, without adding ancestors."""
    return build_category_tree(Platform(spark, source).categories, levels=0)


def join_ancestor_names(
    spark: SparkSession, source: Source, *, levels: int = 2
) -> DataFrame:
    """Return the categories with their ancestors' ids and names."""
    return build_category_tree(Platform(spark, source).categories, levels)


def drop_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the course columns excluded from the catalog, leaving the other values raw."""
    return Platform(spark, source).courses.drop(*UNREPORTED_COLUMNS)


def epoch_to_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course's four epoch columns converted to catalog timestamps."""
    return reported_courses(Platform(spark, source).courses).select("id", *TIME_COLUMNS)


def join_course_category(
    spark: SparkSession, source: Source, *, levels: int = 2
) -> DataFrame:
    """Return each course's joined category columns, before they are cast to strings."""
    platform = Platform(spark, source)
    return join_course_categories(
        platform.courses.select("id", "category"), platform.categories, levels
    )
