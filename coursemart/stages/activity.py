"""Stages that build the activity mart from the weekly and monthly counters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from coursemart.defaults import WINDOW_DAYS, resolve_reporting_date
from coursemart.functions.epochs import window_start
from coursemart.marts.activity import catalog_names, with_catalog_names
from coursemart.marts.catalog import catalog_rows
from coursemart.plans.counters import (
    PERIOD_KEY,
    both_grains,
    aggregate_period_totals,
    filter_recent,
    with_grain,
)
from coursemart.sources.platform import Platform, Source


def _load_catalog(spark: SparkSession, source: Source) -> DataFrame:
    return catalog_rows(Platform(spark, source), levels=2)


def tag_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly counters tagged with their grain."""
    return with_grain(Platform(spark, source).weekly, "weekly")


def union_grains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of the weekly and monthly counters."""
    return both_grains(Platform(spark, source))


def trailing_cutoff(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return each period's row count and whether it ends after the trailing window's cutoff."""
    as_of = resolve_reporting_date(as_of)
    return (
        union_grains(spark, source)
        .groupBy("type_stat", "timeend")
        .agg(count("*").alias("counters"))
        .withColumn("cutoff", lit(window_start(as_of, WINDOW_DAYS)).cast("long"))
        .withColumn("in_window", expr("timeend > cutoff"))
    )


def filter_trailing_days(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return the counters within the trailing window."""
    as_of = resolve_reporting_date(as_of)
    return filter_recent(union_grains(spark, source), as_of)


def group_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the full history by course, period and type, leaving period end times raw."""
    return aggregate_period_totals(union_grains(spark, source))


def count_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user counts from the period totals."""
    return group_by_period(spark, source).select(*PERIOD_KEY, "total_users")


def sum_reads_writes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the read and write counts from the period totals."""
    return group_by_period(spark, source).select(
        *PERIOD_KEY, "statsreads", "statswrites"
    )


def cast_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog names with the integer key used to join them to the totals."""
    return catalog_names(_load_catalog(spark, source))


def join_stats_course(spark: SparkSession, source: Source) -> DataFrame:
    """Join course and category names to the period totals for the full history."""
    return with_catalog_names(
        group_by_period(spark, source), _load_catalog(spark, source)
    )
