"""Approximate distinct user counts from mergeable, bounded-size Theta and HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from coursemart.defaults import resolve_reporting_date
from coursemart.functions.epochs import DAY, utc_midnight_seconds, utc_date, utc_month
from coursemart.operators.joins import repeat_rows
from coursemart.operators.running import with_global_row_number
from coursemart.plans.events import course_events, user_events
from coursemart.plans.hierarchy import course_names
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store
from coursemart.sources.tables import Table

# Log2 of each sketch size, with its relative standard error.
COURSE_SKETCH_BITS = 13  # 1.1%
DAILY_SKETCH_BITS = 14  # 0.8%
OVERLAP_SKETCH_BITS = 16  # 0.4%


def approx_course_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each course's distinct users per month and overall (rows with a null `month`).

    The overall estimate merges the monthly sketches, so the log is scanned only once.
    """
    monthly = (
        course_events(Platform(spark, source).log)
        .groupBy(
            col("courseid").alias("course_id"), utc_month("timecreated").alias("month")
        )
        .agg(
            count("*").alias("events"),
            theta_sketch_agg("userid", COURSE_SKETCH_BITS).alias("sketch"),
        )
    )
    approx_users = theta_sketch_estimate(theta_union_agg("sketch", COURSE_SKETCH_BITS))
    return monthly.groupingSets(
        [["course_id", "month"], ["course_id"]], "course_id", "month"
    ).agg(F.sum("events").alias("events"), approx_users.alias("users"))


def _with_category(course_sketches: DataFrame, platform: Platform) -> DataFrame:
    """Add `principal_category` to per-course sketches, avoiding a join on the raw log."""
    names = course_names(platform.courses, platform.categories)
    return course_sketches.join(
        names.select("courseid", "principal_category"), "courseid"
    )


def write_daily_sketches(
    platform: Platform, sketch_table: Table, day: date | None = None
) -> None:
    """Write one sketch per principal category and date, overwriting all dates or only `day`."""
    events = user_events(platform.log)
    if day:
        events = events.filter(
            col("timecreated").between(
                utc_midnight_seconds(day), utc_midnight_seconds(day) + DAY - 1
            )
        )
    course_sketches = events.groupBy(
        "courseid", utc_date("timecreated").alias("day")
    ).agg(
        count("*").alias("events"),
        hll_sketch_agg("userid", DAILY_SKETCH_BITS).alias("sketch"),
    )
    daily_sketches = (
        _with_category(course_sketches, platform)
        .groupBy("principal_category", "day")
        .agg(F.sum("events").alias("events"), hll_union_agg("sketch").alias("sketch"))
    )
    sketch_table.replace(daily_sketches, partitions=[str(day)] if day else None)


def estimate_trailing_reach(
    sketch_table: Table, as_of: date, ranges: Sequence[int]
) -> DataFrame:
    """Sum events and estimate users per category and trailing window from the sketch table."""
    dates = [
        str(as_of - timedelta(days=offset)) for offset in range(1, max(ranges) + 1)
    ]
    return (
        sketch_table.read(dates)
        .withColumn("days", explode(lit(list(ranges))))
        .filter(date_diff(lit(as_of), "day") <= col("days"))
        .groupBy("principal_category", "days")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def approx_category_reach(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: date | None = None,
    ranges: Sequence[int] = (7, 30, 180),
    day: date | None = None,
) -> DataFrame:
    """Estimate distinct users per principal category over trailing windows before `as_of`.

    Estimates come from the `daily_audiences` table, which is refreshed first. If `day` is given,
    only that partition is refreshed.
    """
    as_of = resolve_reporting_date(as_of)
    sketch_table = Store(spark, target).table("daily_audiences", partition=col("day"))
    write_daily_sketches(Platform(spark, source), sketch_table, day)
    return estimate_trailing_reach(sketch_table, as_of, ranges)


def approx_category_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of users shared by each pair of principal categories.

    To avoid a user-level self-join, each category is aggregated into one sketch. Category pairs are
    generated from row numbers and then joined to their two sketches.
    """
    platform = Platform(spark, source)
    course_sketches = (
        user_events(platform.log)
        .groupBy("courseid")
        .agg(theta_sketch_agg("userid", OVERLAP_SKETCH_BITS).alias("sketch"))
    )
    category_sketches = materialize(
        _with_category(course_sketches, platform)
        .filter("principal_category IS NOT NULL")
        .groupBy(col("principal_category").alias("name"))
        .agg(theta_union_agg("sketch", OVERLAP_SKETCH_BITS).alias("sketch"))
    )
    bucket = pmod(xxhash64("name"), 256)
    numbered = with_global_row_number(
        category_sketches.select("name"), "number", slices=[bucket], order=["name"]
    )
    pairs = (
        repeat_rows(numbered, col("number") - 1, "earlier")
        .selectExpr("name AS other", "earlier AS number")
        .join(numbered, "number")
        .selectExpr(
            "least(name, other) AS category_a", "greatest(name, other) AS category_b"
        )
    )
    for side in "ab":
        lookup = category_sketches.selectExpr(
            f"name AS category_{side}", f"sketch AS {side}"
        )
        pairs = pairs.join(lookup, f"category_{side}")
    return pairs.select(
        "category_a",
        "category_b",
        theta_sketch_estimate(theta_intersection("a", "b")).alias("shared_users"),
        theta_sketch_estimate(theta_union("a", "b", OVERLAP_SKETCH_BITS)).alias(
            "either_users"
        ),
    )
