"""Platform audience metrics: active users, usage patterns and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
)

from coursemart.defaults import CAMPUS_ZONE
from coursemart.functions.columns import or_zero, sum_or_zero
from coursemart.functions.epochs import (
    WEEK,
    from_epoch_day,
    to_epoch_day,
    day_of_week,
    hour_of_day,
    local_seconds,
    utc_date,
    week_start,
)
from coursemart.plans.events import user_events
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def active_users_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts for each day of the log.

    Each active day has a lifetime of 30 days, or until the user's next active day if sooner, so no
    user is counted twice. Users are aggregated by active day and lifetime first, and only those
    counts are exploded across the calendar.
    """
    user_window = Window.partitionBy("userid").orderBy("active")
    activity_counts = materialize(
        user_events(Platform(spark, source).log)
        .select("userid", to_epoch_day("timecreated").alias("active"))
        .distinct()
        .select(
            "active",
            least(lead("active").over(user_window) - col("active"), lit(30)).alias(
                "lifetime"
            ),
            lag("active").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("active", "lifetime")
        .agg(count("*").alias("users"), count_if("is_new").alias("newcomers"))
    )
    exploded_counts = activity_counts.withColumn(
        "age", expr("explode(sequence(0, lifetime - 1))")
    )
    calendar = activity_counts.selectExpr("sequence(min(active), max(active)) AS days")
    return (
        calendar.select(explode("days").alias("day"))
        .join(exploded_counts, expr("day = active + age"), "left")
        .groupBy(from_epoch_day("day").alias("day"))
        .agg(
            sum_or_zero(expr("if(age = 0, users, 0)")).alias("daily_users"),
            sum_or_zero(expr("if(age < 7, users, 0)")).alias("weekly_users"),
            sum_or_zero("users").alias("monthly_users"),
            sum_or_zero(expr("if(age = 0, newcomers, 0)")).alias("new_users"),
        )
        .withColumn("stickiness", try_divide("daily_users", "monthly_users"))
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    cohort_activity = materialize(
        user_events(Platform(spark, source).log)
        .select("userid", week_start("timecreated").alias("week"))
        .distinct()
        .withColumn("cohort", F.min("week").over(Window.partitionBy("userid")))
        .groupBy("cohort", "week")
        .agg(count("*").alias("active_users"))
    )
    cohorts = cohort_activity.filter("week = cohort").select(
        "cohort",
        col("active_users").alias("cohort_size"),
        cohort_activity.agg(F.max("week")).scalar().alias("last_week"),
    )
    weeks = posexplode(sequence("cohort", "last_week", lit(WEEK)))
    return (
        cohorts.select("cohort", "cohort_size", weeks.alias("week_offset", "week"))
        .join(cohort_activity, ["cohort", "week"], "left")
        .select(
            utc_date("cohort").alias("cohort_week"),
            "week_offset",
            "cohort_size",
            or_zero("active_users").alias("active_users"),
        )
        .withColumn("retention", expr("active_users / cohort_size"))
    )


def usage_heatmap(
    spark: SparkSession, source: Source, *, zone: str = CAMPUS_ZONE
) -> DataFrame:
    """Aggregate component usage by local weekday (1 is Monday) and hour for support planning."""
    component_total = F.sum("events").over(Window.partitionBy("component"))
    return (
        user_events(Platform(spark, source).log)
        .withColumn("local", local_seconds("timecreated", zone))
        .withColumns({"weekday": day_of_week("local"), "hour": hour_of_day("local")})
        .groupBy("component", "weekday", "hour")
        .agg(count("*").alias("events"), count_distinct("userid").alias("users"))
        .withColumn("share", col("events") / component_total)
    )
