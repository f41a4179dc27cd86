"""Usage distributions across users and IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from coursemart.functions.epochs import utc_month, utc_time
from coursemart.operators.joins import join_totals
from coursemart.plans.counters import both_grains
from coursemart.sources.platform import Platform, Source

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_reads_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median and upper percentiles of reads per counter, to set engagement thresholds.

    Each estimate is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    period_stats = (
        both_grains(Platform(spark, source))
        .filter("timeend IS NOT NULL AND statsreads IS NOT NULL")
        .groupBy("type_stat", "timeend", "stattype")
        .agg(
            count("*").alias("counters"),
            F.max("statsreads").alias("max_reads"),
            percentile_approx("statsreads", list(_QUANTILES.values()), accuracy).alias(
                "cuts"
            ),
        )
    )
    quantiles = {name: col("cuts")[index] for index, name in enumerate(_QUANTILES)}
    return period_stats.withColumns({"timeend": utc_time("timeend"), **quantiles}).drop(
        "cuts"
    )


def heavy_addresses(
    spark: SparkSession, source: Source, *, percent: float = 1.0
) -> DataFrame:
    """Find IP addresses with at least `percent` of a month's events, such as gateways and crawlers.

    Counts are exact. Partial aggregation before the shuffle reduces heavy hitters the most, so
    they do not cause skew.
    """
    ip_counts = (
        Platform(spark, source)
        .log.filter("ip IS NOT NULL")
        .groupBy(utc_month("timecreated").alias("month"), "ip")
        .agg(count("*").alias("events"))
    )
    monthly_totals = ip_counts.groupBy("month").agg(
        F.sum("events").alias("month_events")
    )
    return join_totals(ip_counts, monthly_totals, "month").filter(
        col("events") * 100 >= col("month_events") * percent
    )
