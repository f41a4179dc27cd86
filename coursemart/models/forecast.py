"""Forecast weekly reads for each active course."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    try_divide,
    try_element_at,
)

from coursemart.defaults import resolve_reporting_date
from coursemart.functions.columns import or_zero, sum_or_zero
from coursemart.models.quality import report_quality
from coursemart.plans.counters import aggregate_weekly_reads
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store, Target

# Lookback window, forecast horizon, and the number of earlier weekly forecast origins used to
# build training examples.
RECENT_WEEKS = 4
HORIZON_WEEKS = 4
TRAINING_WEEKS = 6

# Hyperparameter grid: the weight decay for older weeks, and a scale factor for the smoothed level.
DECAYS = (0.25, 0.5, 0.75, 1.0)
FACTORS = tuple(step / 20 for step in range(8, 29))


def _reads_at_offset(week_offset: Column | int) -> Column:
    return try_element_at("reads", date_add("origin", week_offset * 7))


def _build_examples(series: DataFrame, origins: list[date]) -> DataFrame:
    """Build `recent` lags (newest first) and the `actual` value per course, origin and horizon."""
    lagged_reads = [_reads_at_offset(-lag) for lag in range(RECENT_WEEKS)]
    return (
        series.withColumn("origin", explode(lit(origins)))
        .filter(coalesce(*lagged_reads).isNotNull())
        .withColumn("recent", array(*map(or_zero, lagged_reads)))
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_WEEKS))))
        .select(
            "courseid",
            "recent",
            "ahead",
            date_add("origin", col("ahead") * 7).alias("week_end"),
            or_zero(_reads_at_offset(col("ahead"))).alias("actual"),
        )
    )


def _smoothed_level() -> Column:
    """Return the exponentially weighted mean of recent reads, with weights of `decay` ** lag.

    Each week is capped at about twice the second highest, so crawler spikes are not forecast.
    """
    outlier_cap = 2 * sort_array("recent", asc=False)[1] + 1
    weights = [F.pow("decay", lag) for lag in range(RECENT_WEEKS)]
    weighted = (
        least(col("recent")[lag], outlier_cap) * w for lag, w in enumerate(weights)
    )
    return greatest(sum(weighted) / sum(weights), lit(0.0))


def _select_best_params(examples: DataFrame) -> DataFrame:
    """Grid-search the decay and factor that minimize absolute training error for each horizon.

    An example's error is level * abs(factor - actual / level). Examples are therefore
    pre-aggregated by the ratio actual / level, and the factors are evaluated on those aggregates.
    """
    ratio = least(F.round(try_divide("actual", "level"), 2), lit(max(FACTORS)))
    return (
        examples.withColumn("decay", explode(lit(list(DECAYS))))
        .withColumn("level", _smoothed_level())
        .groupBy("ahead", "decay", ratio.alias("ratio"))
        .agg(F.sum("level").alias("level"), F.sum("actual").alias("actual"))
        .withColumn("factor", explode(lit(list(FACTORS))))
        .groupBy("ahead", "decay", "factor")
        .agg(F.round(expr("sum(abs(factor * level - actual))"), 3).alias("error"))
        .groupBy("ahead")
        .agg(
            expr("min(struct(error, abs(factor - 1) AS change, decay, factor)) AS best")
        )
        .select("ahead", "best.decay", "best.factor")
    )


def course_activity_forecast(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date | None = None
) -> DataFrame:
    """Forecast each active course's reads for the last four full weeks, using earlier weeks.

    A single smoothing model is fitted across all courses, on earlier weeks only. Its error is
    reported alongside that of a naive baseline that repeats the last known week.
    """
    as_of = resolve_reporting_date(as_of)
    end = as_of - timedelta(days=as_of.weekday())
    origin = end - timedelta(weeks=HORIZON_WEEKS)
    train_origins = [
        origin - timedelta(weeks=lag) for lag in range(1, TRAINING_WEEKS + 1)
    ]
    start = train_origins[-1] - timedelta(weeks=RECENT_WEEKS - 1)
    series = materialize(
        aggregate_weekly_reads(Platform(spark, source).weekly, start, end)
    )

    best_params = materialize(
        _select_best_params(
            _build_examples(series, train_origins).filter(col("week_end") <= origin)
        )
    )
    predictions = (
        _build_examples(series, [origin])
        .join(best_params, "ahead", "left")
        .fillna(1.0, ["decay", "factor"])
        .select(
            "courseid",
            "week_end",
            "actual",
            col("recent")[0].alias("last_known"),
            (col("factor") * _smoothed_level()).alias("forecast"),
        )
    )
    store = Store(spark, target)
    forecasts = store.publish("course_activity_forecast", predictions)
    metrics = forecasts.agg(
        count("*").alias("course_weeks"),
        sum_or_zero(expr("abs(forecast - actual)")).alias("absolute_error"),
        sum_or_zero(expr("abs(last_known - actual)")).alias("baseline_absolute_error"),
    )
    report_quality(store, "course_activity_forecast", metrics)
    return forecasts
