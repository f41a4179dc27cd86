"""Dropout risk prediction from learners' early course activity."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    log1p,
    sequence,
    when,
)

from coursemart.defaults import resolve_reporting_date
from coursemart.functions.codes import CONFERENCE_COMPONENT, is_write
from coursemart.functions.columns import floor_div
from coursemart.functions.epochs import DAY, week_start, window_start
from coursemart.models.quality import is_held_out, report_quality
from coursemart.operators.joins import stack
from coursemart.plans.events import course_events
from coursemart.plans.membership import MEMBER_KEY, rename_member_keys
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store

# Ends of the feature and label windows, in days since a user's first event in a course.
EARLY_DAYS = 28
OUTCOME_DAYS = 84


def _feature_aggregates() -> dict[str, Column]:
    """Return user-course feature aggregates, using only events with `age` below `EARLY_DAYS`."""
    age = col("age")
    is_early = age < EARLY_DAYS
    early_age = when(is_early, age)
    active_days_bitmask = bit_or(
        call_function("shiftleft", lit(1), early_age.cast("int"))
    )
    features = {
        "volume": log1p(count_if(is_early)),
        "writes": log1p(count_if(is_early & is_write())),
        "meetings": log1p(
            count_if(is_early & (col("component") == CONFERENCE_COMPONENT))
        ),
        "active_days": log1p(bit_count(active_days_bitmask)),
        "last_day": F.max(early_age) / EARLY_DAYS,
    }
    for week in range(EARLY_DAYS // 7):
        features[f"week_{week}"] = log1p(count_if(floor_div(age, 7) == week))
    return features


def build_early_features(log: DataFrame, as_of: date) -> DataFrame:
    """Build one feature row per user-course pair whose outcome is known by the reporting date.

    The join of events to start times includes a 14-day bucket to reduce skew from very busy pairs.
    """

    def to_fortnight_bucket(epoch_seconds: Column) -> Column:
        return floor_div(epoch_seconds, 14 * DAY)

    events_df = rename_member_keys(course_events(log)).withColumn(
        "fortnight", to_fortnight_bucket(col("timecreated"))
    )
    start = col("start")
    buckets = sequence(
        to_fortnight_bucket(start), to_fortnight_bucket(start + OUTCOME_DAYS * DAY)
    )
    start_times_df = (
        events_df.groupBy(*MEMBER_KEY)
        .agg(F.min("timecreated").alias("start"))
        .filter(start <= window_start(as_of, OUTCOME_DAYS))
        .withColumn("fortnight", explode(buckets))
    )
    return (
        events_df.join(start_times_df, [*MEMBER_KEY, "fortnight"])
        .withColumn("age", floor_div(expr("timecreated - start"), DAY))
        .filter(col("age") < OUTCOME_DAYS)
        .groupBy(
            "user_id", "course_id", week_start("start").cast("string").alias("intake")
        )
        .agg(
            count_if(col("age") < EARLY_DAYS).alias("early_events"),
            (F.max("age") < EARLY_DAYS).alias("dropped"),
            *(feature.alias(name) for name, feature in _feature_aggregates().items()),
        )
        .withColumn("held_out", is_held_out("user_id"))
    )


def train_dropout_model(profiles: DataFrame, max_passes: int = 1000) -> PipelineModel:
    """Fit a logistic regression on the user-course pairs outside the holdout set.

    The week of the first event is also a feature, since late starters soon reach the end of term.
    One all-zero example per class acts as a prior, so a platform with no history predicts 0.5.
    """
    feature_columns = list(_feature_aggregates())
    prior_df = profiles.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS dropped"
    )
    train_df = stack([profiles.filter("NOT held_out"), prior_df]).fillna(
        0, feature_columns
    )
    stages = [
        FeatureHasher(
            inputCols=["intake"], outputCol="intake_vector", numFeatures=1024
        ),
        VectorAssembler(
            inputCols=[*feature_columns, "intake_vector"], outputCol="features"
        ),
        LogisticRegression(regParam=0.005, maxIter=max_passes, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("label", expr("double(dropped)"))
    )
    if model.stages[-1].summary.totalIterations >= max_passes:
        raise ArithmeticError(f"the model did not settle in {max_passes} passes")
    return model


def _area_under_curve(df: DataFrame, score: Column) -> float:
    scored_df = df.select(
        score.cast("double").alias("rawPrediction"),
        col("dropped").cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator().evaluate(scored_df)


def dropout_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: date | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Use a user's first four weeks in a course to predict inactivity over the next eight.

    The model is saved as `dropout_model`; if `retrain` is false, the saved model is reused. Its
    holdout ROC AUC is reported alongside a baseline that uses only the early event count.
    """
    as_of = resolve_reporting_date(as_of)
    store = Store(spark, target)
    features_df = materialize(build_early_features(Platform(spark, source).log, as_of))
    model_path = store.folder("dropout_model")
    if retrain:
        train_dropout_model(features_df).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)

    scored_df = model.transform(features_df).select(
        "user_id",
        "course_id",
        "early_events",
        "dropped",
        "held_out",
        vector_to_array("probability")[1].alias("risk"),
    )
    risk_df = store.publish("dropout_risk", scored_df)
    holdout_df = risk_df.filter("held_out")
    has_both_classes = count_distinct("dropped") == 2
    metrics_df = holdout_df.agg(
        count("*").alias("held_out_pairs"),
        when(has_both_classes, _area_under_curve(holdout_df, col("risk"))).alias("auc"),
        when(
            has_both_classes, _area_under_curve(holdout_df, -col("early_events"))
        ).alias("baseline_auc"),
    )
    report_quality(store, "dropout_risk", metrics_df)
    return risk_df
