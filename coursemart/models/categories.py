"""Prediction of a course's principal category (faculty) from its title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from coursemart.models.quality import is_held_out, report_quality
from coursemart.operators.joins import join_totals
from coursemart.plans.hierarchy import course_names
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store, Target


def _explode_title_words(courses: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("course_name"), lit(r"[\p{L}\p{N}]+"), 0)
    return courses.withColumn("word", explode(array_distinct(words)))


def fit_word_votes(training_data: DataFrame, min_share: float) -> DataFrame:
    """Fit the model as a table of `vote` weights per `word` and `label`.

    A word votes only for labels that cover at least `min_share` of the titles containing it, which
    bounds the labels per word. The weight rises steeply with that share, so one subject-specific
    word outweighs many generic ones, and is damped for rare words. Integer weights keep sums exact.
    """
    label_counts_df = (
        _explode_title_words(training_data)
        .groupBy("word", col("principal_category").alias("label"))
        .count()
    )
    word_totals_df = label_counts_df.groupBy("word").agg(F.sum("count").alias("titles"))
    return (
        join_totals(label_counts_df, word_totals_df, "word")
        .filter(col("count") >= min_share * col("titles"))
        .selectExpr(
            "word", "label", "ceil(1e12 * pow(count / (titles + 0.5), 6)) AS vote"
        )
    )


def course_category_suggestion(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    min_share: float = 0.05
) -> DataFrame:
    """Suggest each course's principal category from its title, to classify or reclassify it.

    `confidence` is the predicted label's share of the title's votes. Titles with no known words
    fall back to the most frequent category and its share of the training set. The model is a table,
    so neither the vocabulary nor the categories have to fit in memory.
    """
    platform = Platform(spark, source)
    courses_df = materialize(
        course_names(platform.courses, platform.categories).select(
            col("courseid").alias("course_id"),
            "course_name",
            "principal_category",
            is_held_out("courseid").alias("held_out"),
        )
    )
    train_df = courses_df.filter("principal_category IS NOT NULL AND NOT held_out")
    top_label = expr(
        "struct(min_by(label, struct(-vote, label)) AS label, max(vote) / sum(vote) AS share)"
    )
    majority_class = (
        train_df.groupBy(col("principal_category").alias("label"))
        .agg(count("*").alias("vote"))
        .agg(top_label)
        .scalar()
    )
    predictions_df = (
        join_totals(
            _explode_title_words(courses_df),
            fit_word_votes(train_df, min_share),
            "word",
        )
        .groupBy("course_id", "label")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("course_id")
        .agg(top_label.alias("elected"))
    )
    suggestions_df = materialize(
        courses_df.join(predictions_df, "course_id", "left")
        .withColumn("commonest", majority_class)
        .selectExpr(
            "course_id",
            "principal_category",
            "held_out",
            "coalesce(elected, commonest).label AS suggested_category",
            "coalesce(elected, commonest).share AS confidence",
            "commonest.label AS commonest",
        )
    )
    metrics_df = suggestions_df.filter(
        "held_out AND principal_category IS NOT NULL"
    ).selectExpr(
        "count(*) AS held_out_courses",
        "avg(int(suggested_category = principal_category)) AS accuracy",
        "avg(int(commonest = principal_category)) AS baseline_accuracy",
    )
    store = Store(spark, target)
    report_quality(store, "course_category_suggestion", metrics_df)
    return store.publish("course_category_suggestion", suggestions_df.drop("commonest"))
