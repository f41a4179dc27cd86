"""Tests that the models outperform simple baselines on held-out data without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from coursemart import Platform, models
from coursemart.models.anomalies import build_account_features
from coursemart.models.dropout import build_early_features, train_dropout_model
from coursemart.models.segments import TOOLS, fit_centres, compute_tool_shares
from coursemart.operators.networks import propagate_labels
from coursemart.sources.platform import LOG, WEEKLY_COUNTERS
from coursemart.sources.store import Store
from tests.support import (
    query_duckdb,
    assert_rows,
    assert_same_rows,
    to_epoch,
    collect_multiset,
    get_dataset_path,
    table,
)

DAY = 86400

DROPOUT_FACTS_SQL = """
    SELECT userid, courseid, count(*) FILTER (age < 28), NOT bool_or(age >= 28 AND age < 84),
           userid % 5 = 0
    FROM (
        SELECT *,
               (timecreated - min(timecreated) OVER (PARTITION BY userid, courseid)) / 86400 AS age
        FROM mdl_logstore_standard_log WHERE userid > 0 AND courseid > 0
    )
    GROUP BY userid, courseid
    HAVING min(timecreated) <= epoch(DATE '2024-06-29' - 84)
"""

TAKEN_COURSES_SQL = """
    SELECT userid, courseid,
           userid % 5 = 0 AND count(*) OVER own > 1 AND max(e.id) = max(max(e.id)) OVER own
    FROM mdl_user_enrolments e JOIN mdl_enrol m ON m.id = enrolid JOIN mdl_role r ON r.id = roleid
    WHERE userid IS NOT NULL AND courseid IS NOT NULL AND shortname = 'student'
    GROUP BY userid, courseid
    WINDOW own AS (PARTITION BY userid)
"""

FORECAST_FACTS_SQL = """
    WITH weeks AS (
        SELECT courseid, statsreads,
               date_trunc('week', make_timestamp((timeend - 1) * 1000000))::DATE + 7 AS ends
        FROM mdl_stats_user_weekly WHERE stattype = 'activity' AND courseid IS NOT NULL
    )
    SELECT courseid, week_end, coalesce(sum(statsreads) FILTER (ends = week_end), 0),
           coalesce(sum(statsreads) FILTER (ends = DATE '2024-05-27'), 0)
    FROM (SELECT *, DATE '2024-05-27' + unnest([7, 14, 21, 28]) AS week_end FROM weeks)
    GROUP BY courseid, week_end
    HAVING bool_or(ends BETWEEN DATE '2024-05-06' AND DATE '2024-05-27')
"""


def read_quality_metrics(spark, target, job_name):
    return Store(spark, target).mart(f"{job_name}_quality").read().first()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("name", models.__all__)
def test_empty_source_returns_no_rows(spark, sources, name):
    assert getattr(models, name)(spark, sources["empty"]).collect() == []


def test_dropout_risk_auc_beats_early_event_count_baseline(spark, target):
    risks = models.dropout_risk(spark, get_dataset_path("sf0.1"), target).toPandas()
    holdout = risks[risks.held_out]
    auc = area_under_curve(holdout.risk, holdout.dropped)

    assert len(holdout) >= 1000
    assert auc > area_under_curve(-holdout.early_events, holdout.dropped)
    assert read_quality_metrics(spark, target, "dropout_risk").auc == pytest.approx(
        auc, abs=0.005
    )


def test_dropout_risk_has_no_leakage_from_future_events_or_holdout_labels(
    spark, sources, target
):
    source_dir = sources["awkward"]
    risks = models.dropout_risk(spark, source_dir, target)
    assert_rows(
        risks,
        "user_id course_id early_events dropped held_out",
        *query_duckdb(source_dir, DROPOUT_FACTS_SQL),
    )
    original_scores = collect_multiset(risks, "user_id course_id risk")
    assert all(0 <= risk <= 1 for _, _, risk in original_scores)

    log = Platform(spark, source_dir).log.withColumn(
        "age",
        expr("timecreated - min(timecreated) OVER (PARTITION BY userid, courseid)"),
    )
    is_early = col("age") < 28 * DAY
    rescored = models.dropout_risk(
        spark, {LOG: log.where(is_early)}, target, retrain=False
    )
    assert_rows(rescored, "user_id course_id risk", *original_scores)

    retrained = models.dropout_risk(
        spark, {LOG: log.where(is_early | (col("userid") % 5 != 0))}
    )
    assert_rows(retrained, "user_id course_id risk", *original_scores)


def test_segment_inertia_does_not_exceed_most_used_tool_baseline(spark, target):
    users = models.learner_segments(
        spark, get_dataset_path("sf0.01"), target
    ).toPandas()
    shares = users[list(TOOLS)]

    def compute_inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = shares.groupby(users.segment).mean()
    nearest_centroid = (
        ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert np.allclose(shares.sum(axis=1), 1)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert compute_inertia(users.segment) <= compute_inertia(shares.idxmax(axis=1))
    assert (nearest_centroid == users.segment).mean() >= 0.95
    segment_sizes = Store(spark, target).mart("segments").read()
    assert_rows(
        segment_sizes, "segment users", *users.segment.value_counts().to_dict().items()
    )


def test_users_with_equal_tool_shares_get_same_segment(spark, source):
    events = table(
        "userid component",
        *[(1, "mod_quiz"), (1, "mod_forum"), (1, "core")],
        *[(2, "mod_quiz"), (2, "mod_forum")] * 3,
        *[(3, "mod_resource"), (3, "MOD_QUIZ"), (0, "mod_quiz"), (4, None)],
    )
    users = models.learner_segments(spark, source(log=events))

    assert_rows(
        users,
        "user_id resource_share quiz_share",
        (1, 0.0, 0.5),
        (2, 0.0, 0.5),
        (3, 1.0, 0.0),
    )
    segment_by_user = dict(collect_multiset(users, "user_id segment").keys())
    assert segment_by_user[1] == segment_by_user[2] != segment_by_user[3]


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
def test_recommendations_exclude_known_courses_and_beat_popularity_baseline(
    spark, sources, target, data
):
    source_dir = sources.get(data) or get_dataset_path(data)
    train_by_user = {}
    holdout_by_user = {}
    student_counts = {}
    for user, course, is_held_out in query_duckdb(source_dir, TAKEN_COURSES_SQL):
        if is_held_out:
            holdout_by_user[user] = course
        else:
            train_by_user.setdefault(user, set()).add(course)
            student_counts[course] = student_counts.get(course, 0) + 1
    popular_courses = sorted(
        student_counts, key=lambda course: (-student_counts[course], course)
    )

    recommendations = {user: [] for user in train_by_user}
    for row in (
        models.course_recommendations(spark, source_dir, target)
        .orderBy("place")
        .collect()
    ):
        recommendations[row.user_id].append(row)
    hits = baseline_hits = 0
    for user, rows in recommendations.items():
        eligible = [
            course for course in popular_courses if course not in train_by_user[user]
        ]
        courses = {row.course_id for row in rows}
        assert [row.place for row in rows] == list(range(1, len(eligible[:5]) + 1))
        assert len(courses) == len(rows) and courses <= set(eligible)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(row.hidden_course == holdout_by_user.get(user) for row in rows)
        hits += holdout_by_user.get(user) in courses
        baseline_hits += holdout_by_user.get(user) in eligible[:5]

    metrics = read_quality_metrics(spark, target, "course_recommendations")
    assert tuple(metrics) == (
        len(holdout_by_user),
        hits / len(holdout_by_user),
        baseline_hits / len(holdout_by_user),
    )
    assert hits > baseline_hits or len(holdout_by_user) < 400


def test_forecast_error_is_lower_than_naive_baseline(spark, target):
    weeks = models.course_activity_forecast(
        spark, get_dataset_path("sf0.1"), target
    ).toPandas()
    absolute_error = (weeks.forecast - weeks.actual).abs().sum()

    assert absolute_error < (weeks.last_known - weeks.actual).abs().sum()
    assert read_quality_metrics(
        spark, target, "course_activity_forecast"
    ).absolute_error == pytest.approx(absolute_error)


def test_forecast_ignores_counters_after_forecast_origin(spark, sources):
    source_dir = sources["awkward"]
    weeks = models.course_activity_forecast(spark, source_dir)
    assert_rows(
        weeks,
        "courseid week_end actual last_known",
        *query_duckdb(source_dir, FORECAST_FACTS_SQL),
    )
    forecasts = collect_multiset(weeks, "courseid week_end forecast")
    assert all(0 <= forecast < float("inf") for _, _, forecast in forecasts)

    history = Platform(spark, source_dir).weekly.where(
        col("timeend") <= to_epoch("2024-05-27")
    )
    history_only_forecasts = models.course_activity_forecast(
        spark, {WEEKLY_COUNTERS: history}
    )
    assert_rows(history_only_forecasts, "courseid week_end forecast", *forecasts)


def test_forecast_includes_course_without_training_history(spark, source):
    counter = {"courseid": 7, "timeend": to_epoch("2024-05-27"), "stattype": "activity"}
    weeks = models.course_activity_forecast(spark, source(weekly=[counter]))

    assert_rows(
        weeks,
        "week_end forecast",
        *((date(2024, 6, day), 0.0) for day in (3, 10, 17, 24)),
    )


def test_title_classifier_halves_errors_of_majority_class_baseline(spark, target):
    courses = models.course_category_suggestion(
        spark, get_dataset_path("sf0.1"), target
    ).toPandas()
    labelled = courses.dropna(subset="principal_category")
    holdout = labelled[labelled.held_out]
    majority_class = labelled[~labelled.held_out].principal_category.mode()[0]
    is_correct = holdout.suggested_category == holdout.principal_category

    assert (
        2 * (~is_correct).sum() <= (holdout.principal_category != majority_class).sum()
    )
    assert courses.confidence.between(0, 1).all()
    metrics = read_quality_metrics(spark, target, "course_category_suggestion")
    assert metrics.accuracy == pytest.approx(is_correct.mean())


def test_category_suggestions_use_only_training_titles(spark, source):
    categories = table(
        "id name path",
        *[(1, "Arts", "/1"), (2, "Health", "/2"), (3, "Law", "/3")],
        *[(11, "a", "/1/11"), (12, "h", "/2/12"), (13, "l", "/3/13")],
    )
    courses = table(
        "id category fullname",
        *[(1, 11, "Drawing"), (2, 11, "Painting"), (3, 12, "Nursing basics")],
        *[(5, 13, "Torts"), (6, None, " NURSING BASICS "), (7, 99, None)],
    )
    suggestions = models.course_category_suggestion(
        spark, source(categories=categories, courses=courses)
    )

    by_course = {row.course_id: row[-2:] for row in suggestions.collect()}
    assert by_course[3] == by_course[6] == ("Health", 1.0)
    assert by_course[5] == by_course[7] == ("Arts", 2 / 3)
    untrained = models.course_category_suggestion(spark, source(courses=courses[:1]))
    assert_rows(untrained, "suggested_category confidence", (None, None))


def test_scripted_and_shared_accounts_are_flagged_as_anomalies(spark, source):
    noon = to_epoch("2024-03-04 17:00")
    normal_events = [
        {
            "userid": user,
            "timecreated": noon + day * DAY + click * 60,
            "ip": f"192.0.2.{user}",
        }
        for user in range(1, 41)
        for day in range(5)
        for click in range(3 + user % 4)
    ]
    scripted_events = [
        {"userid": 50, "timecreated": noon + n, "ip": "192.0.2.50"} for n in range(900)
    ]
    shared_account_events = [
        {"userid": 51, "timecreated": noon + n // 4 * DAY, "ip": f"10.{n}.0.1"}
        for n in range(30)
    ]
    users = table("id username deleted", (1, "ana", 0), (51, "gone", 1))
    scores = models.unusual_accounts(
        spark,
        source(
            log=normal_events + scripted_events + shared_account_events, users=users
        ),
    )

    assert scores.count() == 42
    assert_same_rows(
        list(collect_multiset(scores.where("unusual"), "user_id account_state reason")),
        [(50, "unknown", "peak_hour_events"), (51, "deleted", "networks")],
    )


def test_iterative_algorithms_raise_if_not_converged_within_max_passes(spark, sources):
    log = Platform(spark, sources["generated"]).log
    edges = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 1)], "source long, target long, weight long"
    )
    features = build_early_features(log, date(2024, 6, 29))
    algorithm_inputs = {
        propagate_labels: edges,
        fit_centres: compute_tool_shares(log),
        train_dropout_model: features,
    }

    for algorithm, df in algorithm_inputs.items():
        with pytest.raises(ArithmeticError, match="did not settle in 1 passes"):
            algorithm(df, max_passes=1)


def test_account_features_count_hours_and_ip_addresses_separately(spark):
    events = [
        (1, 10, "10.0.0.1", "viewed", "course"),
        (1, 20, "10.0.0.2", "failed", "user_login"),
        (1, 6 * 3600, None, "viewed", "course"),
        (1, 36 * 3600, "172.16.0.1", None, None),
        (2, 12 * 3600, None, "viewed", "course"),
        (0, 10, "10.0.0.1", "failed", "user_login"),
    ]
    schema = "userid long, timecreated long, ip string, action string, target string"

    features = build_account_features(spark.createDataFrame(events, schema), "UTC")

    assert sorted(features.collect()) == [
        (1, 4, 0.5, 1.5, 2.0, 2, 1, 3, 2),
        (2, 1, 0.0, 1.0, 1.0, 1, 0, 0, 0),
    ]
