"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from coursemart import Platform, courses, learners, marts
from coursemart.marts.roster import roster_rows
from coursemart.models.anomalies import build_account_features
from coursemart.operators.joins import (
    left_join_skewed,
    join_totals,
    aggregate_after_join,
    anti_join_stored,
)
from tests.support import physical_plan


@pytest.fixture
def folder(sources):
    return sources["generated"]


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def get_read_schemas(df):
    return " ".join(re.findall(r"ReadSchema: .*", physical_plan(df)))


def test_component_events_pushes_down_filter_and_avoids_shuffle(spark, folder):
    events = marts.component_events(spark, folder)

    assert "EqualTo(component,mod_bigbluebuttonbn)" in physical_plan(events)
    assert "other" not in get_read_schemas(events)
    assert count_shuffles(events) == 0


def test_roster_pushes_down_user_filter(spark, folder):
    assert "Not(EqualTo(deleted,1))" in physical_plan(
        roster_rows(Platform(spark, folder))
    )


def test_top_courses_are_limited_before_the_shuffle(spark, folder):
    top_courses = courses.top_courses_per_category(spark, folder)

    assert "row_number(), 5, Partial" in physical_plan(top_courses)


def test_study_time_reads_four_columns_and_shuffles_twice(spark, folder):
    weeks = learners.study_time(spark, folder)

    assert re.findall(r"(\w+):\w", get_read_schemas(weeks)) == [
        "id",
        "timecreated",
        "courseid",
        "userid",
    ]
    assert count_shuffles(weeks) == 2


def test_account_features_scan_log_once_without_joins(spark, folder):
    features = build_account_features(Platform(spark, folder).log, "UTC")

    assert get_read_schemas(features).count("ReadSchema") == 1
    assert "Join" not in physical_plan(features)


def test_sessions_do_not_rescan_log_after_aggregation(spark, folder):
    assert "userid" not in get_read_schemas(learners.user_sessions(spark, folder))


def test_anti_join_pushes_down_min_incoming_key_to_stored_table_scan(spark, folder):
    new_rows = anti_join_stored(
        spark.range(10**6, 10**6 + 5), Platform(spark, folder).log, "id"
    )

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,ScalarSubquery",
        physical_plan(new_rows),
    )


JOINS = {
    "rows with their totals": lambda df, keys_df: join_totals(
        df, df.groupBy("key").count(), "key"
    ),
    "owners with details": lambda df, keys_df: left_join_skewed(keys_df, df, "key"),
    "a join and its reduction": lambda df, keys_df: aggregate_after_join(
        df.join(keys_df, "key"), ["key"], F.max("value")
    ),
}


@pytest.mark.parametrize("join", JOINS)
def test_aqe_skew_join_applies_without_being_forced(spark, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    ids_df = session.range(200_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )

    digest = JOINS[join](skewed_df, ids_df.toDF("key")).selectExpr("max(hash(*))")
    digest.collect()

    assert "skew=true" in physical_plan(digest)
