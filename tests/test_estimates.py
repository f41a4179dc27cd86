"""Tests that estimates stay within their error bounds, even when sketches reach capacity."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from coursemart import Platform, estimates
from coursemart.estimates.audiences import estimate_trailing_reach
from coursemart.sources.platform import CATEGORIES, COURSES, LOG
from coursemart.sources.store import Store
from tests.support import (
    query_duckdb,
    assert_rows,
    to_epoch,
    collect_multiset,
    parquet_files,
    table,
)

DATASETS = ["generated", "awkward", "empty"]

CATEGORIZED_EVENTS_SQL = """
    WITH placed AS (
        SELECT userid, top.name, make_timestamp(l.timecreated * 1000000)::DATE AS day
        FROM mdl_logstore_standard_log l
        JOIN mdl_course c ON c.id = courseid
        LEFT JOIN mdl_course_categories k ON k.id = c.category
        LEFT JOIN mdl_course_categories top
            ON top.id::VARCHAR = string_split(k.path, '/')[2:-2][1]
        WHERE userid > 0
    )
"""


def assert_user_counts_close(result_df, exact_rows):
    """Assert that the last column is within 5% or 2 users, and all other columns match exactly."""
    estimated_counts = {tuple(row[:-1]): row[-1] for row in result_df.collect()}
    assert result_df.count() == len(exact_rows)
    assert estimated_counts == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.05, abs=2
    )


@pytest.fixture
def crowd(spark, source):
    """Build tables with users 1-200,000 in an Arts course and 150,001-400,000 in a Health course."""
    dimensions = Platform(
        spark,
        source(
            categories=table(
                "id name path",
                (1, "Arts", "/1"),
                (2, "Health", "/2"),
                (3, "", "/1/3"),
                (4, "", "/2/4"),
            ),
            courses=table("id category", (1, 3), (2, 4)),
        ),
    )
    arts_df = spark.range(1, 200_001).selectExpr("id AS userid", "1L AS courseid")
    health_df = spark.range(150_001, 400_001).selectExpr(
        "id AS userid", "2L AS courseid"
    )
    log_df = arts_df.union(health_df).withColumn(
        "timecreated", to_epoch("2024-06-23") + col("userid")
    )
    return {LOG: log_df, COURSES: dimensions.courses, CATEGORIES: dimensions.categories}


@pytest.mark.parametrize("data", DATASETS)
def test_course_users(spark, sources, data):
    exact_sql = """
        SELECT courseid, date_trunc('month', make_timestamp(timecreated * 1000000))::DATE AS month,
               count(*), count(DISTINCT userid)
        FROM mdl_logstore_standard_log WHERE userid > 0 AND courseid > 0
        GROUP BY courseid, ROLLUP (month)
    """
    source_dir = sources[data]
    assert_user_counts_close(
        estimates.approx_course_users(spark, source_dir),
        query_duckdb(source_dir, exact_sql),
    )


@pytest.mark.parametrize("data", DATASETS)
def test_category_reach(spark, sources, data):
    exact_sql = """
        SELECT name, days, count(*), count(DISTINCT userid)
        FROM (SELECT *, unnest([7, 30, 180]) AS days FROM placed)
        WHERE day BETWEEN DATE '2024-06-29' - days AND DATE '2024-06-28'
        GROUP BY ALL
    """
    reach_df = estimates.approx_category_reach(spark, sources[data])
    assert_user_counts_close(
        reach_df, query_duckdb(sources[data], CATEGORIZED_EVENTS_SQL + exact_sql)
    )


@pytest.mark.parametrize("data", DATASETS)
def test_category_overlap_is_exact_for_small_audiences(spark, sources, data):
    audiences_sql = "SELECT name, list(DISTINCT userid) FROM placed WHERE name NOT NULL GROUP BY ALL"
    category_users = {
        name: set(ids)
        for name, ids in query_duckdb(
            sources[data], CATEGORIZED_EVENTS_SQL + audiences_sql
        )
    }
    expected = [
        (
            a,
            b,
            len(category_users[a] & category_users[b]),
            len(category_users[a] | category_users[b]),
        )
        for a in category_users
        for b in category_users
        if a < b
    ]
    assert_rows(estimates.approx_category_overlap(spark, sources[data]), "*", *expected)


@pytest.mark.parametrize("data", DATASETS)
def test_reads_quantiles_are_observed_values_within_rank_error(spark, sources, data):
    grouped_reads_sql = """
        SELECT type_stat, make_timestamp(timeend * 1000000), stattype, list(statsreads)
        FROM (SELECT *, 'weekly' AS type_stat FROM mdl_stats_user_weekly
              UNION ALL SELECT *, 'monthly' FROM mdl_stats_user_monthly)
        WHERE timeend IS NOT NULL AND statsreads IS NOT NULL
        GROUP BY ALL
    """
    reads_by_group = {
        row[:3]: row[3] for row in query_duckdb(sources[data], grouped_reads_sql)
    }
    rows = estimates.approx_reads_quantiles(spark, sources[data]).collect()

    assert len(rows) == len(reads_by_group)
    for row in rows:
        reads = reads_by_group[row[:3]]
        assert (row.counters, row.max_reads) == (len(reads), max(reads))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in reads
            assert sum(value < estimate for value in reads) <= (quantile + 0.005) * len(
                reads
            )
            assert sum(value <= estimate for value in reads) >= (
                quantile - 0.005
            ) * len(reads)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, crowd):
    overlap = estimates.approx_category_overlap(spark, crowd).first()
    assert overlap.either_users == pytest.approx(400_000, rel=0.05)
    assert overlap.shared_users == pytest.approx(50_000, abs=0.02 * 400_000)

    reach_df = estimates.approx_category_reach(spark, crowd, ranges=[7])
    assert_user_counts_close(
        reach_df, [("Arts", 7, 200_000, 200_000), ("Health", 7, 250_000, 250_000)]
    )


def test_duplicate_rows_do_not_change_user_estimates(spark, crowd):
    baseline_df = estimates.approx_course_users(spark, crowd)
    with_duplicates_df = estimates.approx_course_users(
        spark, {LOG: crowd[LOG].union(crowd[LOG]).repartition(5)}
    )

    assert_user_counts_close(
        baseline_df.filter("month IS NULL"),
        [(1, None, 200_000, 200_000), (2, None, 250_000, 250_000)],
    )
    assert collect_multiset(
        with_duplicates_df, "course_id month users"
    ) == collect_multiset(baseline_df, "course_id month users")


def test_reprocessing_date_overwrites_only_its_partition(spark, source, target):
    def make_source(*events):
        return source(
            courses=[{"id": 1}], log=table("userid timecreated", *events, courseid=1)
        )

    thursday = to_epoch("2024-06-27")
    friday = to_epoch("2024-06-28")
    estimates.approx_category_reach(
        spark, make_source((1, thursday), (2, friday)), target
    )
    files_before = parquet_files(Path(target))
    corrected_source = make_source((9, thursday), (1, friday), (3, friday), (4, friday))
    estimates.approx_category_reach(
        spark, corrected_source, target, day=date(2024, 6, 28)
    )

    summaries = Store(spark, target).table("daily_audiences")
    reach_df = estimate_trailing_reach(summaries, date(2024, 6, 29), [1, 2])
    assert_rows(reach_df, "days events users", (1, 3, 3), (2, 4, 3))
    assert len(parquet_files(Path(target)).items() - files_before.items()) == 1
