"""Tests for JDBC sources and targets, using embedded Derby."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from coursemart import Database, Platform, stages
from coursemart.sources.database import build_range_predicates
from coursemart.sources.platform import COURSES, LOG_LINES
from coursemart.sources.store import Store
from tests.support import TABLES, assert_rows, inject_failure


@pytest.fixture(scope="module")
def platform_database(spark, sources):
    database = replace(Database.embedded(spark), connections=3)
    for name in set(TABLES.values()) - {LOG_LINES}:
        Platform(spark, sources["awkward"]).table(name).write.jdbc(database.url, name)
    return database


@pytest.fixture
def reporting(spark):
    return Store(spark, Database.embedded(spark, "reporting"))


def test_skewed_ids_are_read_into_balanced_partitions(spark, reporting):
    outliers_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (None,)], "id long")
    published_df = reporting.publish("numbers", spark.range(797).union(outliers_df))

    partition_sizes = [
        row["count"]
        for row in published_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800
    assert len(partition_sizes) == 8 and max(partition_sizes) < 110


def test_source_failure_preserves_existing_table(spark, reporting):
    mart = reporting.mart("numbers")
    assert not mart.exists()
    mart.replace(spark.range(2))

    with pytest.raises(Exception, match="source is down"):
        mart.replace(inject_failure(spark.range(5)))

    assert_rows(mart.read(), "id", (0,), (1,))


def test_detects_duplicate_inserts_from_task_retry(spark, reporting, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def insert_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", insert_twice)
    with pytest.raises(RuntimeError, match="holds 4 rows after the load instead of 2"):
        reporting.mart("numbers").replace(spark.range(2))


def test_exists_raises_when_database_is_unreachable(spark, reporting, tmp_path):
    unreachable_db = replace(reporting.target, url=f"jdbc:derby:{tmp_path}/nowhere")

    with pytest.raises(Exception, match="not found"):
        Store(spark, unreachable_db).mart("numbers").exists()


def test_boolean_flags_are_cast_to_integers(spark, reporting):
    reporting.mart("mdl_user").replace(
        spark.range(2).selectExpr("id", "id = 1 AS deleted")
    )

    users_df = Platform(spark, reporting.target).users
    assert users_df.dtypes == [("id", "bigint"), ("deleted", "int")]


def test_database_repr_hides_credentials():
    # The URL and password are dummy test values.
    database = Database(
        "jdbc:mysql://db.example.org/x?password=not-real", {"password": "not-real"}
    )

    assert "not-real" not in repr(database)
    assert database.quoted("id") == "`id`"


@pytest.mark.parametrize(
    "dialect, quoted",
    [("mysql", '`a``"b`'), ("mariadb", '`a``"b`'), ("postgresql", '"a`""b"')],
)
def test_identifiers_use_dialect_specific_quoting(dialect, quoted):
    assert Database(f"jdbc:{dialect}://db.example.org/x").quoted('a`"b') == quoted


def test_range_predicates_cover_every_row_exactly_once():
    assert build_range_predicates("`id`", []) is None
    assert build_range_predicates("`id`", [-5, 9]) == [
        "(`id` < -5 OR `id` IS NULL)",
        "`id` >= -5 AND `id` < 9",
        "`id` >= 9",
    ]
    assert (
        build_range_predicates('"time"', [datetime(2024, 1, 2)])[1]
        == "\"time\" >= '2024-01-02 00:00:00'"
    )


@pytest.mark.parametrize(
    "state, missing", [("42P01", True), ("42S02", True), ("28000", False)]
)
def test_exists_returns_false_only_for_missing_table_sqlstate(
    spark, monkeypatch, state, missing
):
    def raise_sql_error(*args):
        cause = spark._jvm.java.sql.SQLException("made up for the test", state)
        raise Py4JJavaError("refused", spark._jvm.RuntimeException("wrapped", cause))

    monkeypatch.setattr(Database, "columns_of", raise_sql_error)
    mart = Store(spark, Database("jdbc:postgresql://db.example.org/x")).mart("numbers")
    with nullcontext() if missing else pytest.raises(Py4JJavaError):
        assert not mart.exists()
