"""Helpers for building small source tables and for comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from coursemart.jobs import get_reference_sql
from coursemart.sources import platform

TABLES = {
    "categories": platform.CATEGORIES,
    "courses": platform.COURSES,
    "next_courses": platform.NEXT_COURSES,
    "users": platform.USERS,
    "roles": platform.ROLES,
    "methods": platform.ENROLMENT_METHODS,
    "enrolments": platform.ENROLMENTS,
    "changes": platform.ENROLMENT_CHANGES,
    "weekly": platform.WEEKLY_COUNTERS,
    "monthly": platform.MONTHLY_COUNTERS,
    "log": platform.LOG,
    "lines": platform.LOG_LINES,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_dataset_path(name: str) -> str:
    """Return the directory of a generated dataset, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def to_epoch(timestamp: str) -> int:
    """Convert an ISO date or timestamp, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    """Build row dicts from space-separated column names, value tuples and constant columns."""
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null.

    The key (each table's first column) defaults to the 1-based row number.
    """
    assert tables.keys() <= TABLES.keys()
    source_dir.mkdir(parents=True)
    for alias, name in TABLES.items():
        schema = pq.read_schema(f"{get_dataset_path('sf0.001')}/{name}.parquet")
        rows = [
            {schema.names[0]: n} | row
            for n, row in enumerate(tables.get(alias, ()), start=1)
        ]
        assert all(row.keys() <= set(schema.names) for row in rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for file in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def query_duckdb(source_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and return its rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_multiset(df: DataFrame, columns: str = "*") -> Counter:
    """Collect the given space-separated columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns.split()).collect()))


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that the given columns contain exactly the expected rows, in any order."""
    assert_same_rows(list(collect_multiset(df, columns).elements()), list(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, allowing for floating-point summation error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, job, source_dir: str) -> None:
    """Assert that a job's output matches its reference SQL in columns, types and rows."""
    with connect_duckdb(source_dir) as connection:
        reference = connection.sql(get_reference_sql(job))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in reference.types
        ]
        expected_schema = dict(zip(reference.columns, types, strict=True))
        assert dict(df.dtypes) == expected_schema, f"{df.dtypes} != {expected_schema}"
        assert_same_rows(
            list(map(tuple, df.select(reference.columns).collect())),
            reference.fetchall(),
        )


def parquet_files(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time, to detect rewrites."""
    return {
        file: file.stat().st_mtime_ns
        for file in directory.rglob("*.parquet")
        if file.is_file()
    }


def get_rewritten_partitions(directory: Path, snapshot: dict[Path, int]) -> set[str]:
    """Return the partitions with files added or modified since a `parquet_files` snapshot."""
    changed_files = parquet_files(directory).items() - snapshot.items()
    return {
        file.parent.name.partition("=")[2].partition(".")[0]
        for file, _ in changed_files
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def inject_failure(df: DataFrame) -> DataFrame:
    """Rows whose computation fails partway with 'source is down'."""
    return df.filter("id < 3 OR raise_error('source is down') IS NULL")


class SimulatedInterrupt(Exception):
    """Raised to simulate external termination of a job."""


@contextmanager
def stopped_at(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Allow `after` calls to a method, then interrupt the block on the next call."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_interrupt(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedInterrupt
        return original(*args, **kwargs)

    with patch.object(owner, method, call_or_interrupt), pytest.raises(
        SimulatedInterrupt
    ):
        yield
