"""Tests for the queries' reference SQL, physical plans and CLI."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from coursemart.cli import build_parser, run
from coursemart.llm import queries
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_dataset_path,
    physical_plan,
)


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, query):
    assert_matches_sql(
        query(spark, get_dataset_path("sf0.001")), query, get_dataset_path("sf0.001")
    )


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.license_findings])
def test_plans_have_no_python_udfs_or_cross_joins(spark, corpus, monkeypatch, query):
    plans = []

    def capture_plan(df):
        plans.append(physical_plan(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_plan))
    capture_plan(
        query(spark, corpus(documents=[(1, "mit license")], benchmark=[(1, "mit")]))
    )

    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


def test_query_runs_from_cli(spark, corpus, store, target):
    argv = [
        "token_counts",
        "--source",
        corpus(documents=[(1, "two words")]),
        "--target",
        target,
    ]

    run(spark, build_parser(queries.JOBS).parse_args(argv))

    assert_rows(store.mart("token_counts").read(), "doc_id n_tokens", (1, 2))
