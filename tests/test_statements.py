"""Test that every job with an exact result matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from coursemart.jobs import JOBS, get_reference_sql
from tests.support import assert_matches_sql, physical_plan

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark, sources):
    """Run the selected comparisons concurrently, since jobs this small mostly wait on Spark."""

    def validate_plan(df: DataFrame) -> DataFrame:
        assert not SLOW_OPERATORS.search(physical_plan(df))
        return df

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            validate_plan(JOBS[name](spark, sources[data])), JOBS[name], sources[data]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch:
        # A job that writes its result returns only a scan, so validate the plan of each write too.
        writer = property(lambda df: DataFrameWriter(validate_plan(df)))
        patch.setattr(type(spark.range(0)), "write", writer)
        pool = ThreadPoolExecutor(6)
        yield {case: pool.submit(compare, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
