"""Shared fixtures for the Spark session, source datasets and job output."""

from datetime import date
from itertools import count

import pytest

from coursemart import build_session, set_reporting_date
from coursemart.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import get_dataset_path, write_source


@pytest.fixture(scope="session")
def spark():
    """Return a local session in a DST time zone. Results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    # Extraction date of the generated tables.
    set_reporting_date(date(2024, 6, 29))
    return session


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes the given tables as a new source and returns its path."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def target(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture
def store(spark, target):
    """Return a `Store` for the tables in `target`."""
    return Store(spark, target)


@pytest.fixture(scope="session")
def sources(tmp_path_factory):
    """Return the paths of three complete source datasets: generated, edge-case and empty."""
    folder = tmp_path_factory.mktemp("sources")
    return {
        "generated": get_dataset_path("sf0.01"),
        "awkward": write_source(folder / "awkward", **generate_edge_case_tables()),
        "empty": write_source(folder / "empty"),
    }
