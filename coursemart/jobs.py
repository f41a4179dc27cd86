"""Registry of jobs by name. Each job takes a Spark session and a source and returns a DataFrame."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from coursemart import (
    audits,
    conferences,
    courses,
    estimates,
    graphs,
    learners,
    maintenance,
    marts,
    models,
    stages,
    streaming,
)
from coursemart.sources import extracts

Job = Callable[..., DataFrame]

_GROUPS = (
    marts,
    extracts,
    maintenance,
    audits,
    courses,
    learners,
    conferences,
    graphs,
    estimates,
    models,
    streaming,
    stages,
)

JOBS: dict[str, Job] = {
    name: getattr(group, name) for group in _GROUPS for name in group.__all__
}


def get_reference_sql(job: Job) -> str | None:
    """Read the DuckDB query for a job's default output from beside its module, if one exists."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
