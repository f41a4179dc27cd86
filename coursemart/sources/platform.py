"""Learning platform source tables, read from Parquet extracts or directly from the database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coursemart.sources.database import Database
from coursemart.sources.scratch import materialize

# A folder with one `<table>.parquet` per table, a database, or DataFrames keyed by table name.
Source = str | Database | Mapping[str, DataFrame]

CATEGORIES = "mdl_course_categories"
COURSES = "mdl_course"
NEXT_COURSES = "mdl_course_next"
USERS = "mdl_user"
ROLES = "mdl_role"
ENROLMENT_METHODS = "mdl_enrol"
ENROLMENTS = "mdl_user_enrolments"
ENROLMENT_CHANGES = "enrolment_changes"
WEEKLY_COUNTERS = "mdl_stats_user_weekly"
MONTHLY_COUNTERS = "mdl_stats_user_monthly"
LOG = "mdl_logstore_standard_log"
LOG_LINES = "log_lines"


def _table(name: str, description: str) -> property:
    return property(lambda platform: platform.table(name), doc=description)


class Platform:
    """Access to source tables by name. Each is loaded lazily, with its source schema."""

    categories = _table(CATEGORIES, "The category tree.")
    courses = _table(COURSES, "One row per course.")
    next_courses = _table(NEXT_COURSES, "A later full extract of the courses.")
    users = _table(USERS, "One row per account.")
    roles = _table(ROLES, "One row per role.")
    methods = _table(
        ENROLMENT_METHODS, "The ways of enrolling in a course, each giving a role."
    )
    enrolments = _table(ENROLMENTS, "One row per enrolment of a user through a method.")
    enrolment_changes = _table(
        ENROLMENT_CHANGES, "The feed of changes to the enrolments."
    )
    weekly = _table(WEEKLY_COUNTERS, "Reads and writes per user, course and week.")
    monthly = _table(MONTHLY_COUNTERS, "Reads and writes per user, course and month.")
    log = _table(LOG, "One row per event.")
    log_lines = _table(
        LOG_LINES, "The lines of the shipped log files, each meant as one event."
    )

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the source table with the given name."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if isinstance(self._source, Mapping):
            return self._source[name]
        if not isinstance(self._source, Database):
            return self._spark.read.parquet(f"{self._source}/{name}.parquet")
        df = self._source.read_table(self._spark, name)
        # JDBC reports MySQL's 0/1 flags as booleans.
        boolean_columns = [column for column, dtype in df.dtypes if dtype == "boolean"]
        df = df.withColumns(
            {column: col(column).cast("int") for column in boolean_columns}
        )
        # Categories are self-joined once per level, so materialize them to avoid repeated reads.
        return materialize(df) if name == CATEGORIES else df
