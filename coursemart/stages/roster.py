"""Stages that build the roster from users and enrolments."""

from pyspark.sql import DataFrame, SparkSession

from coursemart.functions.columns import numeric_text_to_long
from coursemart.functions.epochs import utc_time
from coursemart.marts.roster import (
    ROSTER_DEFAULTS,
    ROSTER_LAYOUT,
    USER_COLUMNS,
    join_roster_sources,
    select_and_rename,
    roster_rows,
)
from coursemart.plans.membership import active_users
from coursemart.sources.platform import Platform, Source

_LINK_COLUMNS = (
    "id",
    "enrol_user_enrolid",
    "enrol_courseid",
    "enrol_roleid",
    "role_name",
)


def filter_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active users included in the roster."""
    return active_users(Platform(spark, source).users)


def select_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select and rename the user columns to match the roster schema."""
    return select_and_rename(Platform(spark, source).users, USER_COLUMNS)


def join_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each roster row's enrolment method, course and role, with nulls where unmatched."""
    return join_roster_sources(Platform(spark, source)).select(*_LINK_COLUMNS)


def fill_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing courses and roles in the joined enrolments with the roster defaults."""
    return join_enrolments(spark, source).fillna(ROSTER_DEFAULTS)


def zero_epoch_to_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's last access epoch and its timestamp, which is null for 0 (never)."""
    last_access_time = utc_time("lastaccess", zero_as_null=True).alias("lastaccesstime")
    return Platform(spark, source).users.select("id", "lastaccess", last_access_time)


def convert_time_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the roster columns that are converted to timestamps based on their names."""
    roster_df = roster_rows(Platform(spark, source))
    return roster_df.select("id", *filter(ROSTER_LAYOUT.is_time, roster_df.columns))


def cast_to_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return the enrolment methods with the roster's string casts applied."""
    return ROSTER_LAYOUT.apply(Platform(spark, source).methods)


def cast_numeric_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's student number as an integer, or null if it is not numeric."""
    student_number = numeric_text_to_long("idnumber").alias("student_number")
    return Platform(spark, source).users.select("id", "idnumber", student_number)
