"""Roster mart: active users with their course enrolments and roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coursemart.functions.codes import NO_ROLE
from coursemart.operators.joins import left_join_skewed
from coursemart.operators.layout import Layout, with_utc_times
from coursemart.plans.membership import active_users, with_role_name
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store, Target

ROSTER = "enrolment_roster"
ROSTER_LAYOUT = Layout()

# Fill values for users with no matching course or role.
ROSTER_DEFAULTS = {"enrol_courseid": 0, "role_name": NO_ROLE}

# Source-to-roster column mappings, in output order.
USER_COLUMNS = {
    "id": "id",
    "confirmed": "confirmed",
    "deleted": "deleted",
    "suspended": "suspended",
    "mnethostid": "mnethostid",
    "idnumber": "idnumber",
    "username": "username",
    "firstname": "firstname",
    "lastname": "lastname",
    "email": "email",
    "firstaccess": "firstaccesstime",
    "lastaccess": "lastaccesstime",
    "lastlogin": "lastlogintime",
    "currentlogin": "currentlogintime",
    "timecreated": "timecreated",
    "timemodified": "timemodified",
}
ENROLMENT_COLUMNS = {
    "status": "enrol_user_status",
    "enrolid": "enrol_user_enrolid",
    "timestart": "enrol_user_timestart",
    "timeend": "enrol_user_timeend",
    "modifierid": "enrol_user_modifierid",
    "timecreated": "enrol_user_timecreated",
    "timemodified": "enrol_user_timemodified",
}
METHOD_COLUMNS = {
    "enrol": "enrol_enrol",
    "status": "enrol_status",
    "courseid": "enrol_courseid",
    "name": "enrol_name",
    "enrolperiod": "enrol_period",
    "enrolstartdate": "enrol_startdate",
    "enrolenddate": "enrol_enddate",
    "roleid": "enrol_roleid",
    "role_name": "role_name",
}


def select_and_rename(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    """Select the columns in `column_mapping` and alias them to their mapped names."""
    return df.selectExpr(
        *(f"`{old}` AS `{new}`" for old, new in column_mapping.items())
    )


def join_roster_sources(platform: Platform) -> DataFrame:
    """Return one raw row per enrolment of an active user, or a single row if the user has none.

    The role comes from the enrolment method. Enrolments are joined to methods first to avoid
    shuffling the wide user rows by method.
    """
    users_df = select_and_rename(active_users(platform.users), USER_COLUMNS)
    enrolments_df = select_and_rename(
        platform.enrolments, ENROLMENT_COLUMNS | {"userid": "id"}
    )
    methods_with_roles_df = with_role_name(platform.methods, platform.roles)
    methods_df = select_and_rename(
        methods_with_roles_df, METHOD_COLUMNS | {"id": "method_id"}
    )
    enriched_df = enrolments_df.join(
        methods_df, expr("enrol_user_enrolid = method_id"), "left"
    )
    return left_join_skewed(users_df, enriched_df.drop("method_id"), "id")


def roster_rows(platform: Platform) -> DataFrame:
    """Build the roster in its storage schema. A timestamp of 0 means "never" and becomes null."""
    roster_df = join_roster_sources(platform).fillna(ROSTER_DEFAULTS)
    time_columns = filter(ROSTER_LAYOUT.is_time, roster_df.columns)
    return ROSTER_LAYOUT.apply(
        with_utc_times(roster_df, time_columns, zero_as_null=True)
    )


def enrolment_roster(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the roster mart with active users and their enrolments, methods and roles."""
    return Store(spark, target).publish(ROSTER, roster_rows(Platform(spark, source)))
