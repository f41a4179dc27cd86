"""Course memberships and roles, derived from enrolments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from coursemart.functions.codes import STUDENT_ROLE, TEACHER_ROLES
from coursemart.sources.platform import Platform

# Composite key of a course membership.
MEMBER_KEY = ["course_id", "user_id"]


def rename_member_keys(df: DataFrame) -> DataFrame:
    """Rename the course and user columns of log rows or counters to match `MEMBER_KEY`."""
    return df.withColumnsRenamed({"courseid": "course_id", "userid": "user_id"})


def active_users(users: DataFrame) -> DataFrame:
    """Return accounts that are neither deleted nor suspended, excluding those with a null flag."""
    return users.filter("deleted <> 1 AND suspended <> 1")


def filter_by_active_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose `user_id` belongs to an active account."""
    return df.join(
        active_users(users).selectExpr("id AS user_id"), "user_id", "left_semi"
    )


def with_enrolment_method(enrolments: DataFrame, methods: DataFrame) -> DataFrame:
    """Add `course_id` and `roleid` from each enrolment's method; null if the method is unknown."""
    lookup = methods.selectExpr("id AS enrolid", "courseid AS course_id", "roleid")
    return enrolments.join(lookup, "enrolid", "left")


def with_role_name(df: DataFrame, roles: DataFrame) -> DataFrame:
    """Add the `role_name` for each row's `roleid`; null if the role is unknown."""
    return df.join(
        roles.selectExpr("id AS roleid", "shortname AS role_name"), "roleid", "left"
    )


def get_course_enrolments(platform: Platform) -> DataFrame:
    """Return enrolments with a non-null `user_id` and `course_id`, regardless of status."""
    enrolments = platform.enrolments.withColumnRenamed("userid", "user_id")
    return with_enrolment_method(enrolments, platform.methods).filter(
        "user_id IS NOT NULL AND course_id IS NOT NULL"
    )


def get_enrolments_with_roles(platform: Platform) -> DataFrame:
    """Return course enrolments with their `role_name`."""
    return with_role_name(get_course_enrolments(platform), platform.roles)


def get_student_enrolments(platform: Platform) -> DataFrame:
    """Return course enrolments that have the student role."""
    return get_enrolments_with_roles(platform).filter(col("role_name") == STUDENT_ROLE)


def get_course_students(platform: Platform) -> DataFrame:
    """Return the distinct (`course_id`, `user_id`) pairs of students with active accounts."""
    students = get_student_enrolments(platform).select(*MEMBER_KEY).distinct()
    return filter_by_active_users(students, platform.users)


def get_course_members(platform: Platform) -> DataFrame:
    """Return one row per course and active member, with student, teacher and other role flags."""
    role = coalesce("role_name", lit(""))
    members = (
        get_enrolments_with_roles(platform)
        .groupBy(*MEMBER_KEY)
        .agg(
            bool_or(role == STUDENT_ROLE).alias("studies"),
            bool_or(role.isin(*TEACHER_ROLES)).alias("teaches"),
            bool_or(~role.isin(STUDENT_ROLE, *TEACHER_ROLES)).alias("other"),
        )
    )
    return filter_by_active_users(members, platform.users)
