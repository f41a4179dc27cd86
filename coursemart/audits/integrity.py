"""Referential integrity checks for broken references that silently become nulls in the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    when,
)

from coursemart.functions.columns import sum_or_zero
from coursemart.functions.paths import piece_count
from coursemart.operators.joins import left_join_skewed, stack
from coursemart.plans.membership import active_users
from coursemart.sources import platform as tables
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store, Target

# Each entry is (child table, foreign key column, parent table referenced by id).
FOREIGN_KEYS = (
    (tables.CATEGORIES, "parent", tables.CATEGORIES),
    (tables.COURSES, "category", tables.CATEGORIES),
    (tables.ENROLMENTS, "userid", tables.USERS),
    (tables.LOG, "userid", tables.USERS),
    (tables.ENROLMENTS, "enrolid", tables.ENROLMENT_METHODS),
    (tables.ENROLMENT_METHODS, "roleid", tables.ROLES),
    (tables.ENROLMENT_METHODS, "courseid", tables.COURSES),
    (tables.MONTHLY_COUNTERS, "courseid", tables.COURSES),
    (tables.WEEKLY_COUNTERS, "courseid", tables.COURSES),
    (tables.LOG, "courseid", tables.COURSES),
)


def source_integrity_audit(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count null, zero and orphaned values for each foreign key, and save the orphaned rows.

    Values are aggregated before the join, so each distinct value is looked up once. The ids of
    orphaned rows are written to `orphan_rows`.
    """
    platform = Platform(spark, source)
    parent_tables = sorted({parent for _, _, parent in FOREIGN_KEYS})
    references = stack(
        platform.table(table).selectExpr(
            f"{index} AS link",
            f"{parent_tables.index(parent)} AS parent",
            "id",
            f"{column} AS value",
        )
        for index, (table, column, parent) in enumerate(FOREIGN_KEYS)
    )
    parent_keys = stack(
        platform.table(parent).selectExpr(
            f"{index} AS parent", "id AS value", "true AS known"
        )
        for index, parent in enumerate(parent_tables)
    )
    fk_value_counts = materialize(
        references.groupBy("link", "parent", "value")
        .count()
        .join(parent_keys, ["parent", "value"], "left")
        .selectExpr("link", "value", "count", "value <> 0 AND known IS NULL AS orphan")
    )

    fk_names = array(*(lit(f"{table}.{column}") for table, column, _ in FOREIGN_KEYS))
    fk_name = get(fk_names, col("link")).alias("reference")
    orphans = references.join(
        fk_value_counts.filter("orphan"), ["link", "value"], "left_semi"
    )
    Store(spark, target).mart("orphan_rows").replace(
        orphans.select(fk_name, "id", "value")
    )

    all_fk_indices = spark.range(len(FOREIGN_KEYS)).selectExpr(
        "CAST(id AS int) AS link"
    )
    return (
        stack([fk_value_counts, all_fk_indices])
        .groupBy(fk_name)
        .agg(
            sum_or_zero("count").alias("total_rows"),
            sum_or_zero(expr("if(value IS NULL, count, 0)")).alias("null_rows"),
            sum_or_zero(expr("if(value = 0, count, 0)")).alias("zero_rows"),
            sum_or_zero(expr("if(orphan, count, 0)")).alias("orphan_rows"),
            count_if("orphan").alias("orphan_values"),
        )
    )


def category_tree_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List categories with an inconsistent path, parent or depth, one row per failed check.

    The catalogs rely on the path, so any of these errors can put courses in the wrong category.
    """
    categories = Platform(spark, source).categories
    parents = categories.selectExpr(
        "id AS parent", "path AS parent_path", "true AS parent_known"
    )
    has_path = expr("coalesce(path, '') <> ''")
    expected_path = expr("concat(if(parent = 0, '', nullif(parent_path, '')), '/', id)")
    failure_conditions = {
        "no_path": ~has_path,
        "unknown_parent": expr("parent_known IS NULL AND parent IS DISTINCT FROM 0"),
        "depth_mismatch": has_path & ~col("depth").eqNullSafe(piece_count("path") - 1),
        "path_mismatch": has_path & (col("path") != expected_path),
    }
    failed_checks = array_compact(
        array(*(when(cond, name) for name, cond in failure_conditions.items()))
    )
    return categories.join(parents, "parent", "left").select(
        col("id").alias("categoryid"),
        explode(failed_checks).alias("fault"),
        "parent",
        "depth",
        "path",
    )


def roster_gap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify roster rows without a role by cause: missing enrolment, method, role or role name."""
    platform = Platform(spark, source)
    roles = platform.roles.selectExpr("id AS roleid", "shortname", "true AS role_known")
    methods = platform.methods.selectExpr(
        "id AS enrolid", "courseid", "roleid", "true AS method_known"
    ).join(roles, "roleid", "left")
    enrolments = platform.enrolments.selectExpr(
        "id AS enrolment_id", "userid AS user_id", "enrolid"
    ).join(methods, "enrolid", "left")
    reason = (
        when(isnull("enrolment_id"), "no_enrolment")
        .when(isnull("method_known"), "no_method")
        .when(isnull("role_known"), "no_role")
        .otherwise("unnamed_role")
    )
    users = active_users(platform.users).selectExpr("id AS user_id")
    return (
        left_join_skewed(users, enrolments, "user_id")
        .filter("shortname IS NULL")
        .select(
            "user_id",
            "enrolment_id",
            reason.alias("reason"),
            "enrolid",
            "courseid",
            "roleid",
        )
    )
