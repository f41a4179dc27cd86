"""Pseudonymised log export for researchers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, pmod, sha2

from coursemart.functions.columns import sum_or_zero
from coursemart.functions.epochs import HOUR, utc_time, week_start
from coursemart.plans.events import course_events
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import staged
from coursemart.sources.store import Store, Target

logger = logging.getLogger(__name__)

# Provides no privacy; use only for trial runs whose output is discarded.
_TRIAL_SECRET = "trial-release"


def pseudonymised_log_export(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    secret: str | None = None,
    min_users: int = 5,
) -> DataFrame:
    """Overwrite `research_log` with pseudonymised course events.

    Timestamps are truncated to the hour and IP addresses are dropped. A pseudonym is the SHA-256
    of the secret and the user id, so exports that share a secret can be linked. Deleted accounts
    are suppressed, as are course weeks with fewer than `min_users` remaining users;
    `research_log_withheld` records the suppressed row counts. Omit both the target and the secret
    for a trial run.
    """
    if target is not None and not secret:
        raise ValueError("a release needs a secret")
    platform = Platform(spark, source)
    store = Store(spark, target)
    deleted_users_df = platform.users.filter("deleted = 1").selectExpr(
        "id AS userid", "true AS deleted"
    )
    events_df = (
        course_events(platform.log)
        .withColumn("week", week_start("timecreated"))
        .join(deleted_users_df, "userid", "left")
    )
    course_weeks_df = events_df.groupBy("courseid", "week").agg(
        count("deleted").alias("of_deleted"),
        expr("count_if(deleted IS NULL) AS of_others"),
        (expr("count(DISTINCT if(deleted, NULL, userid))") < min_users).alias("small"),
    )
    # A literal would expose the secret in query plans, and therefore in Spark's event log.
    secret_subquery = spark.sql("VALUES (?)", [secret or _TRIAL_SECRET]).scalar()
    with staged(course_weeks_df) as groups_df:
        pseudonymised_df = (
            events_df.filter("deleted IS NULL")
            .join(groups_df.filter("small"), ["courseid", "week"], "left_anti")
            .select(
                sha2(concat_ws(":", secret_subquery, "userid"), 256).alias("learner"),
                col("courseid").alias("course_id"),
                utc_time(col("timecreated") - pmod("timecreated", HOUR)).alias(
                    "hour_start"
                ),
                "component",
                "target",
                "action",
            )
        )
        export_df = store.publish("research_log", pseudonymised_df)
        suppressed_counts_df = groups_df.agg(
            sum_or_zero("of_deleted").alias("deleted_accounts"),
            sum_or_zero(expr("if(small, of_others, 0)")).alias("small_groups"),
        )
        logger.info(
            "withheld %s",
            store.publish("research_log_withheld", suppressed_counts_df).first(),
        )
    return export_df
