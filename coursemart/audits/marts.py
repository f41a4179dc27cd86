"""Consistency checks between the marts and the source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from coursemart.functions.columns import sum_or_zero
from coursemart.functions.epochs import utc_time
from coursemart.marts.activity import ACTIVITY, activity_rows
from coursemart.marts.catalog import CATALOG, CATALOG_V2, catalog_rows
from coursemart.marts.events import EVENTS, event_rows
from coursemart.marts.refresh import read_mart
from coursemart.marts.roster import ROSTER, roster_rows
from coursemart.operators.joins import count_row_occurrences, stack
from coursemart.plans.erasure import apply_erasures
from coursemart.plans.membership import active_users
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store, Target


def mart_drift_audit(
    spark: SparkSession,
    source: Source,
    target: Target,
    *,
    as_of: date,
    zone: str = "UTC"
) -> DataFrame:
    """Count missing and extra rows in each of the five stored marts without modifying them.

    Each mart is compared with a fresh build from the source, using the stored mart's columns. A
    row with a stale value counts as both one missing row and one extra row.
    """
    platform = Platform(spark, source)
    store = Store(spark, target)
    catalog = catalog_rows(platform, levels=2)
    expected_by_mart = {
        CATALOG: catalog,
        CATALOG_V2: catalog_rows(platform, levels=3),
        ROSTER: roster_rows(platform),
        ACTIVITY: activity_rows(platform, catalog, as_of),
        EVENTS: apply_erasures(store, event_rows(platform, zone)),
    }
    return stack(
        count_row_occurrences(_stored=read_mart(store, mart), _due=expected).agg(
            lit(mart).alias("mart"),
            sum_or_zero("_stored").alias("stored_rows"),
            sum_or_zero("_due").alias("expected_rows"),
            sum_or_zero(expr("greatest(_due - _stored, 0)")).alias("missing_rows"),
            sum_or_zero(expr("greatest(_stored - _due, 0)")).alias("surplus_rows"),
        )
        for mart, expected in expected_by_mart.items()
    )


def access_time_audit(
    spark: SparkSession, source: Source, *, tolerance: int = 0
) -> DataFrame:
    """List the users whose last access in the roster is older than their last event in the log.

    To tutors relying on the roster, these users appear inactive or never to have logged in.
    Users whose last access lags by at most `tolerance` seconds are excluded.
    """
    platform = Platform(spark, source)
    last_events = platform.log.groupBy(col("userid").alias("id")).agg(
        F.max("timecreated").alias("last_event")
    )
    lag_seconds = expr("last_event - nullif(lastaccess, 0)")
    return (
        active_users(platform.users)
        .join(last_events, "id")
        .filter(lag_seconds.isNull() | (lag_seconds > tolerance))
        .select(
            col("id").alias("user_id"),
            utc_time("lastaccess", zero_as_null=True).alias("last_access"),
            utc_time("last_event").alias("last_event"),
            lag_seconds.alias("seconds_behind"),
        )
    )
