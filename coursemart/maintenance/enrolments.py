"""Update enrolments, the roster and the enrolment history from the change feed.

The feed may be out of order and contain duplicates. For the enrolments and the roster it may also
be split across any number of runs; the history is built from the whole feed since the extract.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from coursemart.functions.columns import or_zero
from coursemart.functions.epochs import utc_time
from coursemart.marts.roster import ROSTER_DEFAULTS
from coursemart.operators.joins import left_join_skewed, join_totals, stack
from coursemart.operators.merges import read_affected_partitions
from coursemart.operators.running import AggregateFn, with_preceding
from coursemart.plans.changes import EXTRACT_CHANGE_ID, EnrolmentStates, is_delete
from coursemart.plans.membership import (
    active_users,
    with_enrolment_method,
    with_role_name,
)
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import staged
from coursemart.sources.store import Store, Target
from coursemart.sources.tables import RANGE_BYTES, Table

logger = logging.getLogger(__name__)

# A change to any of these columns creates a new version of an enrolment.
STATE_COLUMNS = ("userid", "enrolid", "status", "timestart", "timeend")


def merge_enrolment_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the stored `enrolments` table.

    The table is initialized from the extract. It is range-partitioned by id into partitions of
    about `range_bytes`, and only partitions with unapplied changes are rewritten.
    """
    platform = Platform(spark, source)
    table = Store(spark, target).ranged_table("enrolments", "id", range_bytes)
    states = EnrolmentStates(table, platform.enrolments)
    with states.applying(platform.enrolment_changes) as changes:
        logger.info("%d enrolments change", changes.count())
    return states.current()


def _build_roster_entries(enrolments: DataFrame, platform: Platform) -> DataFrame:
    return with_role_name(
        with_enrolment_method(enrolments, platform.methods), platform.roles
    ).select(
        col("userid").alias("user_id"),
        col("id").alias("enrolment_id"),
        col("status").alias("enrol_user_status"),
        utc_time("timeend", zero_as_null=True).alias("enrol_user_timeend"),
        col("course_id").alias("enrol_courseid"),
        "role_name",
    )


def _build_roster(users: DataFrame, entries: DataFrame) -> DataFrame:
    return left_join_skewed(users, entries, "user_id").fillna(ROSTER_DEFAULTS)


def _recompute_affected(
    roster: Table, users: DataFrame, changes: DataFrame, platform: Platform
) -> None:
    """Rebuild the affected users' rows from their unchanged entries and the new states."""
    user_ids = changes.selectExpr(
        "explode(array(userid, before.userid)) AS user_id"
    ).distinct()
    with staged(join_totals(users, user_ids, "user_id", "left_semi")) as affected:
        stored, affected_partitions = read_affected_partitions(roster, affected)
        unchanged = (
            stored.filter("enrolment_id IS NOT NULL")
            .drop("username")
            .join(changes.selectExpr("id AS enrolment_id"), "enrolment_id", "left_anti")
        )
        entries = unchanged.unionByName(
            _build_roster_entries(changes.filter("NOT deleted"), platform)
        )
        merged = stored.join(affected, "user_id", "left_anti").unionByName(
            _build_roster(affected, entries)
        )
        if affected_partitions:
            roster.replace(merged, partitions=affected_partitions)


def roster_incremental_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Refresh the stored `keyed_roster`, recomputing only the users affected by a change.

    A change affects both the previous and the current user of the enrolment. The roster is built
    from the extract if it is missing. It is range-partitioned by user into partitions of about
    `range_bytes`, and only partitions with an affected user are read and rewritten.
    """
    platform = Platform(spark, source)
    store = Store(spark, target)
    users = active_users(platform.users).selectExpr("id AS user_id", "username")
    states = EnrolmentStates(
        store.ranged_table("keyed_roster_states", "id", range_bytes),
        platform.enrolments.select("id", *STATE_COLUMNS),
    )
    roster = store.ranged_table("keyed_roster", "user_id", range_bytes)
    if not roster.exists():
        roster.replace(
            _build_roster(users, _build_roster_entries(states.current(), platform))
        )

    # An interrupted run can leave the roster ahead of the states, so replay the last feed first.
    last_feed = store.table("keyed_roster_feed")
    if last_feed.exists():
        with states.applying(last_feed.read()) as changes:
            if not changes.isEmpty():
                _recompute_affected(roster, users, changes, platform)
    with states.applying(platform.enrolment_changes) as changes:
        if not changes.isEmpty():
            last_feed.replace(
                changes.withColumn("op", expr("if(deleted, 'delete', 'update')"))
            )
            _recompute_affected(roster, users, changes, platform)
    return roster.read()


def _with_running_aggregates(
    events: DataFrame, **aggregates: tuple[AggregateFn, Column]
) -> DataFrame:
    """Add running aggregates over each enrolment's changes, which may be heavily skewed by id."""
    return with_preceding(
        events,
        keys=["id"],
        slices=[shiftright("change_id", 16)],
        order=["change_id"],
        aggregates=aggregates,
    )


def _find_state_transitions(enrolments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the events that change an enrolment's `state`, which is null after a delete."""
    state = struct(*STATE_COLUMNS)
    extract_states = enrolments.select(
        "id", lit(EXTRACT_CHANGE_ID).alias("change_id"), state.alias("state")
    )
    feed_states = changes.select(
        "id", "change_id", "changed_at", when(~is_delete(), state).alias("state")
    ).distinct()
    events = _with_running_aggregates(
        stack([extract_states, feed_states]),
        before=(F.max, struct("change_id", "state")),
    )
    return events.filter("state IS DISTINCT FROM before.state").selectExpr(
        "id", "change_id", "changed_at", "state", "before.state IS NOT NULL AS closes"
    )


def enrolment_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store every version of every enrolment with its validity period (SCD Type 2).

    The extract supplies the initial versions, whose start time is unknown. A change that leaves the
    user, method, status and dates unchanged does not create a new version.
    """
    platform = Platform(spark, source)
    opens = col("state").isNotNull()
    with staged(
        _find_state_transitions(platform.enrolments, platform.enrolment_changes)
    ) as transitions:
        with_counts = _with_running_aggregates(
            transitions, opened=(F.sum, opens.cast("long"))
        )
        prev_version = or_zero("opened").cast("int")
        boundaries = array(
            when(
                col("closes"),
                struct(prev_version.alias("version"), lit(False).alias("first")),
            ),
            when(
                opens,
                struct((prev_version + 1).alias("version"), lit(True).alias("first")),
            ),
        )
        versions = (
            with_counts.select(
                "id", "changed_at", "state", inline(array_compact(boundaries))
            )
            .groupBy("id", "version")
            .agg(
                *(
                    expr(f"max(if(first, state.{name}, NULL)) AS {name}")
                    for name in STATE_COLUMNS
                ),
                expr("max(if(first, changed_at, NULL)) AS opened_at"),
                expr("max(if(first, NULL, changed_at)) AS closed_at"),
            )
        )
        history = versions.select(
            col("id").alias("enrolment_id"),
            "version",
            *STATE_COLUMNS,
            utc_time("opened_at").alias("valid_from"),
            utc_time("closed_at").alias("valid_to"),
            col("closed_at").isNull().alias("is_current"),
        )
        return Store(spark, target).publish("enrolment_history", history)
