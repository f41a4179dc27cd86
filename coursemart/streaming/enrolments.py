"""Streaming enrolment counts from the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from coursemart.functions.columns import or_zero
from coursemart.operators.merges import apply_count_deltas
from coursemart.plans.changes import CHANGE_SCHEMA, EnrolmentStates
from coursemart.plans.membership import with_enrolment_method
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store
from coursemart.sources.tables import RangePartitionedTable
from coursemart.streaming.runner import Backfill, FileStreamSource

ENROLMENT_COUNTS = "live_enrolment_counts"

_STATE_COLUMNS = ("id", "enrolid", "status")


def _aggregate_course_counts(states_df: DataFrame, methods_df: DataFrame) -> DataFrame:
    """Sum the `weight` of enrolment states per course. Unknown courses map to course 0."""
    return (
        with_enrolment_method(states_df, methods_df)
        .groupBy(or_zero("course_id").alias("course_id"))
        .agg(
            F.sum("weight").alias("enrolments"),
            expr("sum(if(status = 0, weight, 0)) AS active"),
            expr("sum(if(status = 1, weight, 0)) AS suspended"),
        )
    )


def _open_tables(
    store: Store, platform: Platform
) -> tuple[RangePartitionedTable, EnrolmentStates]:
    extract_df = platform.enrolments.select(*_STATE_COLUMNS)
    states = EnrolmentStates(
        store.ranged_table("live_enrolment_states", "id"), extract_df
    )
    return store.ranged_table(ENROLMENT_COUNTS, "course_id"), states


def _rebuild_counts(
    counts_table: RangePartitionedTable, states: EnrolmentStates, platform: Platform
) -> None:
    weighted_df = states.current().withColumn("weight", lit(1))
    counts_table.replace(_aggregate_course_counts(weighted_df, platform.methods))


def refresh_enrolment_counts(store: Store, platform: Platform) -> None:
    """Rebase onto a newer extract of the enrolments and methods, and rebuild the counts.

    Call this only after the stream has stopped.
    """
    counts_table, states = _open_tables(store, platform)
    states.rebase(platform.enrolments.select(*_STATE_COLUMNS))
    _rebuild_counts(counts_table, states, platform)


def follow_enrolment_changes(
    feed: FileStreamSource, store: Store, platform: Platform
) -> StreamingQuery:
    """Update `live_enrolment_counts` by applying incoming changes on top of the platform's extract.

    Each change retracts the enrolment's previous contribution to the counts and adds its new one.
    The first run copies the extract to `live_enrolment_states`; use `refresh_enrolment_counts` to
    load a newer extract.
    """
    counts_table, states = _open_tables(store, platform)
    if not counts_table.exists():
        _rebuild_counts(counts_table, states, platform)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        with states.applying(changes_df) as updates_df:
            deltas_df = updates_df.selectExpr(
                "stack(2, 1, enrolid, status, deleted, -1, before.enrolid, before.status,"
                " before.deleted) AS (weight, enrolid, status, deleted)"
            ).filter("NOT deleted")
            apply_count_deltas(
                counts_table,
                _aggregate_course_counts(deltas_df, platform.methods),
                batch_id,
                ["course_id"],
            )

    changes_df = feed.read(store, CHANGE_SCHEMA).select(
        *_STATE_COLUMNS, "change_id", "op"
    )
    return feed.for_each_batch(changes_df, store, ENROLMENT_COUNTS, process_batch)


def stream_enrolment_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the change feed into active and suspended enrolment counts per course."""
    platform = Platform(spark, source)
    store = Store(spark, target)
    is_rerun = store.table(ENROLMENT_COUNTS).exists()
    backfill = Backfill(
        store, ENROLMENT_COUNTS, platform.enrolment_changes, "change_id"
    )
    backfill.replay(partial(follow_enrolment_changes, platform=platform))
    if is_rerun:
        refresh_enrolment_counts(store, platform)
    return store.table(ENROLMENT_COUNTS).read()
