"""Maintenance jobs for the append-only event marts: deduplication, erasure and compaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from coursemart.functions.epochs import truncate_to_month
from coursemart.marts.events import (
    ERASABLE_EVENTS,
    EVENT_MARTS,
    EVENTS,
    KEYED_EVENTS,
    component_events,
    event_rows,
)
from coursemart.operators.appends import append_new_rows
from coursemart.operators.joins import count_row_occurrences, repeat_rows, stack
from coursemart.plans.erasure import (
    apply_erasures,
    redact_accounts,
    record_erased,
    with_erasure_flag,
)
from coursemart.sources.database import DatabaseTable
from coursemart.sources.ledgers import AppendOnlyTable
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store, Target

TARGET_FILE_BYTES = 128 * 2**20


def remove_excess_duplicates(
    mart: AppendOnlyTable | DatabaseTable, events: DataFrame, keep_pruned: bool = False
) -> DataFrame:
    """Rewrite a keyless mart to match the per-row counts in `events`; return rows that had extras.

    Plain deduplication would lose data, because distinct events can match in every stored column.
    With `keep_pruned`, rows absent from `events` are retained, in case the log has been pruned.
    """
    stored_df = mart.read()
    pruned_copies = when(lit(keep_pruned) & (col("logged") == 0), col("stored_copies"))
    counts_df = materialize(
        count_row_occurrences(
            stored_copies=stored_df, logged=events.select(stored_df.columns)
        )
    )
    counts_df = counts_df.withColumn("kept_copies", coalesce(pruned_copies, "logged"))
    pruned_count, has_mismatch = counts_df.agg(
        F.sum(pruned_copies), expr("any(kept_copies <> stored_copies)")
    ).first()
    if has_mismatch:
        mart.replace(
            repeat_rows(counts_df, col("kept_copies")).select(stored_df.columns)
        )
    expected_count = events.count() + (pruned_count or 0)
    actual_count = mart.read().count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"the repaired mart has {actual_count} rows instead of {expected_count}"
        )
    return counts_df.filter("stored_copies > kept_copies").drop("logged")


def repair_conference_events(
    spark: SparkSession,
    source: Source,
    target: Target,
    *,
    zone: str = "UTC",
    keep_pruned: bool = False,
) -> DataFrame:
    """Remove duplicates left in the `conference_events` mart by repeated full loads.

    Rows that are no longer in the log are also removed, unless `keep_pruned` is set.
    """
    store = Store(spark, target)
    events_df = apply_erasures(store, event_rows(Platform(spark, source), zone))
    return remove_excess_duplicates(
        store.event_mart(EVENTS, col("time")), events_df, keep_pruned
    )


def erase_users(mart: AppendOnlyTable, accounts: DataFrame) -> None:
    """Redact the given accounts' rows, overwriting only the affected month partitions.

    If an aborted load left orphaned files, the whole mart is overwritten to remove them as well.
    """
    if mart.abandoned_folders():
        mart.replace(redact_accounts(mart.read(), accounts))
    elif affected_months := mart.months_of(
        with_erasure_flag(mart.read(), accounts).filter("_erase")
    ):
        mart.replace_months(redact_accounts(mart.read(affected_months), accounts))
    if orphaned_folders := mart.abandoned_folders():
        raise RuntimeError(
            f"{orphaned_folders} may still hold erased accounts; is a load running?"
        )


def erase_deleted_users(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Erase accounts deleted on the platform from every event mart in the target.

    Rows are redacted rather than deleted, which preserves event counts. Only the account ids are
    recorded in `erased_accounts`, so later loads redact their events too. Also updates and returns
    `erasable_conference_events`, which flags the erased rows.
    """
    store = Store(spark, target)
    erasable_mart = store.ledger(ERASABLE_EVENTS, col("time"))
    events_df = component_events(spark, source).select(
        "id",
        "time",
        "action",
        "course_id",
        "user_id",
        "ip_address",
        lit(False).alias("erased"),
    )
    append_new_rows(erasable_mart, apply_erasures(store, events_df), "id")

    erased_accounts_df = record_erased(
        store, Platform(spark, source).users.filter("deleted = 1")
    )
    for mart in filter(
        AppendOnlyTable.exists,
        (store.ledger(name, col("time")) for name in EVENT_MARTS),
    ):
        erase_users(mart, erased_accounts_df)
    return erasable_mart.read()


def _require_same_rows(old: DataFrame, new: DataFrame) -> None:
    row_hash = xxhash64("*", *map(isnull, old.columns)).cast("decimal(38)")
    old_checksum, new_checksum = (
        df.agg(count("*"), F.sum(row_hash)).first() for df in (old, new)
    )
    if old_checksum != new_checksum:
        raise RuntimeError("the merged files do not hold the rows of the old ones")


def compact_small_files(
    mart: AppendOnlyTable, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact month partitions until each has at most one file under half of `file_bytes`."""
    while target_file_counts := {
        month: min(-(-sum(sizes) // file_bytes), len(sizes) - 1)
        for month, sizes in mart.file_sizes().items()
        if sum(2 * size < file_bytes for size in sizes) > 1
    }:
        partitions_df = stack(
            mart.read([month]).withColumn("month", lit(month))
            for month in target_file_counts
        )
        validate = partial(_require_same_rows, mart.read(target_file_counts))
        mart.replace_months(partitions_df, validate, files=target_file_counts)


def compact_events(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    mart: str = KEYED_EVENTS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files created by appends to an event mart, leaving its rows unchanged.

    Returns a per-month summary: event count, distinct users, id range (if the mart has ids), and
    file counts before and after compaction. The source is not read.
    """
    table = Store(spark, target).ledger(mart, col("time"))
    sizes_before = table.file_sizes()
    compact_small_files(table, file_bytes)
    file_counts_df = spark.createDataFrame(
        [
            (month, len(sizes_before[month]), len(sizes))
            for month, sizes in table.file_sizes().items()
        ],
        "label string, files_before long, files_after long",
    )
    events_df = table.read()
    id_col = "id" if "id" in events_df.columns else lit(None).cast("long")
    return (
        events_df.groupBy(truncate_to_month("time").alias("month"))
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.min(id_col).alias("first_id"),
            F.max(id_col).alias("last_id"),
        )
        .join(file_counts_df, expr("month <=> try_cast(label AS date)"))
        .drop("label")
    )
