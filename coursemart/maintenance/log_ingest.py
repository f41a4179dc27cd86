"""Ingestion of shipped log files into the stored log."""

from pyspark.sql import DataFrame, SparkSession

from coursemart.functions.epochs import utc_time
from coursemart.operators.appends import append_new_rows
from coursemart.operators.joins import anti_join_stored
from coursemart.plans.log_lines import (
    LOG_FIELDS,
    validate_lines,
    deduplicate_events,
    get_rejected_lines,
    get_valid_events,
)
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import staged
from coursemart.sources.store import Store


def ingest_log_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append new events from the shipped log lines to `ingested_events` and return that table.

    Events are deduplicated to their first valid delivery, and skipped if already in the log or
    ingested by an earlier run. Lines that fail schema validation go to `quarantined_lines` once.
    """
    platform = Platform(spark, source)
    store = Store(spark, target)
    ingested_table = store.ledger("ingested_events", utc_time("timecreated"))
    quarantine_table = store.ledger("quarantined_lines", utc_time("received_at"))

    existing_ids_df = platform.log.select("id")
    if ingested_table.exists():
        existing_ids_df = existing_ids_df.union(ingested_table.read().select("id"))
    with staged(validate_lines(platform.log_lines)) as validated_df:
        append_new_rows(quarantine_table, get_rejected_lines(validated_df), "line_id")
        new_events_df = deduplicate_events(
            anti_join_stored(get_valid_events(validated_df), existing_ids_df, "id")
        )
        ingested_table.append(new_events_df.select(*LOG_FIELDS, "line_id"))
    return ingested_table.read()
