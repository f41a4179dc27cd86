"""Change data capture (CDC) for enrolments. Changes may arrive out of order or more than once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from coursemart.operators.joins import count_row_occurrences
from coursemart.operators.merges import replace_keys, read_affected_partitions
from coursemart.operators.running import deduplicate_by_key
from coursemart.sources.scratch import staged
from coursemart.sources.tables import RangePartitionedTable

CHANGE_SCHEMA = (
    "change_id bigint, op string, changed_at bigint, id bigint, userid bigint, status bigint, "
    "enrolid bigint, timestart bigint, timeend bigint, modifierid bigint, timecreated bigint, "
    "timemodified bigint"
)

# Sentinel `change_id` for rows loaded from the extract; it sorts before every real change.
EXTRACT_CHANGE_ID = -(2**63)


def is_delete() -> Column:
    """Return whether a change deletes its enrolment. Any other change is a full-row upsert."""
    return col("op") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest `change_id` for each enrolment."""
    return deduplicate_by_key(changes, "id", max_by, "change_id")


def _as_states(extract: DataFrame) -> DataFrame:
    return extract.withColumns(
        {"change_id": lit(EXTRACT_CHANGE_ID), "deleted": lit(False)}
    )


class EnrolmentStates:
    """Selected columns and the last applied `change_id` per enrolment, range-partitioned by `id`.

    Deleted enrolments are kept as tombstones, flagged `deleted`, so stale or duplicate changes
    have no effect in any later run. The table is initialised from the extract.
    """

    def __init__(self, table: RangePartitionedTable, extract: DataFrame) -> None:
        self._table = table
        self._columns = extract.columns
        if not table.exists():
            table.replace(_as_states(extract))

    def current(self) -> DataFrame:
        """Return the enrolments that are not deleted."""
        return self._table.read().filter("NOT deleted").select(self._columns)

    def rebase(self, extract: DataFrame) -> None:
        """Sync the table with a newer extract, skipping enrolments already set by a change."""
        stored = self._table.read()
        is_from_extract = col("change_id") == EXTRACT_CHANGE_ID
        expected = _as_states(extract).join(
            stored.filter(~is_from_extract), "id", "left_anti"
        )
        row_counts = count_row_occurrences(
            _stored=stored.filter(is_from_extract), _due=expected
        )
        with staged(row_counts.filter("_stored <> _due")) as diff:
            upserts = diff.filter("_due > 0").select(stored.columns)
            replace_keys(self._table, diff.select("id"), upserts)

    @contextmanager
    def applying(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Yield the updated states, each with its previous state in `before`, then upsert them.

        Only partitions with a changed id are read, and only those with an update are rewritten.
        """
        deleted = is_delete().alias("deleted")
        latest = get_latest_changes(
            changes.select(*self._columns, "change_id", deleted)
        )
        stored, _ = read_affected_partitions(self._table, changes)
        joined = latest.join(
            stored.select("id", struct("*").alias("before")), "id", "left"
        )
        with staged(
            joined.filter("before IS NULL OR change_id > before.change_id")
        ) as updates:
            yield updates
            replace_keys(self._table, updates.select("id"), updates.drop("before"))
