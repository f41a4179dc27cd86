"""Merge changes into a table, rewriting only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.sources.tables import Table


def read_affected_partitions(
    table: Table, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the rows and labels of the partitions `df` affects; empty if the table is missing."""
    if not table.exists():
        return df.limit(0), []
    partitions = table.partitions_of(df)
    return table.read(partitions), partitions


def replace_keys(
    table: Table, keys: DataFrame, df: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert by deleting the existing rows that match `keys` and inserting `df`.

    `keys` must include the columns that determine a row's partition, so no other partition is read.
    """
    if not table.exists():
        table.replace(df, batch_id=batch_id)
        return
    existing, partitions = read_affected_partitions(
        table, keys.unionByName(df.select(keys.columns))
    )
    if partitions:
        merged = existing.join(keys, keys.columns, "left_anti").unionByName(df)
        table.replace(
            merged.select(existing.columns), partitions=partitions, batch_id=batch_id
        )


def apply_count_deltas(
    table: Table, deltas: DataFrame, batch_id: int, keys: Sequence[str]
) -> None:
    """Add a batch's signed deltas to the stored counts, unless the batch was already applied.

    Keys whose counts are all 0 are deleted.
    """
    if table.has_batch(batch_id):
        return
    count_cols = [name for name in deltas.columns if name not in keys]
    existing, partitions = read_affected_partitions(table, deltas)
    sums = (
        existing.unionByName(deltas)
        .groupBy(*keys)
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    nonzero = sums.filter(" OR ".join(f"{name} <> 0" for name in count_cols))
    table.replace(nonzero, partitions=partitions, batch_id=batch_id)
