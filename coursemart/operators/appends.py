"""Idempotent appends that can be retried after an interruption without writing duplicates."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coursemart.operators.joins import (
    count_row_occurrences,
    repeat_rows,
    anti_join_stored,
)


class Appendable(Protocol):
    """A file-based or database table that supports appends."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...


def filter_new_rows(table: Appendable, df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in the table, or all rows if the table does not exist."""
    return anti_join_stored(df, table.read(), key) if table.exists() else df


def append_new_rows(table: Appendable, df: DataFrame, key: str) -> None:
    """Append rows whose key is not already in the table."""
    table.append(filter_new_rows(table, df, key))


def multiset_difference(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return `incoming` EXCEPT ALL `existing`, to find the new rows for a table without a key."""
    counts = count_row_occurrences(_offered=incoming, _stored=existing)
    return repeat_rows(counts, expr("_offered - _stored")).select(incoming.columns)
