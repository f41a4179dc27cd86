"""Join helpers for large or skewed data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence, struct

_COPIES_PER_STEP = 10_000


def join_totals(
    rows: DataFrame,
    totals: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join rows to an aggregate that was grouped by the join key.

    Adaptive query execution (AQE) splits a skewed key across tasks only when both sides come
    directly from a shuffle. An aggregate on the join key does not, so its small output is
    rebalanced first.
    """
    return rows.join(totals.hint("rebalance"), on, how)


def join_totals_null_safe(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply `join_totals` with null-safe key equality, matching how `groupBy` treats nulls."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return join_totals(rows, totals.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_skewed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join where the right side may be skewed on the join key.

    AQE cannot split the right side of a left join, but it can split either side of an inner join.
    The unmatched left rows are therefore found separately and unioned with an inner join.
    """
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    return stack([left.join(right, key), unmatched])


def aggregate_after_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a join result by its join keys without disabling skew handling.

    Spark would otherwise aggregate in the join stage, which prevents it from splitting a skewed
    key. Grouping by a struct of the keys avoids that, and only costs a shuffle of partial results.
    """
    aggregated = rows.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return aggregated.select("_keys.*", *aggregated.columns[1:])


def anti_join_stored(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`.

    Existing keys below the minimum incoming key cannot match. That predicate is pushed down to the
    file scan, so a small batch is checked against only the most recent part of a large table.
    """
    min_key = incoming.agg(F.min(key)).scalar()
    candidates = existing.select(key).filter(col(key) >= min_key)
    return incoming.join(candidates, key, "left_anti").select(incoming.columns)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_row_occurrences(**dfs: DataFrame) -> DataFrame:
    """Count each distinct row in same-schema DataFrames, with one count column per keyword."""
    columns = next(iter(dfs.values())).columns
    tagged = stack(df.withColumn("_frame", lit(name)) for name, df in dfs.items())
    counts = (count_if(col("_frame") == name).alias(name) for name in dfs)
    return tagged.groupBy(*columns).agg(*counts)


def repeat_rows(
    rows: DataFrame, num_copies: Column, index_col: str = "_copy"
) -> DataFrame:
    """Replicate each row `num_copies` times, numbering the copies from 1 in `index_col`.

    Rows are exploded in two steps with a shuffle between, so one row's copies can span many tasks.
    """
    chunk_starts = sequence(lit(1), num_copies.cast("long"), lit(_COPIES_PER_STEP))
    chunk_end = least(col(index_col) + _COPIES_PER_STEP - 1, num_copies)
    return (
        rows.filter(num_copies > 0)
        .withColumn(index_col, explode(chunk_starts))
        .hint("rebalance")
        .withColumn(index_col, explode(sequence(index_col, chunk_end)))
    )
