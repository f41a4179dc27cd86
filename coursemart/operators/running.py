"""Skew-tolerant running aggregates that avoid sending all rows of a key to one task.

A window partitioned by key sorts the whole key in one task. Here each key's rows are instead split
into consecutive slices. Each slice is aggregated to one summary row, the running aggregate of those
summaries is prepended to the slice's rows, and a window over the slice gives the exact result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, struct

from coursemart.functions.columns import ColumnOrName, as_column, floor_div, or_zero
from coursemart.operators.joins import stack

# An aggregate function that can also merge its own partial results: F.sum, F.min or F.max.
AggregateFn = Callable[[str], Column]


def with_preceding(
    df: DataFrame,
    *,
    keys: Sequence[str],
    slices: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, tuple[AggregateFn, ColumnOrName]],
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows within each key; null for the first row.

    `slices` are range buckets from coarse to fine; sorting by them must be consistent with `order`.
    `aggregates` maps each output column name to its aggregate function and input column.
    """
    slice_columns = {
        f"_slice_{level}": as_column(expr) for level, expr in enumerate(slices)
    }
    values = {name: as_column(value) for name, (_, value) in aggregates.items()}
    agg_fns = {name: agg_fn for name, (agg_fn, _) in aggregates.items()}
    direction = desc if descending else asc

    def accumulate(
        level_df: DataFrame, slice_keys: list[str], sort_cols: Sequence[ColumnOrName]
    ) -> DataFrame:
        parts = [level_df.withColumn("_carried", lit(False))]
        if slice_keys:
            summaries = level_df.groupBy(*keys, *slice_keys).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
            )
            prefix_aggs = accumulate(summaries, slice_keys[:-1], slice_keys[-1:])
            parts.append(prefix_aggs.withColumn("_carried", lit(True)))
        window = (
            Window.partitionBy(*keys, *slice_keys)
            .orderBy(desc("_carried"), *map(direction, sort_cols))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_aggs = {
            name: agg_fn(name).over(window) for name, agg_fn in agg_fns.items()
        }
        return (
            stack(parts)
            .withColumns(running_aggs)
            .filter("NOT _carried")
            .drop("_carried")
        )

    prepared = df.withColumns(slice_columns | values)
    return accumulate(prepared, list(slice_columns), order).drop(*slice_columns)


def with_global_row_number(
    df: DataFrame,
    output_col: str,
    *,
    slices: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add a global 1-based row number, ordered by `slices` and then by `order`."""
    one = lit(1).cast("long")
    counted = with_preceding(
        df, keys=[], slices=slices, order=order, aggregates={output_col: (F.sum, one)}
    )
    return counted.withColumn(output_col, or_zero(output_col) + 1)


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_width: int
) -> DataFrame:
    """Count the rows `equal` to and `below` each distinct integer value, per key.

    Exact ranks and quantiles can be derived from these counts without sorting a key's rows.
    """
    counts = with_preceding(
        df.groupBy(*keys, value_col).agg(count("*").alias("equal")),
        keys=keys,
        slices=[floor_div(value_col, slice_width)],
        order=[value_col],
        aggregates={"below": (F.sum, "equal")},
    )
    return counts.withColumn("below", or_zero("below"))


def deduplicate_by_key(
    df: DataFrame, key: str, agg_fn: Callable[..., Column], order_by: ColumnOrName
) -> DataFrame:
    """Keep one row per key using `F.min_by` or `F.max_by`, pre-aggregating before the shuffle."""
    payload = struct(*(column for column in df.columns if column != key))
    return (
        df.groupBy(key)
        .agg(agg_fn(payload, order_by).alias("_chosen"))
        .select(key, "_chosen.*")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    Spark applies this limit in every input partition before the shuffle, so a hot key shuffles at
    most `n` rows from each.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
