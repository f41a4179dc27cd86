"""Interval merging and point-in-interval lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    length,
    lit,
    struct,
    when,
)

from coursemart.functions.columns import floor_div
from coursemart.functions.epochs import DAY
from coursemart.operators.joins import join_totals, stack
from coursemart.operators.running import top_n_per_key, with_preceding
from coursemart.sources.scratch import materialize

# Sentinel values for an unbounded start and end.
NO_START = -(2**63)
NO_END = 2**63 - 1

# Keys with up to this many intervals use an array lookup; larger keys use a sweep line.
LIST_LENGTH = 32


def with_span_start(
    intervals: DataFrame, keys: Sequence[str], gap: int = 0
) -> DataFrame:
    """Label each interval (`start`, `end`) with the `span_start` of its merged span.

    Intervals at most `gap` apart share a span. A key's intervals are sorted in a single task, so
    callers must first pre-aggregate them to a count that is bounded by the calendar.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(
        max_end.isNull() | (col("start") - gap > max_end), col("start")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flagged = intervals.withColumn("span_start", new_span_start)
    return flagged.withColumn("span_start", F.max("span_start").over(running_window))


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *, gap: int = 0, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge intervals at most `gap` apart into one (`start`, `end`) row, summing `sums` columns."""
    return (
        with_span_start(intervals, keys, gap)
        .groupBy(*keys, col("span_start").alias("start"))
        .agg(F.max("end").alias("end"), *(F.sum(name).alias(name) for name in sums))
    )


def with_max_covering_value(
    points: DataFrame, ts_col: str, intervals: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each point's maximum `cover` over its key's intervals with `start` <= `ts_col` < `end`.

    Avoids a range join between points and intervals. Most keys have few intervals, which are joined
    as one small array. The remaining hot keys use a sweep line, which is also exact.
    """
    intervals = (
        intervals.filter("start < end")
        .groupBy(*keys, "start", "end")
        .agg(F.max("cover").alias("cover"))
    )
    interval_arrays = materialize(
        top_n_per_key(intervals, keys, [col("start"), col("end")], LIST_LENGTH + 1)
        .groupBy(*keys)
        .agg(collect_list(struct("start", "end", "cover")).alias("_listed"))
    )
    covering = F.filter(
        "_listed", lambda x: (x.start <= col(ts_col)) & (col(ts_col) < x.end)
    )

    def lookup_cover(df: DataFrame) -> DataFrame:
        joined = df.join(interval_arrays, keys, "left")
        return joined.withColumn("cover", array_max(covering.cover)).drop("_listed")

    hot_keys = interval_arrays.filter(array_size("_listed") > LIST_LENGTH).select(*keys)
    if hot_keys.isEmpty():
        return lookup_cover(points)
    hot_keys = materialize(hot_keys)
    hot_points = points.join(hot_keys, keys, "left_semi")
    sweep_result = _sweep_intervals(
        materialize(hot_points.select(*keys, ts_col).distinct()),
        ts_col,
        materialize(intervals.join(hot_keys, keys, "left_semi")),
        keys,
    )
    lookup_result = lookup_cover(points.join(hot_keys, keys, "left_anti"))
    return lookup_result.unionByName(
        join_totals(hot_points, sweep_result, [*keys, ts_col], "left")
    )


def _sweep_intervals(
    points: DataFrame, ts_col: str, intervals: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the maximum `cover` for each distinct point in O(points + intervals) time.

    Each interval is split where the highest bit that differs between its endpoints flips. The first
    part runs to the end of an aligned block of 2 ** shift seconds, and the second part starts at
    the next block. All parts within a block extend to the same boundary, so a running maximum
    towards that boundary gives every point's cover. There are at most 64 block sizes.
    """
    inclusive_end = col("end") - 1
    shift = length(F.bin(col("start").bitwiseXOR(inclusive_end))) - 1
    endpoints = intervals.select(
        *keys,
        "cover",
        shift.alias("_shift"),
        explode(array("start", inclusive_end)).alias(ts_col)
    )
    shifts = materialize(endpoints.select(*keys, "_shift").distinct())
    probes = points.join(shifts, keys).withColumn("_probe", lit(True))

    # Flip the sign bit to preserve block order across negative and positive timestamps.
    block = call_function(
        "shiftrightunsigned", col(ts_col).bitwiseXOR(NO_START), col("_shift")
    )
    position = when(block.bitwiseAND(1) == 0, col(ts_col)).otherwise(
        bitwise_not(ts_col)
    )
    running_max = with_preceding(
        stack([endpoints, probes]).withColumns(
            {"_block": block, "_position": position}
        ),
        keys=[*keys, "_shift", "_block"],
        slices=[floor_div("_position", DAY)],
        order=["_position", "_probe"],
        aggregates={"cover": (F.max, "cover")},
    )
    return (
        running_max.filter("_probe")
        .groupBy(*keys, ts_col)
        .agg(F.max("cover").alias("cover"))
    )


def open_end(end: str) -> Column:
    """Return the end time, replacing null and 0 (the platform's "no limit") with `NO_END`."""
    return when(col(end) != 0, col(end)).otherwise(NO_END)
