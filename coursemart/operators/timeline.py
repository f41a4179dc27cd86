"""Look up the previous or next event of a user or room, in log order (`timecreated`, `id`).

Each key's events are bucketed into six-hour periods, which spreads hot keys such as service
accounts or busy rooms across the cluster. An oversized period (a burst) is split further, by second
and id.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    sequence,
    shiftright,
    struct,
    when,
)

from coursemart.functions.columns import floor_div
from coursemart.functions.epochs import HOUR
from coursemart.operators.running import with_preceding
from coursemart.session import get_shuffle_partitions
from coursemart.sources.scratch import materialize

LOG_ORDER = ("timecreated", "id")
PERIOD_SECONDS = 6 * HOUR

# Bursts are split into blocks of 2 ** ID_BLOCK_BITS consecutive ids.
ID_BLOCK_BITS = 16


def burst_limit(spark: SparkSession, all_rows: int) -> int:
    """Return the burst threshold: the mean rows per shuffle partition, but at least 100,000."""
    return max(all_rows // get_shuffle_partitions(spark), 100_000)


def event_struct(*fields: str) -> Column:
    """Build an event struct that sorts in log order and includes the given fields."""
    return struct(*LOG_ORDER, *fields)


@dataclass(frozen=True)
class Timeline:
    """Events with their partition key and the slice columns that subdivide each key's events."""

    events: DataFrame
    key: str
    slices: tuple[str, ...]

    @classmethod
    def of(cls, events: DataFrame, key: str) -> "Timeline":
        """Bucket events into periods, running one counting pass to detect bursts."""
        events = events.withColumn("_period", floor_div("timecreated", PERIOD_SECONDS))
        period_counts = events.groupBy(key, "_period").agg(count("*").alias("_rows"))
        max_rows, total_rows = period_counts.agg(F.max("_rows"), F.sum("_rows")).first()
        threshold = burst_limit(events.sparkSession, total_rows or 0)
        if (max_rows or 0) <= threshold:
            return cls(events, key, ("_period",))

        bursts = materialize(period_counts.filter(col("_rows") > threshold))
        block = struct("timecreated", shiftright("id", ID_BLOCK_BITS).alias("ids"))
        events = (
            events.join(bursts, [key, "_period"], "left")
            .withColumn("_block", when(col("_rows").isNotNull(), block))
            .drop("_rows")
        )
        return cls(events, key, ("_period", "_block"))

    def with_nearest(
        self, name: str, event_expr: Column, *, later: bool, among: Sequence[str] = ()
    ) -> "Timeline":
        """Add the nearest preceding (or, if `later`, following) non-null `event_expr` per key.

        `among` lists additional columns on which the events must match.
        """
        events = with_preceding(
            self.events,
            keys=[self.key, *among],
            slices=self.slices,
            order=LOG_ORDER,
            aggregates={name: (F.min if later else F.max, event_expr)},
            descending=later,
        )
        return replace(self, events=events)

    def with_next(
        self, name: str, *fields: str, within: int, among: Sequence[str] = ()
    ) -> "Timeline":
        """Add the key's next event as a struct, if it occurs at most `within` seconds later."""
        if len(self.slices) > 1:
            events = self.with_nearest(
                name, event_struct(*fields), later=True, among=among
            ).events
        else:
            events = _with_next_event_within(
                self.events, [self.key, *among], name, fields, within
            )
        is_in_range = col(f"{name}.timecreated") - col("timecreated") <= within
        return replace(
            self, events=events.withColumn(name, when(is_in_range, col(name)))
        )


def _with_next_event_within(
    events: DataFrame,
    keys: Sequence[str],
    name: str,
    fields: Sequence[str],
    within: int,
) -> DataFrame:
    """Add the next event in a single shuffle, for timelines without bursts.

    Each period is extended with the events from the `within` seconds that follow it.
    """
    event_period = floor_div("timecreated", PERIOD_SECONDS)
    periods = sequence(
        floor_div(col("timecreated") - within, PERIOD_SECONDS), event_period
    )
    window = Window.partitionBy(*keys, "_period").orderBy(*LOG_ORDER)
    lead_cols = (
        lead(field).over(window).alias(field) for field in (*LOG_ORDER, *fields)
    )
    return (
        events.withColumn("_period", explode(periods))
        .withColumn(name, struct(*lead_cols))
        .filter(col("_period") == event_period)
    )
