"""Utilities for running streaming queries and backfilling them from a stored table.

Events can arrive weeks late and must not be dropped, so no watermark could evict rows from Spark's
state store. The streams keep their state in partitioned tables instead. Each micro-batch reads and
rewrites only the affected partitions, and adaptive query execution stays on to split skewed keys.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64
from pyspark.sql.streaming import StreamingQuery

from coursemart.functions.columns import ColumnOrName, as_column, or_zero
from coursemart.plans.log_lines import log_schema
from coursemart.sources.files import Location, ManagedFolder
from coursemart.sources.store import Store

logger = logging.getLogger(__name__)

REPLAY_DELIVERIES = 3
PERIOD = "week"

# Marker file in the inbox that stops a running stream once all available input is processed.
STOP_FILE = "_STOP"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a directory of Parquet files, with its trigger settings.

    If `every` sets a trigger interval, such as '1 minute', the stream keeps running. Otherwise it
    processes the available files and stops; the next run resumes there. Late rows are not dropped.

    `period` ('month', 'week' or 'day') is the partition granularity, and therefore the smallest
    unit that a batch rewrites. It cannot change after the stream's first run.
    """

    inbox: str
    every: str | None = None
    batch_bytes: int = 64 * 2**30
    period: str = PERIOD

    def period_of(self, time: ColumnOrName) -> Column:
        """Truncate a date or timezone-naive timestamp to the first date of its period."""
        day = as_column(time).cast("date")
        return {"month": trunc(day, "month"), "week": trunc(day, "week"), "day": day}[
            self.period
        ]

    def read(self, store: Store, schema: str) -> DataFrame:
        """Read the inbox as a stream with an explicit schema, regardless of file age."""
        return (
            store.spark.readStream.schema(schema)
            .options(recursiveFileLookup=True, maxFileAge="36500d")
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(self.inbox)
        )

    def read_log(self, store: Store, columns: tuple[str, ...]) -> DataFrame:
        """Read the given columns of incoming log files as a stream."""
        return self.read(store, log_schema(columns))

    def for_each_batch(
        self,
        rows: DataFrame,
        store: Store,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that caches each micro-batch and passes it to `process_batch`.

        The checkpoint is stored alongside the table `name`.
        """
        period_file = Location(store.spark, store.folder(f"_checkpoints/{name}.period"))
        if not period_file.exists():
            period_file.create_text(self.period)
        if period_file.read_text() != self.period:
            raise ValueError(
                f"{name} is stored by {period_file.read_text()}, not by {self.period}"
            )

        def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                process_batch(batch, batch_id)
            finally:
                batch.unpersist()

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            rows.writeStream.foreachBatch(process_cached_batch)
            .option("checkpointLocation", store.folder(f"_checkpoints/{name}"))
            .trigger(**trigger_options)
            .start()
        )


StreamStarter = Callable[[FileStreamSource, Store], StreamingQuery]


def drain(query: StreamingQuery) -> None:
    """Process all available files, then stop the query."""
    try:
        # The first call may return based on a file listing that began before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


def run_until_stopped(
    start_stream: StreamStarter, feed: FileStreamSource, store: Store
) -> None:
    """Run a stream until it terminates, is interrupted, or the stop file appears."""
    inbox = Location(store.spark, feed.inbox)
    inbox.create_folder()
    query = start_stream(feed, store)
    try:
        while not query.awaitTermination(1):
            if (inbox / STOP_FILE).exists():
                drain(query)
    finally:
        query.stop()
    logger.info("the stream on %s has stopped", feed.inbox)


def in_any_order(rows: DataFrame, key: str) -> Column:
    """Assign rows to replay batches by a hash of `key`, ignoring event time."""
    return pmod(xxhash64(key), REPLAY_DELIVERIES)


def in_ascending_order(rows: DataFrame, key: str) -> Column:
    """Assign rows to replay batches by ascending ranges of `key`."""
    min_key, max_key = rows.agg(or_zero(F.min(key)), or_zero(F.max(key))).first()
    bounds = [
        min_key + (max_key - min_key) * i // REPLAY_DELIVERIES
        for i in range(1, REPLAY_DELIVERIES)
    ]
    return sum(((col(key) > bound).cast("int") for bound in bounds), lit(0))


@dataclass(frozen=True)
class Backfill:
    """Replays stored rows into the inbox of the stream `name`, skipping keys already delivered."""

    store: Store
    name: str
    rows: DataFrame
    key: str = "id"
    deal: Callable[[DataFrame, str], Column] = in_any_order

    def replay(self, start_stream: StreamStarter, period: str = PERIOD) -> None:
        """Run the stream once per replay batch, resuming from its checkpoint each time."""
        with self._deliveries() as deliveries:
            for deliver in deliveries:
                deliver()
                start_stream(
                    FileStreamSource(self._place("_inbox").uri, period=period),
                    self.store,
                ).awaitTermination()

    def replay_live(self, start_stream: StreamStarter) -> None:
        """Deliver the first replay batch while the stream runs, and the rest before a restart."""
        with self._deliveries() as (deliver_first, *remaining_deliveries):
            inbox = self._place("_inbox").uri
            query = start_stream(FileStreamSource(inbox, every="0 seconds"), self.store)
            try:
                deliver_first()
            finally:
                drain(query)
            for deliver in remaining_deliveries:
                deliver()
            start_stream(FileStreamSource(inbox), self.store).awaitTermination()

    @contextmanager
    def _deliveries(self) -> Iterator[list[Callable[[], None]]]:
        """Yield one or more callables that each move a replay batch of new rows into the inbox.

        Once the stream has processed all batches, only their keys are retained.
        """
        spark = self.store.spark
        delivered_keys_dir = self._place("_delivered")
        inbox = ManagedFolder(self._place("_inbox"), "run", lasting=True)
        outbox = ManagedFolder(self._place("_outbox"), "run")
        try:
            new_rows = self._new_rows()
            staging_dir = outbox.location
            batched_rows = new_rows.withColumn(
                "delivery", self.deal(new_rows, self.key)
            )
            batched_rows.write.mode("append").partitionBy("delivery").parquet(
                staging_dir.uri
            )
            if not staging_dir.matches("delivery=*"):
                new_rows.limit(0).write.parquet((staging_dir / "delivery=0").uri)
            yield [
                partial(
                    Location(spark, folder).move_to, inbox.location / f"delivery-{i}"
                )
                for i, folder in enumerate(staging_dir.matches("delivery=*"))
            ]
            self._keys_in([inbox.location.uri]).write.mode("append").parquet(
                delivered_keys_dir.uri
            )
            inbox.remove()
        finally:
            outbox.remove()

    def _new_rows(self) -> DataFrame:
        """Return rows neither recorded as delivered nor left in the inbox by an interrupted run."""
        folders = self._place("_inbox").matches("*/delivery-*")
        if (delivered_keys_dir := self._place("_delivered")).exists():
            folders.append(delivered_keys_dir.uri)
        if not folders:
            return self.rows
        return self.rows.join(self._keys_in(folders), self.key, "anti").select(
            self.rows.columns
        )

    def _keys_in(self, folders: list[str]) -> DataFrame:
        reader = self.store.spark.read.schema(self.rows.select(self.key).schema)
        return reader.option("recursiveFileLookup", True).parquet(*folders)

    def _place(self, prefix: str) -> Location:
        return Location(self.store.spark, self.store.folder(f"{prefix}/{self.name}"))
