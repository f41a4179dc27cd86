"""Restartable jobs that refresh multiple marts."""

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from coursemart.defaults import resolve_reporting_date
from coursemart.marts.activity import ACTIVITY, course_activity
from coursemart.marts.catalog import (
    CATALOG,
    CATALOG_V2,
    course_catalog,
    course_catalog_v2,
)
from coursemart.marts.events import EVENTS, conference_events
from coursemart.marts.roster import ROSTER, enrolment_roster
from coursemart.operators.joins import stack
from coursemart.sources.files import Location
from coursemart.sources.platform import Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store, Target

logger = logging.getLogger(__name__)

_COURSE_COLUMNS = {
    CATALOG: "id",
    CATALOG_V2: "id",
    ROSTER: "enrol_courseid",
    ACTIVITY: "courseid",
}


def read_mart(store: Store, mart: str) -> DataFrame:
    """Read one of the five marts from the store."""
    table = store.event_mart(mart, col("time")) if mart == EVENTS else store.mart(mart)
    return table.read()


def _build_overwrite_loads(as_of: date) -> dict[str, Callable[..., DataFrame]]:
    """Return the overwrite loads in dependency order: the activity mart reads the catalog."""
    return {
        CATALOG: course_catalog,
        CATALOG_V2: course_catalog_v2,
        ROSTER: enrolment_roster,
        ACTIVITY: partial(course_activity, as_of=as_of),
    }


class RefreshRun:
    """A resumable run of the five mart loads that journals each load's start and success.

    The journal holds one directory of marker files per run, inside the target by default. If the
    latest run has the same date and is incomplete, it is resumed; otherwise a new run starts.
    """

    def __init__(
        self,
        store: Store,
        source: Source,
        as_of: date,
        zone: str,
        journal: str | None = None,
    ) -> None:
        self._store = store
        self._source = source
        self._loads = _build_overwrite_loads(as_of)
        self._loads[EVENTS] = partial(conference_events, zone=zone, only_missing=True)
        journal_root = Location(store.spark, journal or store.folder("_journal"))
        last_run = journal_root.last_match("run-*")
        run_number = int(basename(last_run.uri).split("-")[1]) if last_run else 0
        self._journal = journal_root / f"run-{run_number:08d}-{as_of}"
        if not (self._journal.exists() and self.remaining()):
            self._journal = journal_root / f"run-{run_number + 1:08d}-{as_of}"

    def remaining(self) -> list[str]:
        """Return the marts that this run has not loaded yet, in load order."""
        return [
            mart
            for mart in self._loads
            if not self._journal.matches(f"{mart}.succeeded-*Z")
        ]

    def proceed(self, stop_after: str | None = None) -> None:
        """Load the remaining marts, or only those up to and including `stop_after`."""
        load_order = list(self._loads)
        selected_marts = (
            load_order[: load_order.index(stop_after) + 1] if stop_after else load_order
        )
        for mart in filter(selected_marts.__contains__, self.remaining()):
            self._record(mart, "started")
            self._loads[mart](self._store.spark, self._source, self._store.target)
            self._record(mart, "succeeded")

    def row_counts(self) -> DataFrame:
        """Return the row count of each mart."""
        return stack(
            read_mart(self._store, mart).selectExpr(
                f"'{mart}' AS mart", "count(*) AS row_count"
            )
            for mart in self._loads
        )

    def _record(self, mart: str, status: str) -> None:
        logger.info("%s %s", mart, status)
        now = datetime.now(UTC)
        (self._journal / f"{mart}.{status}-{now:%Y%m%dT%H%M%S%f}Z").create_text(
            now.isoformat()
        )


def refresh_all_marts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date | None = None,
    zone: str = "UTC",
    journal: str | None = None,
) -> DataFrame:
    """Load both catalogs and the roster, activity and event marts; return each mart's row count.

    The run stops after publishing the catalogs, then resumes from the journal alone to load the
    other marts. A later call recovers a failed run the same way. After a completed run, the next
    call re-reads the source. Events are never appended twice. A database target requires
    `journal`.
    """
    as_of = resolve_reporting_date(as_of)
    store = Store(spark, target)
    RefreshRun(store, source, as_of, zone, journal).proceed(stop_after=CATALOG_V2)
    resumed_run = RefreshRun(store, source, as_of, zone, journal)
    resumed_run.proceed()
    return resumed_run.row_counts()


def publish_marts(
    spark: SparkSession, source: Source, target: Target, *, as_of: date
) -> DataFrame:
    """Overwrite both catalogs and the roster and activity marts as of a date; summarise each.

    Each mart is fully replaced, as plain Parquet in `<target>/<mart>/data` or as a database table.
    Every run re-reads the source, so a rerun also recovers from an interrupted run.
    """
    summaries = []
    for mart, load in _build_overwrite_loads(as_of).items():
        mart_df = load(spark, source, target)
        oldest_period = F.min("timeend") if mart == ACTIVITY else lit(None)
        summary_df = mart_df.agg(
            lit(as_of).alias("run_date"),
            lit(mart).alias("mart"),
            count("*").alias("row_count"),
            lit(len(mart_df.columns)).alias("column_count"),
            count_distinct(_COURSE_COLUMNS[mart]).alias("courses"),
            oldest_period.cast("timestamp_ntz").alias("oldest_period"),
        )
        summaries.append(summary_df)
    return materialize(stack(summaries))
