"""Test that streams are up to date after each micro-batch and recover from mid-batch stops."""

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coursemart import Platform, streaming
from coursemart.cli import build_parser, run
from coursemart.sources.tables import Table
from coursemart.streaming import rooms
from coursemart.streaming.counts import COURSE_WEEKS, LOGIN_ALERTS
from coursemart.streaming.enrolments import ENROLMENT_COUNTS, follow_enrolment_changes
from coursemart.streaming.ingest import LIVE_EVENTS, follow_conference_events
from coursemart.streaming.rooms import (
    ROOMS,
    VIEWS,
    follow_room_occupancy,
    follow_room_views,
)
from coursemart.streaming.runner import STOP_FILE, FileStreamSource
from coursemart.streaming.visits import VISITS, follow_course_visits
from tests.awkward import CONFERENCE
from tests.support import (
    TABLES,
    assert_rows,
    to_epoch,
    overridden,
    parquet_files,
    physical_plan,
    get_rewritten_partitions,
    table,
)

APRIL = to_epoch("2024-04-01")
WEEK = 7 * 86400
BACKFILLS = [name for name in streaming.__all__ if name != "follow"]


@pytest.fixture
def deliver(source, tmp_path):
    """Return a helper that writes a table to a new inbox file and returns the stream source."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    file_counter = count()

    def write_to_inbox(period="week", **tables):
        (alias,) = tables
        file = Path(source(**tables), f"{TABLES[alias]}.parquet")
        shutil.move(file, inbox / f"{next(file_counter)}.parquet")
        return FileStreamSource(str(inbox), period=period)

    return write_to_inbox


def make_room_log(*rows):
    columns = "id timecreated action userid"
    return table(
        columns, *rows, component=CONFERENCE, contextinstanceid=1, target="activity"
    )


def test_event_stream_processes_each_file_once_across_restart(spark, store, deliver):
    stream_source = deliver(log=make_room_log((1, APRIL, "joined", 7)))
    query = follow_conference_events(
        FileStreamSource(stream_source.inbox, every="100 milliseconds"), store
    )
    query.processAllAvailable()
    deliver(log=make_room_log((2, APRIL - 10**7, "joined", 7)))
    query.processAllAvailable()
    query.stop()

    follow_conference_events(stream_source, store).awaitTermination()

    assert_rows(
        spark.read.parquet(store.folder(f"{LIVE_EVENTS}/data")), "id", (1,), (2,)
    )


@pytest.mark.parametrize("period", ["month", "day"])
def test_late_event_merges_two_visits(store, deliver, period):
    def run_batch(*timestamps):
        log = table("timecreated", *zip(timestamps), userid=1, courseid=1)
        follow_course_visits(deliver(period, log=log), store).awaitTermination()
        return store.table(VISITS).read()

    start, end = APRIL - 1800, APRIL + 1800
    assert_rows(run_batch(start, end), "start end", (start, start), (end, end))
    assert_rows(run_batch(APRIL), "start end events", (start, end, 3))


def test_stream_rejects_changed_partitioning_or_lost_checkpoint(store, deliver, target):
    log = [{"timecreated": APRIL, "userid": 1, "courseid": 1}]
    for _ in range(2):
        follow_course_visits(deliver(log=log), store).awaitTermination()

    with pytest.raises(ValueError, match="stored by week"):
        follow_course_visits(deliver("day", log=log), store)
    shutil.rmtree(Path(target, "_checkpoints"))
    with pytest.raises(StreamingQueryException, match="ahead of its stream"):
        follow_course_visits(deliver(log=log), store).awaitTermination()


def test_occupancy_uses_event_time_not_arrival_order(store, deliver):
    def run_batch(*rows):
        follow_room_occupancy(
            deliver(log=make_room_log(*rows)), store
        ).awaitTermination()
        return tuple(
            store.table(ROOMS)
            .read()
            .select("present", "visitors", "latest.action")
            .first()
        )

    assert run_batch((3, 30, "joined", 1), (4, 40, "left", 2)) == (1, 1, "left")
    assert run_batch((1, 10, "joined", 2), (2, 20, "joined", 3)) == (2, 3, "left")
    assert run_batch((5, 25, "ended", None), (6, 5, "joined", 4)) == (1, 4, "left")


def test_room_view_rematches_to_earlier_join_event_arriving_late(store, deliver):
    def run_batch(*rows):
        follow_room_views(deliver(log=make_room_log(*rows)), store).awaitTermination()
        return [row[0] for row in store.table(VIEWS).read().select("join.id").collect()]

    assert run_batch((1, APRIL - 100, "viewed", 7), (2, APRIL + 501, "joined", 7)) == [
        None
    ]
    assert run_batch((3, APRIL + 500, "joined", 7)) == [3]
    assert run_batch((4, APRIL - 100, "joined", 7), (5, APRIL - 101, "joined", 7)) == [
        4
    ]


def test_out_of_order_change_does_not_undo_delete(spark, source, store, deliver):
    methods = table("id courseid", (1, 10), (2, 20))
    platform = Platform(
        spark, source(methods=methods, enrolments=table("enrolid status", (1, 0)))
    )

    def run_batch(*rows):
        changes = table("change_id op enrolid status", *rows, id=1, changed_at=APRIL)
        follow_enrolment_changes(
            deliver(changes=changes), store, platform
        ).awaitTermination()
        return store.table(ENROLMENT_COUNTS).read()

    assert_rows(run_batch((1, "update", 2, 1)), "*", (20, 1, 0, 1))
    assert_rows(run_batch((3, "delete", None, None)), "*")
    assert_rows(run_batch((2, "update", 1, 0), (1, "update", 2, 1)), "*")
    assert_rows(run_batch((4, "insert", 99, None)), "*", (0, 1, 0, 0))


def make_events_for_all_streams(timestamp):
    """Return events at the given timestamp that exercise every log-based stream."""
    base_event = {
        "timecreated": timestamp,
        "userid": 1,
        "courseid": 1,
        "ip": "192.0.2.1",
    }
    room_event = base_event | {
        "component": CONFERENCE,
        "contextinstanceid": 1,
        "target": "activity",
    }
    failed_logins = [base_event | {"target": "user_login", "action": "failed"}] * 10
    return [
        room_event | {"action": "viewed"},
        room_event | {"action": "joined"},
        *failed_logins,
    ]


@pytest.mark.parametrize("name", [VISITS, VIEWS, COURSE_WEEKS, LOGIN_ALERTS])
def test_late_events_rewrite_only_affected_week_partition(
    spark, source, target, deliver, name
):
    def run_batch(*timestamps):
        events = [
            event
            for timestamp in timestamps
            for event in make_events_for_all_streams(timestamp)
        ]
        stream_source = deliver(
            log=[event | {"id": timestamps[0] + i} for i, event in enumerate(events)]
        )
        streaming.follow(spark, source(), target, table=name, inbox=stream_source.inbox)

    run_batch(*(APRIL + 86400 + week * WEEK for week in range(6)))
    files_before = parquet_files(Path(target, name))
    run_batch(APRIL + 2 * 86400 + WEEK)

    assert len(get_rewritten_partitions(Path(target, name), {})) == 6
    assert len(get_rewritten_partitions(Path(target, name), files_before)) == 1


def test_occupancy_uses_skew_join_and_rewrites_only_affected_partitions(
    spark, store, target, deliver, monkeypatch
):
    stream_source = deliver(log=[])
    original_occupancy = rooms._occupancy
    plans = []
    spark.range(90_000).selectExpr(
        "id",
        "id AS timecreated",
        f"'{CONFERENCE}' AS component",
        "if(id % 3 = 0, 50000, id) AS contextinstanceid",
        "'joined' AS action",
        "id + 1 AS userid",
    ).write.parquet(f"{stream_source.inbox}/busy")

    def capture_occupancy_plan(*dfs):
        digest_df = original_occupancy(*dfs).selectExpr("max(hash(*))")
        digest_df.collect()
        plans.append(physical_plan(digest_df))
        return original_occupancy(*dfs)

    monkeypatch.setattr(rooms, "_occupancy", capture_occupancy_plan)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.maxRecordsPerFile": "5000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, spark_conf):
        follow_room_occupancy(
            stream_source, store, range_bytes=200_000
        ).awaitTermination()
    files_before = parquet_files(Path(target))
    follow_room_occupancy(
        deliver(log=make_room_log((10**6, 10, "left", 2))), store
    ).awaitTermination()

    assert "SortMergeJoin(skew=true) Inner" in plans[0]
    for name in (ROOMS, "live_room_marks"):
        assert len(store.table(name).partitions()) > 2
        assert len(get_rewritten_partitions(Path(target, name), files_before)) == 1
    rooms_df = store.table(ROOMS).read().filter("room_id IN (1, 50000)")
    assert_rows(
        rooms_df, "room_id present visitors", (1, 0, 1), (50_000, 30_001, 30_001)
    )


def test_course_weeks_count_distinct_users_and_end_before_monday(spark, source):
    log = table(
        "timecreated userid crud",
        *[
            (APRIL - 1, 1, "r"),
            (APRIL - WEEK, 1, "r"),
            (APRIL - 5, 1, "u"),
            (APRIL - 9, 2, "R"),
        ],
        *[(APRIL, 1, "d"), (APRIL, 0, "r")],
        courseid=7,
    )
    source_dir = source(log=log, courses=[{"id": 7, "fullname": "A"}])

    assert_rows(
        streaming.stream_course_activity(spark, source_dir),
        "timeend users statsreads statswrites course_name",
        (datetime(2024, 4, 1), 2, 2, 1, "A"),
        (datetime(2024, 4, 8), 1, 0, 1, "A"),
    )


def test_login_alert_requires_ten_failures_in_half_open_window(spark, source):
    log = table(
        "timecreated userid ip",
        *[(APRIL, 0, "a")] * 7,
        *[(APRIL + 299, 1, "a"), (APRIL + 300, 1, "a"), (APRIL + 599, 2, "a")],
        *[(APRIL, 1, "b")] * 9,
        (APRIL + 600, 1, "b"),
        target="user_login",
        action="failed",
    )

    alerts_df = streaming.stream_failed_login_alerts(spark, source(log=log))
    assert_rows(
        alerts_df,
        "ip window_start failures accounts",
        ("a", datetime(2024, 4, 1), 10, 2),
    )


def make_log_line(event_id, component=CONFERENCE, timecreated=APRIL):
    """Return a synthetic JSON log line."""
    return json.dumps(
        {"id": event_id, "timecreated": timecreated, "component": component}
    )


def test_log_ingest_counts_unique_events_hourly_and_quarantines_bad_lines(
    spark, source, target
):
    # The last two lines are intentionally corrupt.
    lines = table(
        "received_at payload",
        *[
            (APRIL + 3600, make_log_line(1, "core")),
            (APRIL + 3601, make_log_line(2, "core")),
        ],
        *[
            (APRIL + 9999, make_log_line(1, "other")),
            (APRIL, make_log_line(3, None, APRIL - 1)),
        ],
        *[(APRIL, make_log_line(4)[:-1]), (APRIL, make_log_line("5"))],
        file_name="f",
    )

    assert_rows(
        streaming.stream_log_ingest(spark, source(lines=lines), target),
        "hour_start component events late_events",
        (datetime(2024, 4, 1), "core", 2, 1),
        (datetime(2024, 3, 31, 23), None, 1, 0),
    )
    assert_rows(
        spark.read.parquet(f"{target}/streamed_quarantine/data"),
        "line_id file_name payload reason",
        (5, "f", make_log_line(4)[:-1], "malformed"),
        (6, "f", make_log_line("5"), "invalid"),
    )


def test_live_feed_runs_from_cli_until_stopped(spark, source, target, deliver):
    def deliver_lines(*rows):
        lines = table("line_id payload", *rows, file_name="f", received_at=APRIL)
        return deliver(lines=lines).inbox

    source_dir = source(
        log=table("id component", (1, CONFERENCE), (2, "core"), timecreated=APRIL)
    )
    inbox = deliver_lines(
        (1, make_log_line(1)),
        (2, make_log_line(2)),
        (3, make_log_line(3, "core")),
        (4, "cut off"),
    )
    command = f"live_event_feed --source {source_dir} --target {target} --inbox {inbox} --every"
    args = build_parser().parse_args([*command.split(), "100 milliseconds"])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run, spark, args)
        while not (
            future.done() or list(Path(target).glob("_checkpoints/*/commits/0"))
        ):
            time.sleep(0.1)
        deliver_lines((5, make_log_line(3)), (6, make_log_line(4)))
        Path(inbox, STOP_FILE).touch()
        assert_rows(future.result(), "id loaded_by", (1, "backfill"), (4, "feed"))

    deliver_lines((7, make_log_line(4)), (8, make_log_line(5)))
    assert_rows(run(spark, args), "id", (1,), (4,), (5,))
    assert_rows(spark.read.parquet(f"{target}/fed_quarantine/data"), "line_id", (4,))
