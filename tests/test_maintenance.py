"""Tests for the maintenance jobs' stored output, idempotency and recovery from interruptions."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, explode, expr, lit, sha1

from coursemart import Platform, audits, graphs, maintenance, marts, streaming
from coursemart.maintenance import event_mart
from coursemart.plans import changes as feed
from coursemart.sources.files import Location
from coursemart.sources.ledgers import AppendOnlyTable
from coursemart.sources.store import Store
from coursemart.sources.tables import Table
from tests.awkward import CONFERENCE, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_epoch,
    collect_multiset,
    parquet_files,
    get_rewritten_partitions,
    stopped_at,
    table,
)


@pytest.mark.parametrize(
    ("job", "owner", "step"),
    [
        (maintenance.merge_enrolment_changes, Table, "replace"),
        (maintenance.roster_incremental_refresh, Table, "replace"),
        (maintenance.activity_window_advance, Table, "replace"),
        (maintenance.ingest_log_lines, AppendOnlyTable, "append"),
        (maintenance.erase_deleted_users, DataFrameWriter, "partitionBy"),
    ],
)
def test_interrupted_job_recovers_on_rerun_and_is_idempotent(
    spark, sources, target, job, owner, step
):
    source_dir = sources["awkward"]
    with stopped_at(owner, step, after=1):
        job(spark, source_dir, target)

    for _ in range(2):
        assert_matches_sql(job(spark, source_dir, target), job, source_dir)


def test_bad_lines_are_quarantined_once_with_their_reason(spark, source, target):
    # Synthetic log lines, deliberately corrupted.
    payloads = [
        '{"id":1,"timecreated":5}',
        '{"id":2,"timec',
        None,
        '{"id":"3","timecreated":5}',
    ]
    source_dir = source(
        lines=table("payload", *zip(payloads), file_name="f", received_at=9)
    )

    for _ in range(2):
        assert_rows(
            maintenance.ingest_log_lines(spark, source_dir, target),
            "id line_id",
            (1, 1),
        )

    assert_rows(
        spark.read.parquet(f"{target}/quarantined_lines/data"),
        "line_id file_name payload reason",
        (2, "f", payloads[1], "malformed"),
        (3, "f", None, "malformed"),
        (4, "f", payloads[3], "invalid"),
    )


def test_roster_refresh_recomputes_only_affected_users(spark, source, target):
    def make_source(username, changes):
        users = table("id", (1,), (2,), (3,), username=username, deleted=0, suspended=0)
        return source(
            users=users,
            enrolments=table("id userid", (10, 1), (30, 3)),
            changes=changes,
        )

    maintenance.roster_incremental_refresh(spark, make_source("old", []), target)
    reassignments = [{"id": 10, "op": "update", "changed_at": 1, "userid": 2}]
    roster = maintenance.roster_incremental_refresh(
        spark, make_source("new", reassignments), target
    )

    assert_rows(
        roster,
        "user_id username enrolment_id",
        (1, "new", None),
        (2, "new", 10),
        (3, "old", 30),
    )


def test_history_skips_no_op_changes(spark, source):
    changes = table(
        "op changed_at status",
        *[("update", 10, 0), ("update", 20, 1), ("delete", 20, None)],
        *[("delete", 30, None), ("insert", 40, 1)],
        id=1,
    )
    source_dir = source(enrolments=[{"id": 1, "status": 0}], changes=changes)

    def from_epoch(seconds):
        return datetime(1970, 1, 1, second=seconds)

    assert_rows(
        maintenance.enrolment_history(spark, source_dir),
        "version status valid_from valid_to is_current",
        (1, 0, None, from_epoch(20), False),
        (2, 1, from_epoch(20), from_epoch(20), False),
        (3, 1, from_epoch(40), None, True),
    )


def test_merged_courses_match_latest_extract(spark, sources, target):
    source_dir = sources["awkward"]
    assert not maintenance.catalog_merge(spark, source_dir, target).isEmpty()

    stored = Store(spark, target).table("courses").read()
    assert "enablecompletion" in stored.columns
    assert collect_multiset(stored) == collect_multiset(
        Platform(spark, source_dir).next_courses.select(stored.columns)
    )
    assert maintenance.catalog_merge(spark, source_dir, target).isEmpty()


def test_activity_window_keeps_closed_periods_and_refreshes_open_ones(
    spark, source, target
):
    def make_source(reads):
        period_ends = [
            to_epoch("2024-01-08"),
            to_epoch("2024-03-04"),
            to_epoch("2024-07-01"),
        ]
        return source(weekly=table("timeend", *zip(period_ends), statsreads=reads))

    maintenance.activity_window_advance(spark, make_source(1), target)
    march_partition = Path(target, "activity_window/data/part=2024-03-04.a")
    before = parquet_files(march_partition)
    window = maintenance.activity_window_advance(
        spark, make_source(2), target, as_of=date(2024, 7, 6)
    )

    assert_rows(
        window,
        "timeend statsreads loaded_as_of",
        (datetime(2024, 3, 4), 1, date(2024, 5, 31)),
        (datetime(2024, 7, 1), 2, date(2024, 7, 6)),
    )
    assert before and parquet_files(march_partition) == before


def test_rebuild_overwrites_only_requested_period(spark, source, target):
    def make_source(crud):
        times = [
            to_epoch("2024-03-01"),
            to_epoch("2024-03-04"),
            to_epoch("2024-03-10 23:59:59"),
        ]
        return source(
            log=table("timecreated", *zip(times), userid=1, courseid=1, crud=crud)
        )

    maintenance.rebuild_user_stats(spark, make_source("r"), target)
    counters = maintenance.rebuild_user_stats(
        spark, make_source("c"), target, ending=date(2024, 3, 11)
    )

    assert_rows(
        counters,
        "type_stat timeend statsreads statswrites",
        ("weekly", to_epoch("2024-03-04"), 1, 0),
        ("weekly", to_epoch("2024-03-11"), 0, 2),
        ("monthly", to_epoch("2024-04-01"), 3, 0),
    )


def test_repair_keeps_source_duplicates_and_optionally_pruned_rows(
    spark, source, target
):
    log = table(
        "timecreated userid",
        (100, 7),
        (100, 7),
        (200, None),
        (50, 8),
        component=CONFERENCE,
    )
    for _ in range(2):
        marts.conference_events(spark, source(log=log), target)
    pruned_source = source(log=log[:3])
    mart = Store(spark, target).ledger("conference_events", col("time"))

    report = maintenance.repair_conference_events(
        spark, pruned_source, target, keep_pruned=True
    )
    assert_rows(report, "user_id stored_copies kept_copies", ("7", 4, 2), (None, 2, 1))
    assert collect_multiset(mart.read(), "user_id") == {
        ("7",): 2,
        (None,): 1,
        ("8",): 2,
    }

    report = maintenance.repair_conference_events(spark, pruned_source, target)
    assert_rows(report, "user_id stored_copies kept_copies", ("8", 2, 0))
    assert collect_multiset(mart.read(), "user_id") == {("7",): 2, (None,): 1}
    assert maintenance.repair_conference_events(spark, pruned_source, target).isEmpty()


def test_erasure_removes_pii_from_all_keyed_mart_files(spark, source, target):
    log = table(
        "timecreated userid ip",
        *[
            (to_epoch("2024-01-05"), 1, "192.0.2.1"),
            (to_epoch("2024-01-06"), 2, "192.0.2.2"),
        ],
        *[
            (to_epoch("2024-02-05"), 2, "192.0.2.2"),
            (to_epoch("2024-03-05"), 3, "192.0.2.3"),
        ],
        component=CONFERENCE,
    )
    marts.load_new_events(spark, source(log=log), target)
    unaffected_partition = Path(target, "keyed_conference_events/data/month=2024-03-01")
    before = parquet_files(unaffected_partition)

    for deleted_ids in ([1], [1, 2]):
        users = table("id", *zip(deleted_ids), deleted=1)
        mart = maintenance.erase_deleted_users(
            spark, source(log=log, users=users), target
        )

    assert_rows(mart, "id erased", (1, True), (2, True), (3, True), (4, False))
    # Outside the marts, only the erased ids are stored, so later loads can redact their rows.
    assert_rows(Store(spark, target).table("erased_accounts").read(), "*", (1,), (2,))
    files = parquet_files(Path(target)).keys() - parquet_files(
        Path(target, "erased_accounts")
    )
    stored = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert {row["ip_address"] for row in stored} == {None, "192.0.2.3"}
    assert {row["user_id"] for row in stored} == {None, 3}
    assert before and parquet_files(unaffected_partition) == before


def test_retype_roster_casts_string_ids_to_integers(spark):
    schema = "enrolment_id string, user_id string, enrol_courseid string, enrol_roleid string"
    text_roster = spark.createDataFrame(
        [("2", "9007199254740993.0", "nan", "nan"), ("3", None, "7", "5")], schema
    )

    typed_roster = maintenance.retype_roster(spark, {"text_roster": text_roster})

    assert_rows(typed_roster, "*", (2, 9007199254740993, 0, None), (3, None, 7, 5))


def test_integrity_audit_stores_every_orphan_row(spark, source, target):
    enrolments = table("id userid", (1, 5), (2, 6), (3, 6), (4, 0), (5, None))
    audits.source_integrity_audit(
        spark, source(users=[{"id": 5}], enrolments=enrolments), target
    )

    orphans = Store(spark, target).mart("orphan_rows").read()
    assert_rows(
        orphans, "*", *(("mdl_user_enrolments.userid", key, 6) for key in (2, 3))
    )


def test_category_path_rebuild_leaves_orphans_and_cycles_unchanged(
    spark, source, target
):
    categories = table(
        "id parent", (1, 0), (2, 1), (3, 99), (4, 4), path="/old", depth=9
    )
    graphs.category_path_rebuild(spark, source(categories=categories), target)

    corrected = Store(spark, target).mart("corrected_categories").read()
    assert_rows(
        corrected,
        "id path depth",
        (1, "/1", 1),
        (2, "/1/2", 2),
        (3, "/old", 9),
        (4, "/old", 9),
    )


def test_erased_pii_is_absent_from_stale_staging_files_and_later_loads(
    spark, source, target
):
    rows = [(100, 41, "192.0.2.1"), (200, 42, "192.0.2.2"), (300, 41, "192.0.2.1")]
    log = table("timecreated userid ip", *rows, component=CONFERENCE)
    initial_source, updated_source = (
        source(log=log_rows, users=[{"id": 41, "deleted": 1}])
        for log_rows in (log[:2], log)
    )
    for load in (marts.refresh_all_marts, streaming.stream_component_events):
        load(spark, initial_source, target)
    data_dir = Path(target, "conference_events/data")
    shutil.copytree(
        data_dir / "month=1970-01-01",
        data_dir / ".spark-staging-killed/month=1970-01-01",
    )

    maintenance.erase_deleted_users(spark, initial_source, target)
    for load in (
        marts.refresh_all_marts,
        streaming.stream_component_events,
        marts.load_new_events,
    ):
        load(spark, updated_source, target)

    files = Path(target).glob("**/*conference_events/**/*.parquet")
    stored = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert {row.get("ip_address") or row.get("ip") for row in stored} == {
        None,
        "192.0.2.2",
    }
    assert {row.get("user_id") or row.get("userid") for row in stored} == {
        None,
        42,
        "42",
    }
    assert collect_multiset(spark.read.parquet(str(data_dir)), "user_id") == {
        (None,): 2,
        ("42",): 1,
    }


MERGES = [maintenance.merge_enrolment_changes, maintenance.roster_incremental_refresh]


@pytest.mark.parametrize("job", MERGES)
def test_change_feed_batches_can_be_merged_out_of_order(
    spark, sources, source, target, job
):
    tables = generate_edge_case_tables()
    for batch_index in range(3):
        result = job(
            spark,
            source(**tables | {"changes": tables["changes"][batch_index::3]}),
            target,
        )

    assert_matches_sql(result, job, sources["awkward"])


@pytest.mark.parametrize("job, name", list(zip(MERGES, ["enrolments", "keyed_roster"])))
def test_single_change_rewrites_one_partition_and_replay_rewrites_none(
    spark, source, store, target, job, name
):
    users = table("id", *zip(range(1, 20_001)), deleted=0, suspended=0)
    enrolments = table("userid", *zip(range(1, 20_001)))
    change = {"id": 7000, "op": "delete", "changed_at": 1}
    rewrite_counts = []
    for changes in ([], [change], [change]):
        before = parquet_files(Path(target))
        source_dir = source(users=users, enrolments=enrolments, changes=changes)
        job(spark, source_dir, target, range_bytes=20_000)
        rewrite_counts.append(len(get_rewritten_partitions(Path(target, name), before)))

    assert len(store.table(name).partitions()) > 5 and rewrite_counts[1:] == [1, 0]


def test_single_course_update_rewrites_one_partition(spark, source, target):
    courses = table("id", *zip(range(1, 20_001)))
    maintenance.catalog_merge(
        spark, source(next_courses=courses), target, range_bytes=20_000
    )
    before = parquet_files(Path(target))

    updated_source = source(next_courses=[{"id": 1, "fullname": "New"}, *courses[1:]])
    assert_rows(
        maintenance.catalog_merge(spark, updated_source, target),
        "id change",
        (1, "update"),
    )
    assert (
        len(get_rewritten_partitions(Path(target), before))
        == 1
        < len(get_rewritten_partitions(Path(target), {}))
    )


def test_interrupted_roster_refresh_completes_before_applying_new_changes(
    spark, source, target
):
    def make_source(user_id):
        users = table("id", (1,), (2,), (3,), deleted=0, suspended=0)
        change = {
            "change_id": user_id,
            "id": 10,
            "op": "update",
            "changed_at": 1,
            "userid": user_id,
        }
        return source(
            users=users, enrolments=[{"id": 10, "userid": 1}], changes=[change]
        )

    with stopped_at(feed, "replace_keys"):
        maintenance.roster_incremental_refresh(spark, make_source(2), target)
    roster = maintenance.roster_incremental_refresh(spark, make_source(3), target)

    assert_rows(roster, "user_id enrolment_id", (1, None), (2, None), (3, 10))


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_interruption(
    spark, source, target, monkeypatch
):
    times = [
        to_epoch("2024-01-05"),
        to_epoch("2024-02-05"),
        to_epoch("2024-02-05"),
        to_epoch("2024-02-06"),
    ]
    log = table("timecreated", *zip(times), component=CONFERENCE, userid=0)
    for row_count in (2, 3):
        marts.load_new_events(spark, source(log=log[:row_count]), target)
    before = parquet_files(Path(target))

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="do not hold"
    ):
        patch.setattr(
            event_mart, "stack", lambda monthly_dfs: next(monthly_dfs).limit(1)
        )
        maintenance.compact_events(spark, {}, target)
    assert before.items() <= parquet_files(Path(target)).items()
    with stopped_at(event_mart, "_require_same_rows"):
        maintenance.compact_events(spark, {}, target)

    assert_rows(
        maintenance.compact_events(spark, {}, target),
        "month events users first_id last_id files_before files_after",
        (date(2024, 1, 1), 1, 1, 1, 1, 1, 1),
        (date(2024, 2, 1), 2, 1, 2, 3, 2, 1),
    )
    assert get_rewritten_partitions(Path(target), before) == {"2024-02-01"}
    before = parquet_files(Path(target))
    maintenance.compact_events(spark, {}, target)
    assert parquet_files(Path(target)) == before
    assert_rows(
        marts.load_new_events(spark, source(log=log), target), "id", *zip(range(1, 5))
    )


def create_fragmented_mart(spark, store, *timestamps, events=60):
    """Create a mart with events spread across six files in each timestamp's month partition."""
    mart = store.ledger("events", col("time"))
    time_col = explode(array(*map(lit, timestamps)).cast("array<timestamp_ntz>"))
    df = spark.range(events, numPartitions=6).withColumn("time", time_col)
    mart.append(df.withColumn("detail", sha1(col("id").cast("string"))))
    return mart


def test_each_compaction_task_writes_at_most_one_month(spark, store, monkeypatch):
    mart = create_fragmented_mart(spark, store, "2024-01-05", "2024-02-05", None)
    before = collect_multiset(mart.read())
    original_check = event_mart._require_same_rows
    compacted_files = []

    def record_files_and_check(original_df, compacted_df):
        compacted_files.extend(compacted_df.inputFiles())
        original_check(original_df, compacted_df)

    monkeypatch.setattr(event_mart, "_require_same_rows", record_files_and_check)
    event_mart.compact_small_files(mart)

    # Spark names a file after the job and the task that wrote it.
    assert (
        len({Path(file).name for file in compacted_files}) == len(compacted_files) == 3
    )
    assert [len(sizes) for sizes in mart.file_sizes().values()] == [1, 1, 1]
    assert collect_multiset(mart.read()) == before


def test_partition_above_target_size_is_compacted_into_similarly_sized_files(
    spark, store
):
    mart = create_fragmented_mart(spark, store, "2024-01-05", events=30_000)
    before = collect_multiset(mart.read())
    target_bytes = sum(mart.file_sizes()["2024-01-01"]) * 2 // 5

    event_mart.compact_small_files(mart, target_bytes)

    sizes = mart.file_sizes()["2024-01-01"]
    assert len(sizes) == 3 and all(
        target_bytes / 2 < size < target_bytes for size in sizes
    )
    assert collect_multiset(mart.read()) == before


def test_compaction_does_not_publish_data_staged_by_interrupted_rewrite(spark, store):
    mart = create_fragmented_mart(spark, store, "2024-01-05")
    before = collect_multiset(mart.read())
    with stopped_at(Location, "create_text"):
        mart.replace_months(
            mart.read().withColumn("time", expr("time + INTERVAL 1 MONTH"))
        )

    event_mart.compact_small_files(mart)

    assert [len(sizes) for sizes in mart.file_sizes().values()] == [1]
    assert collect_multiset(mart.read()) == before


@pytest.mark.parametrize("writes", [2, 4])
def test_compaction_interrupted_between_partitions_recovers_on_rerun(
    spark, store, writes
):
    mart = create_fragmented_mart(spark, store, "2024-01-05", "2024-02-05")
    before = collect_multiset(mart.read())
    with stopped_at(DataFrameWriter, "parquet", after=writes):
        event_mart.compact_small_files(mart)

    event_mart.compact_small_files(mart)

    assert [len(sizes) for sizes in mart.file_sizes().values()] == [1, 1]
    assert collect_multiset(mart.read()) == before
