"""Tests for the marts: hand-computed cases, reruns and recovery from interrupted loads."""

from datetime import date, datetime
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from coursemart import defaults, marts, stages
from coursemart.marts.refresh import RefreshRun
from coursemart.sources.platform import COURSES, NEXT_COURSES
from coursemart.sources.store import Store
from tests.awkward import CONFERENCE
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_epoch,
    collect_multiset,
    parquet_files,
    physical_plan,
    stopped_at,
    table,
)

CATEGORIES = table(
    "id name path",
    (1, "Faculty", "/1"),
    (5, "School", "/1/5"),
    (9, "Degree", "/1/5/9"),
    (12, "Term", "/1/5/9/12"),
    (20, "Orphan", "/99/20"),
)
COURSE_ROWS = table(
    "id category enddate",
    (1, 0, 0),
    (2, 1, to_epoch("2023-07-01")),
    (3, 12, to_epoch("2100-01-01")),
    (4, 20, None),
)


def events(*rows):
    return table("id timecreated userid", *rows, component=CONFERENCE)


def test_roster_keeps_unenrolled_users_and_maps_zero_access_time_to_null(spark, source):
    source_dir = source(
        users=table(
            "id deleted suspended firstaccess",
            *[(1, 0, 0, to_epoch("2023-01-01")), (2, 0, 0, 0), (3, 1, 0, 0)],
            *[(4, 0, 1, 0), (5, None, 0, 0), (6, 2, 0, 0)],
        ),
        enrolments=table("userid enrolid", (1, 10), (1, 11), (3, 10), (6, 99)),
        methods=table(
            "id courseid roleid enrolstartdate", (10, 2, 5, 1672531200), (11, 3, 0, 0)
        ),
        roles=[{"id": 5, "shortname": "student"}],
    )

    assert_rows(
        marts.enrolment_roster(spark, source_dir),
        "id firstaccesstime enrol_user_enrolid enrol_courseid enrol_startdate role_name",
        ("1", datetime(2023, 1, 1), "10", "2", "1672531200", "student"),
        ("1", datetime(2023, 1, 1), "11", "3", "0", "no_enroled"),
        ("2", None, None, "0", None, "no_enroled"),
        ("6", None, "99", "0", None, "no_enroled"),
    )


def test_keyless_event_mart_appends_duplicates_unless_only_missing_is_set(
    spark, source, target
):
    duplicate_events = events((1, 100, 7), (2, 100, 7))
    assert (
        marts.conference_events(spark, source(log=duplicate_events), target).count()
        == 2
    )

    updated_source = source(log=duplicate_events + events((3, 100, 7), (4, 100, None)))
    updated_mart = marts.conference_events(
        spark, updated_source, target, only_missing=True
    )
    assert collect_multiset(updated_mart, "user_id") == {("7",): 3, (None,): 1}
    assert marts.conference_events(spark, updated_source, target).count() == 8


def test_keyed_mart_appends_late_events_once_without_rewriting_files(
    spark, source, target
):
    initial_events = events(
        (5, to_epoch("2024-05-01"), 1), (9, to_epoch("2024-05-02"), 1)
    )
    marts.load_new_events(spark, source(log=initial_events), target)
    before = parquet_files(Path(target))

    updated_source = source(
        log=initial_events
        + events((2, to_epoch("2023-09-01"), 1), (7, to_epoch("2024-05-01"), 1))
    )
    for _ in range(2):
        assert_rows(
            marts.load_new_events(spark, updated_source, target),
            "id",
            (2,),
            (5,),
            (7,),
            (9,),
        )
    assert before.items() <= parquet_files(Path(target)).items()


@pytest.mark.parametrize("records_written", [1, 4, 9])
def test_interrupted_refresh_resumes_on_rerun(spark, sources, target, records_written):
    source_dir = sources["awkward"]
    with stopped_at(RefreshRun, "_record", after=records_written):
        marts.refresh_all_marts(spark, source_dir, target)

    counts = marts.refresh_all_marts(spark, source_dir, target)

    assert_matches_sql(counts, marts.refresh_all_marts, source_dir)
    (journal,) = Path(target, "_journal").iterdir()
    assert len(list(journal.glob("*.succeeded-*Z"))) == 5
    assert len(list(journal.glob("*.started-*Z"))) == 5 + records_written % 2


def test_publish_marts_uses_reporting_date_and_overwrites_previous_run(
    spark, source, target
):
    def publish(run_date, email):
        users = [{"deleted": 0, "suspended": 0, "email": email}]
        weekly = table(
            "timeend", (to_epoch("2024-01-08"),), (to_epoch("2024-01-22"),), courseid=3
        )
        return marts.publish_marts(
            spark, source(users=users, weekly=weekly), target, as_of=run_date
        )

    # The email addresses are synthetic test data.
    first_run = publish(date(2024, 6, 29), "gone@example.org")
    second_run = publish(date(2024, 7, 6), "new@example.org")

    assert_rows(
        first_run.union(second_run).filter("mart = 'course_activity'"),
        "run_date row_count column_count courses oldest_period",
        (date(2024, 6, 29), 2, 11, 1, datetime(2024, 1, 8)),
        (date(2024, 7, 6), 1, 11, 1, datetime(2024, 1, 22)),
    )
    rows = [
        row
        for file in parquet_files(Path(target))
        for row in pq.read_table(file).to_pylist()
    ]
    assert {row.get("email") for row in rows} == {None, "new@example.org"}


def test_pseudonymised_export_suppresses_deleted_accounts_and_small_groups(
    spark, source, store, target
):
    monday = to_epoch("2024-03-04")
    secret = "made-up-for-the-test"
    event_rows = [(user, monday + 3599) for user in (1, 1, 2, 3, 4, 5, 9)]
    event_rows += [(user, monday - 1) for user in (1, 2, 3, 4, 9)]
    log = table("userid timecreated", *event_rows, courseid=7)
    source_dir = source(log=log, users=[{"id": 9, "deleted": 1}])

    with pytest.raises(ValueError, match="needs a secret"):
        marts.pseudonymised_log_export(spark, source_dir, target)
    with patch.object(
        Store, "publish", autospec=True, side_effect=Store.publish
    ) as publish_spy:
        export = marts.pseudonymised_log_export(
            spark, source_dir, target, secret=secret
        )

    pseudonyms = [
        sha256(f"{secret}:{user}".encode()).hexdigest() for user in (1, 1, 2, 3, 4, 5)
    ]
    assert_rows(
        export,
        "learner hour_start",
        *((pseudonym, datetime(2024, 3, 4)) for pseudonym in pseudonyms),
    )
    assert_rows(
        store.mart("research_log_withheld").read(),
        "deleted_accounts small_groups",
        (2, 4),
    )
    assert not any(
        secret in physical_plan(call.args[2]) for call in publish_spy.call_args_list
    )


def test_reporting_date_is_required(spark, source, monkeypatch):
    monkeypatch.setattr(defaults, "_reporting_date", None)

    with pytest.raises(ValueError, match="pass as_of"):
        marts.refresh_all_marts(spark, source())
