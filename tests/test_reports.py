"""Tests for the reports' boundary conditions, using hand-computed expected results."""

from datetime import date, datetime

from coursemart import audits, conferences, courses, learners
from tests.awkward import CONFERENCE
from tests.support import assert_rows, to_epoch, table

MIDNIGHT = to_epoch("2024-03-05")


def make_room_log(*rows):
    return table(
        "timecreated action userid", *rows, component=CONFERENCE, contextinstanceid=1
    )


def test_session_ends_only_when_gap_exceeds_30_minutes(spark, source):
    log = table(
        "timecreated courseid component",
        (MIDNIGHT - 900, 1, "core"),
        (MIDNIGHT + 900, 2, None),
        (MIDNIGHT + 2701, 0, "mod_quiz"),
        userid=1,
    )

    assert_rows(
        learners.user_sessions(spark, source(log=log)),
        "session_number events courses entry_component exit_component",
        (1, 2, 2, "core", None),
        (2, 1, 0, "mod_quiz", "mod_quiz"),
    )


def test_conference_stay_ends_at_first_leave_rejoin_meeting_end_or_timeout(
    spark, source
):
    log = make_room_log(
        (0, "joined", 1),
        (10, "joined", 2),
        (20, "left", 1),
        (30, "joined", 2),
        (40, "ended", None),
        (40, "joined", 3),
        (14_441, "left", 3),
    )

    assert_rows(
        conferences.conference_stays(spark, source(log=log)),
        "join_id seconds end_reason",
        (1, 20, "left"),
        (2, 20, "joined"),
        (4, 10, "ended"),
        (6, 14_400, "timeout"),
    )


def test_connection_spanning_midnight_counts_on_both_days(spark, source):
    log = make_room_log(
        (MIDNIGHT - 60, "joined", 1),
        (MIDNIGHT - 30, "joined", 2),
        (MIDNIGHT, "left", 2),
        (MIDNIGHT + 60, "ended", None),
    )

    assert_rows(
        conferences.conference_peak_concurrency(spark, source(log=log)),
        "day connections peak peak_at",
        (date(2024, 3, 4), 2, 2, datetime(2024, 3, 4, 23, 59, 30)),
        (date(2024, 3, 5), 1, 1, datetime(2024, 3, 5)),
    )


def test_response_time_uses_next_teacher_event_in_same_forum(spark, source):
    student, teacher, eight_days = 1, 2, 8 * 86400
    source_dir = source(
        users=table("id", (student,), (teacher,), deleted=0, suspended=0),
        roles=table("shortname", ("student",), ("teacher",)),
        methods=table("roleid", (1,), (2,), courseid=7),
        enrolments=table("userid enrolid", (student, 1), (teacher, 2)),
        log=table(
            "timecreated userid action contextinstanceid",
            (0, student, "created", 1),
            (100, teacher, "created", 1),
            (200, student, "created", 1),
            (300, student, "created", 2),
            (400, student, "viewed", 1),
            (200 + eight_days, teacher, "viewed", 1),
            courseid=7,
            component="mod_forum",
            contextlevel=70,
        ),
    )

    assert_rows(
        courses.teacher_response_time(spark, source_dir),
        "contributions seen seen_within_week mean_wait_seconds",
        (3, 2, 1, (100 + eight_days) / 2),
    )


def test_lateness_is_measured_against_earlier_arrivals(spark, source):
    log = table(
        "id timecreated", (1, MIDNIGHT), (2**40, MIDNIGHT - 3601), (5, MIDNIGHT - 3600)
    )

    assert_rows(
        audits.log_lateness_audit(spark, source(log=log)),
        "events over_an_hour over_a_day max_seconds",
        (3, 1, 0, 3601),
    )
