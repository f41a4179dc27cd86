"""Boundary-condition tests for audits and reports, using small hand-written datasets."""

import json
from datetime import date, datetime

import pytest

from coursemart import audits, conferences, courses, estimates, learners
from coursemart.courses import staffing
from tests.awkward import CONFERENCE
from tests.support import assert_rows, to_epoch, table

DAY, WEEK = 86400, 7 * 86400
CUTOFF = to_epoch("2024-01-01")
MONDAY = to_epoch("2024-03-04")
TODAY = to_epoch("2024-06-29")
ROLES = ["student", "teacher", "editingteacher", "manager"]
CATEGORY_TREE_TABLES = {
    "categories": table(
        "id name path", (1, "Arts", "/1"), (2, "Music", "/1/2"), (3, "", "/1/2/3")
    ),
    "courses": table("id category", (7, 3), (8, 2), (9, 1)),
}


def make_enrolment_tables(*members, **dates):
    """Build source tables with one enrolment per (course, user, role). User 99 is suspended."""
    user_ids = sorted({user for _, user, _ in members})
    return {
        "users": [
            {"id": user, "deleted": 0, "suspended": int(user == 99)}
            for user in user_ids
        ],
        "roles": table("shortname", *zip(ROLES)),
        "methods": [
            {"courseid": row[0], "roleid": ROLES.index(row[2]) + 1} for row in members
        ],
        "enrolments": [
            dates | {"userid": row[1], "enrolid": n} for n, row in enumerate(members, 1)
        ],
    }


def make_students(course, *users):
    return [(course, user, "student") for user in users]


def make_dated_enrolments(*rows):
    """Build enrolment tables for course 7 from (user, start, end) rows."""
    enrolments = table("userid timestart timeend", *rows, enrolid=1, status=0)
    return {"methods": [{"courseid": 7}], "enrolments": enrolments}


def counters(columns, *rows, **constants):
    return table(columns, *rows, **{"stattype": "activity", "courseid": 7} | constants)


def test_access_time_audit_flags_one_second_lag(spark, source):
    users = table("lastaccess", (100,), (99,), (0,), (0,), deleted=0, suspended=0)
    source_dir = source(
        users=users, log=table("userid", (1,), (2,), (3,), timecreated=100)
    )

    audit_df = audits.access_time_audit(spark, source_dir)
    assert_rows(audit_df, "user_id seconds_behind", (2, 1), (3, None))


def test_category_tree_audit_reports_each_fault_type(spark, source):
    categories = table(
        "parent depth path",
        *[(0, 1, "/1"), (1, 2, ""), (2, 3, "/any/where/3")],
        *[(77, 2, "/77/4"), (1, 3, "/1/5"), (1, 2, "/1/6 ")],
    )

    assert_rows(
        audits.category_tree_audit(spark, source(categories=categories)),
        "categoryid fault",
        *[
            (2, "no_path"),
            (4, "unknown_parent"),
            (5, "depth_mismatch"),
            (6, "path_mismatch"),
        ],
    )


def test_log_delivery_audit_classifies_each_line_once(spark, source):
    # Synthetic log lines, two of which are deliberately corrupt.
    payload_1, payload_2 = (json.dumps({"id": key, "timecreated": 0}) for key in (1, 2))
    lines = table(
        "file_name received_at payload",
        *[
            ("a", 3600, payload_1),
            ("a", 3601, payload_2),
            ("b", 9999, payload_1),
            ("b", 1, "{"),
            ("b", 1, "{}"),
        ],
    )

    assert_rows(
        audits.log_delivery_audit(spark, source(lines=lines)),
        "file_name lines malformed invalid repeated accepted late max_delay_seconds",
        ("a", 2, 0, 0, 0, 2, 1, 3601),
        ("b", 3, 1, 1, 1, 0, 0, None),
    )


def test_roster_gap_audit_reports_first_matching_reason(spark, source):
    source_dir = source(
        users=table("id", (1,), (2,), deleted=0, suspended=0),
        roles=table("shortname", ("student",), (None,)),
        methods=table("roleid", (1,), (2,), (0,)),
        enrolments=table("enrolid", (1,), (2,), (3,), (None,), userid=1),
    )

    assert_rows(
        audits.roster_gap_audit(spark, source_dir),
        "user_id enrolment_id reason",
        *[(1, 2, "unnamed_role"), (1, 3, "no_role"), (1, 4, "no_method")],
        (2, None, "no_enrolment"),
    )


def test_reconciliation_assigns_monday_midnight_event_to_next_week(spark, source):
    weekly = counters(
        "timeend statsreads",
        (MONDAY - WEEK, None),
        (MONDAY, 1),
        (MONDAY + WEEK, 2),
        userid=1,
    )
    event_times = [MONDAY - 1, MONDAY, MONDAY + WEEK]
    log = table("timecreated", *zip(event_times), userid=1, courseid=7, crud="r")

    assert_rows(
        audits.stats_log_reconciliation(spark, source(weekly=weekly, log=log)),
        "timeend stats_reads log_reads verdict",
        (datetime(2024, 2, 26), 0, None, "only_stats"),
        (datetime(2024, 3, 4), 1, 1, "match"),
        (datetime(2024, 3, 11), 2, 1, "differs"),
        (datetime(2024, 3, 18), None, 1, "only_log"),
    )


def test_overcount_audit_treats_all_but_last_counter_per_user_as_surplus(spark, source):
    weekly = counters(
        "userid statsreads", (1, 5), (1, None), (1, 70), (2, 9), (None, 1), (None, 1)
    )

    assert_rows(
        audits.stats_overcount_audit(spark, source(weekly=weekly, monthly=weekly[2:])),
        "type_stat total_users distinct_users surplus_reads surplus_writes",
        ("weekly", 4, 2, 5, 0),
    )


def test_rollup_totals_match_at_every_level(spark, source):
    weekly = counters(
        "courseid timeend statsreads",
        *[(7, MONDAY, 1), (8, MONDAY, 2), (9, MONDAY, 4), (7, CUTOFF, 8)],
    )

    assert_rows(
        courses.category_activity_rollup(
            spark, source(weekly=weekly, **CATEGORY_TREE_TABLES)
        ),
        "level principal_category main_category courses statsreads",
        *[("main", "Arts", "Music", 1, 1), ("main", "Arts", None, 1, 2)],
        ("main", None, None, 1, 4),
        *[("principal", "Arts", None, 2, 3), ("principal", None, None, 1, 4)],
        ("total", None, None, 3, 7),
    )


def test_subtree_totals_count_distinct_users_per_category(spark, source):
    source_dir = source(
        **CATEGORY_TREE_TABLES,
        **make_enrolment_tables(
            *make_students(7, 1, 99), *make_students(8, 1, 2), (9, 3, "manager")
        ),
    )

    assert_rows(
        courses.category_subtree_totals(spark, source_dir),
        "categoryid own_courses subtree_courses subtree_users",
        *[(1, 1, 3, 3), (2, 1, 2, 2), (3, 1, 1, 1)],
    )


def test_outliers_require_over_five_deviations_and_at_least_eight_weeks(spark, source):
    weeks = list(enumerate([15, 19, 19, 19, 21, 21, 21, 26]))
    weekly = counters("timeend statsreads", *weeks)
    weekly += counters("timeend statsreads", *weeks[:6], (6, 500), courseid=8)

    assert_rows(
        courses.course_activity_outliers(spark, source(weekly=weekly)),
        "courseid statsreads median_reads median_deviation score",
        (7, 26, 20.0, 1.0, 6.0),
    )


def test_participation_counts_only_students_with_reads_or_writes(spark, source):
    monthly = counters(
        "timeend userid statsreads statswrites",
        *[
            (MONDAY, 1, 1, 1),
            (MONDAY, 1, 1, 0),
            (MONDAY, 2, 0, 3),
            (MONDAY, 3, 0, None),
        ],
        *[(MONDAY, 50, 9, 9), (CUTOFF, 4, 9, 9)],
    )
    source_dir = source(
        monthly=monthly, **make_enrolment_tables(*make_students(7, 1, 1, 2, 3, 4, 99))
    )

    assert_rows(
        courses.course_participation(spark, source_dir),
        "students readers writers active_students participation",
        (4, 1, 2, 2, 0.5),
    )


def test_staffing_counts_distinct_members_per_role(spark, source):
    staff = [
        (7, 1, "teacher"),
        (7, 1, "editingteacher"),
        (7, 3, "manager"),
        (8, 99, "teacher"),
    ]
    source_dir = source(
        **CATEGORY_TREE_TABLES,
        **make_enrolment_tables(*make_students(7, 1, 2), *make_students(8, 2), *staff),
    )

    assert_rows(
        courses.course_staffing(spark, source_dir),
        "course_id members students teachers others students_per_teacher unstaffed",
        *[
            (7, 3, 2, 1, 1, 2.0, False),
            (8, 1, 1, 0, 0, None, True),
            (9, 0, 0, 0, 0, None, False),
        ],
    )


def test_weekly_trend_zero_fills_missing_weeks(spark, source):
    weekly = counters(
        "timeend statsreads",
        *[(CUTOFF, 99), (CUTOFF + 1, 3), (CUTOFF + WEEK, 5), (CUTOFF + 15 * DAY, 4)],
    )
    trend_df = courses.course_weekly_trend(spark, source(weekly=weekly))

    assert trend_df.count() == 26
    assert_rows(
        trend_df.filter("week_end <= '2024-02-05'"),
        "week_end statsreads change moving_average running_reads",
        (date(2024, 1, 8), 8, None, 8.0, 8),
        (date(2024, 1, 15), 0, -8, 4.0, 8),
        (date(2024, 1, 22), 4, 4, 4.0, 12),
        (date(2024, 1, 29), 0, -4, 3.0, 12),
        (date(2024, 2, 5), 0, 0, 1.0, 12),
    )


def test_headcount_includes_midnight_start_and_excludes_midnight_end(spark, source):
    tables = make_dated_enrolments(
        *[(1, MONDAY, MONDAY + 2 * DAY), (1, MONDAY, MONDAY + 1)],
        *[(2, MONDAY + 1, MONDAY + DAY + 1), (3, MONDAY, MONDAY), (4, TODAY, 0)],
    )

    assert_rows(
        courses.daily_enrolment_headcount(spark, source(**tables)),
        "day headcount",
        *[(date(2024, 3, 4), 1), (date(2024, 3, 5), 2), (date(2024, 6, 29), 1)],
    )


def test_course_last_used_at_cutoff_is_dormant(spark, source):
    source_dir = source(
        courses=table("id startdate", (7, CUTOFF), (8, None), (9, CUTOFF + 1), (10, 0)),
        log=table(
            "courseid timecreated userid",
            (7, CUTOFF, 1),
            (8, CUTOFF + 1, 1),
            (10, TODAY, 0),
        ),
        **make_dated_enrolments((1, 0, 0), (1, 0, 0)),
    )

    assert_rows(
        courses.dormant_courses(spark, source_dir),
        "course_id last_used enrolments",
        *[(7, datetime(2024, 1, 1), 2), (10, None, 0)],
    )


def test_first_access_delay_uses_earliest_enrolment_start(spark, source):
    tables = make_dated_enrolments(
        (1, 100, 0), (1, 500, 0), (2, 100, 0), (3, 100, 0), (4, 0, 0)
    )
    log = table(
        "userid timecreated", (1, 100), (2, 99), (2, 130), (3, 99), (4, 5), courseid=7
    )

    assert_rows(
        courses.first_access_delay(spark, source(log=log, **tables)),
        "enrolled started median_delay p90_delay",
        (3, 2, 0, 30),
    )


@pytest.mark.parametrize("kinds_per_lane", [1, 1000])
def test_teacher_workload_deduplicates_students_across_courses(
    spark, source, monkeypatch, kinds_per_lane
):
    monkeypatch.setattr(staffing, "KINDS_PER_LANE", kinds_per_lane)
    courses_by_teacher = {21: [7, 8, 9], 22: [7, 8, 9, 9], 23: [8, 9], 24: [10], 1: [7]}
    staff = [
        (course, user, "teacher")
        for user, course_ids in courses_by_teacher.items()
        for course in course_ids
    ]
    students = [
        *make_students(7, 1, 2, 3, 4, 5),
        *make_students(8, 4, 6, 7, 8),
        *make_students(9, 5, 8, 9, 99),
    ]
    log = table(
        "courseid", (7,), (7,), (10,), userid=21, component=CONFERENCE, action="created"
    )

    assert_rows(
        courses.teacher_workload(
            spark, source(log=log, **make_enrolment_tables(*staff, *students))
        ),
        "user_id courses seats students meetings",
        *[(21, 3, 12, 9, 2), (22, 3, 12, 9, 0), (23, 2, 7, 6, 0)],
        *[(24, 1, 0, 0, 0), (1, 1, 5, 5, 0)],
    )


def test_enrolment_interval_is_start_inclusive_and_end_exclusive(spark, source):
    log = table(
        "userid timecreated", (1, 9), (1, 10), (1, 19), (1, 20), (2, 15), courseid=7
    )

    def from_epoch(seconds):
        return datetime(1970, 1, 1, second=seconds)

    assert_rows(
        learners.access_outside_enrolment(
            spark,
            source(
                log=log, **CATEGORY_TREE_TABLES, **make_dated_enrolments((1, 10, 20))
            ),
        ),
        "user_id reason events first_event last_event",
        (1, "outside_dates", 2, from_epoch(9), from_epoch(20)),
        (2, "never_enrolled", 1, from_epoch(15), from_epoch(15)),
    )


def test_active_users_are_counted_over_rolling_7_and_30_day_windows(spark, source):
    log = table(
        "userid timecreated", (1, MONDAY), (1, MONDAY + DAY - 1), (2, MONDAY + 31 * DAY)
    )
    daily_df = learners.active_users_daily(spark, source(log=log))

    assert daily_df.count() == 32
    assert_rows(
        daily_df.filter("datediff(day, '2024-03-04') IN (0, 6, 7, 29, 30)"),
        "day daily_users weekly_users monthly_users new_users stickiness",
        (date(2024, 3, 4), 1, 1, 1, 1, 1.0),
        (date(2024, 3, 10), 0, 1, 1, 0, 0.0),
        (date(2024, 3, 11), 0, 0, 1, 0, 0.0),
        (date(2024, 4, 2), 0, 0, 1, 0, 0.0),
        (date(2024, 4, 3), 0, 0, 0, 0, None),
    )


def test_cohort_retention_includes_weeks_with_no_active_users(spark, source):
    log = table(
        "userid timecreated",
        (1, MONDAY),
        (2, MONDAY + WEEK - 1),
        (1, MONDAY + 2 * WEEK),
    )

    assert_rows(
        learners.cohort_retention(spark, source(log=log)),
        "cohort_week week_offset active_users retention",
        *((date(2024, 3, 4), *row) for row in [(0, 2, 1.0), (1, 0, 0.0), (2, 1, 0.5)]),
    )


def test_adjacent_or_overlapping_enrolments_merge_into_one_span(spark, source):
    tables = make_dated_enrolments(
        (1, None, 10), (1, 10, 20), (1, 21, 30), (1, 25, 0), (1, 20, 20)
    )

    assert_rows(
        learners.enrolment_spans(spark, source(**tables)),
        "span_start span_end enrolments",
        *[(0, 20, 2), (21, None, 2)],
    )


def test_student_last_seen_exactly_30_days_ago_is_not_inactive(spark, source):
    inactivity_cutoff = TODAY - 30 * DAY
    source_dir = source(
        courses=table(
            "id startdate enddate",
            (7, inactivity_cutoff, 0),
            (8, inactivity_cutoff, TODAY),
            (9, inactivity_cutoff + 1, None),
        ),
        log=table(
            "userid timecreated",
            (1, inactivity_cutoff),
            (2, inactivity_cutoff - 1),
            (3, TODAY),
            courseid=7,
        ),
        **make_enrolment_tables(
            *make_students(7, 1, 2, 3), *make_students(8, 1), *make_students(9, 1)
        ),
    )

    assert_rows(
        learners.inactive_students(spark, source_dir),
        "course_id user_id days_inactive",
        *[(7, 2, 30), (7, 3, None)],
    )


def test_learner_summary_breaks_top_component_ties_by_code_point_order(spark, source):
    log = table(
        "timecreated component",
        *[(DAY - 1, CONFERENCE), (DAY, "Zoo"), (DAY, None), (DAY + 1, None)],
        userid=1,
        action="joined",
    )
    source_dir = source(
        log=log,
        **make_enrolment_tables(*make_students(7, 1, 1, 2, 99), *make_students(8, 1)),
    )

    assert_rows(
        learners.learner_summary(spark, source_dir),
        "user_id courses events active_days conference_joins last_seen top_component",
        (1, 2, 4, 2, 1, datetime(1970, 1, 2, second=1), "Zoo"),
        (2, 1, 0, 0, 0, None, None),
    )


def test_students_with_equal_action_counts_have_same_rank(spark, source):
    weekly = counters(
        "userid timeend statsreads statswrites",
        *[
            (1, MONDAY, 4, None),
            (2, MONDAY, 1, 3),
            (3, MONDAY, 2, 0),
            (4, CUTOFF, 9, 9),
        ],
    )
    source_dir = source(
        weekly=weekly, **make_enrolment_tables(*make_students(7, 1, 1, 2, 3, 4))
    )

    assert_rows(
        learners.student_engagement_rank(spark, source_dir),
        "user_id actions place share_below course_mean",
        *[
            (1, 4, 1, 0.5, 2.5),
            (2, 4, 1, 0.5, 2.5),
            (3, 2, 3, 0.25, 2.5),
            (4, 0, 4, 0.0, 2.5),
        ],
    )


def test_current_streak_must_include_yesterday(spark, source):
    visits = [(1, days_ago) for days_ago in (0, 1, 2, 4, 5, 5, 6)] + [(2, 2)]
    log = [
        {"userid": user, "timecreated": TODAY - days_ago * DAY, "courseid": 7}
        for user, days_ago in visits
    ]

    assert_rows(
        learners.study_streaks(spark, source(log=log)),
        "user_id study_days streaks longest_days current_days",
        *[(1, 5, 2, 3, 2), (2, 1, 1, 1, 0)],
    )


def test_heatmap_uses_campus_time_zone(spark, source):
    local_midnight = MONDAY + 5 * 3600
    events = [
        (local_midnight - 1, 1),
        (local_midnight, 1),
        (local_midnight, 1),
        (local_midnight, 2),
        (0, 0),
    ]
    log = table("timecreated userid", *events)

    assert_rows(
        learners.usage_heatmap(spark, source(log=log)),
        "component weekday hour events users share",
        *[(None, 7, 23, 1, 1, 0.25), (None, 1, 0, 3, 2, 0.75)],
    )


CLASS_EVENTS = table(
    "timecreated action userid",
    *[
        (MONDAY, "created", 9),
        (MONDAY + 5, "created", 9),
        (MONDAY + 2 * DAY, "created", 9),
    ],
    *[
        (MONDAY + 9, "joined", 1),
        (MONDAY + DAY - 1, "joined", 1),
        (MONDAY + DAY, "joined", 2),
    ],
    *[
        (MONDAY + WEEK - 1, "viewed", 1),
        (MONDAY + WEEK, "viewed", 2),
        (MONDAY, "viewed", 3),
    ],
    component=CONFERENCE,
    target="recording",
    contextinstanceid=1,
    courseid=7,
)


def test_attendance_counts_only_joins_on_class_days(spark, source):
    source_dir = source(
        log=CLASS_EVENTS,
        **make_enrolment_tables(*make_students(7, 1, 2), *make_students(8, 1)),
    )

    assert_rows(
        conferences.conference_attendance_rate(spark, source_dir),
        "user_id class_days attended_days attendance last_attended",
        *[(1, 2, 1, 0.5, date(2024, 3, 4)), (2, 2, 0, 0.0, None)],
    )


def test_adoption_denominator_includes_all_courses_in_category(spark, source):
    assert_rows(
        conferences.conference_usage_by_category(
            spark, source(log=CLASS_EVENTS, **CATEGORY_TREE_TABLES)
        ),
        "month principal_category meetings joins recording_views participants adoption",
        (date(2024, 3, 1), "Arts", 3, 3, 3, 2, 0.5),
    )


def test_recording_views_count_on_class_day_and_next_six_days(spark, source):
    assert_rows(
        conferences.recording_catch_up(spark, source(log=CLASS_EVENTS)),
        "class_day live_users catch_up_users rewatch_users",
        *[(date(2024, 3, 4), 1, 1, 1), (date(2024, 3, 6), 0, 2, 0)],
    )


def test_ip_with_exactly_one_percent_of_events_is_heavy_hitter(spark, source):
    addresses = ["a"] * 197 + ["b"] * 2 + ["c"] + [None] * 50

    assert_rows(
        estimates.heavy_addresses(
            spark, source(log=table("ip", *zip(addresses), timecreated=0))
        ),
        "ip events month_events",
        *[("a", 197, 200), ("b", 2, 200)],
    )


def test_funnel_measures_time_from_first_view_to_next_submission(spark, source):
    log = table(
        "userid timecreated action contextinstanceid",
        *[(1, 5, "submitted", 1), (1, 10, "viewed", 1), (1, 40, "created", 1)],
        (1, 90, "created", 1),
        *[(2, 10, "viewed", 1), (2, 10, "submitted", 1), (3, 10, "submitted", 1)],
        *[(4, 10, "viewed", 1), (50, 1, "viewed", 2), (50, 2, "submitted", 2)],
        courseid=7,
        component="mod_quiz",
        contextlevel=70,
    )
    source_dir = source(
        log=log, **make_enrolment_tables(*make_students(7, 1, 1, 2, 3, 4, 5))
    )

    assert_rows(
        courses.coursework_funnel(spark, source_dir),
        "activity_id students opened handed_in completed median_seconds",
        *[(1, 5, 3, 3, 2, 0), (2, 5, 0, 0, 0, None)],
    )
