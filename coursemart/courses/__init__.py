"""Reports on courses and categories."""

from coursemart.courses.categories import (
    category_activity_rollup,
    category_subtree_totals,
    top_courses_per_category,
)
from coursemart.courses.combinations import course_bundles, course_co_enrolment
from coursemart.courses.coursework import coursework_funnel
from coursemart.courses.staffing import (
    course_staffing,
    teacher_response_time,
    teacher_workload,
)
from coursemart.courses.trends import (
    course_activity_outliers,
    course_weekly_trend,
    dormant_courses,
)
from coursemart.courses.uptake import (
    course_participation,
    daily_enrolment_headcount,
    first_access_delay,
)

__all__ = [
    "category_activity_rollup",
    "category_subtree_totals",
    "course_activity_outliers",
    "course_bundles",
    "course_co_enrolment",
    "course_participation",
    "course_staffing",
    "course_weekly_trend",
    "coursework_funnel",
    "daily_enrolment_headcount",
    "dormant_courses",
    "first_access_delay",
    "teacher_response_time",
    "teacher_workload",
    "top_courses_per_category",
]
