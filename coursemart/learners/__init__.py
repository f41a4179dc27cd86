"""Reports on learners and their platform usage."""

from coursemart.learners.audience import (
    active_users_daily,
    cohort_retention,
    usage_heatmap,
)
from coursemart.learners.engagement import (
    inactive_students,
    learner_summary,
    student_engagement_rank,
    study_streaks,
)
from coursemart.learners.membership import access_outside_enrolment, enrolment_spans
from coursemart.learners.sessions import (
    component_transitions,
    study_time,
    user_sessions,
)

__all__ = [
    "access_outside_enrolment",
    "active_users_daily",
    "cohort_retention",
    "component_transitions",
    "enrolment_spans",
    "inactive_students",
    "learner_summary",
    "student_engagement_rank",
    "study_streaks",
    "study_time",
    "usage_heatmap",
    "user_sessions",
]
