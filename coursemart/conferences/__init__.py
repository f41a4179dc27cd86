"""Reports on video conferences."""

from coursemart.conferences.attendance import (
    conference_attendance_rate,
    recording_catch_up,
)
from coursemart.conferences.meetings import (
    conference_meetings,
    conference_peak_concurrency,
    conference_reconnects,
    conference_stays,
)
from coursemart.conferences.usage import (
    conference_event_roles,
    conference_usage_by_category,
)

__all__ = [
    "conference_attendance_rate",
    "conference_event_roles",
    "conference_meetings",
    "conference_peak_concurrency",
    "conference_reconnects",
    "conference_stays",
    "conference_usage_by_category",
    "recording_catch_up",
]
