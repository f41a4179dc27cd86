"""The five reporting marts, their refresh job and their exports."""

from coursemart.marts.events import (
    append_new_events,
    component_events,
    conference_events,
    conference_events_local_time,
    load_new_events,
)
from coursemart.marts.refresh import publish_marts, refresh_all_marts
from coursemart.marts.research import pseudonymised_log_export
from coursemart.marts.roster import enrolment_roster

__all__ = [
    "append_new_events",
    "component_events",
    "conference_events",
    "conference_events_local_time",
    "enrolment_roster",
    "load_new_events",
    "pseudonymised_log_export",
    "publish_marts",
    "refresh_all_marts",
]
