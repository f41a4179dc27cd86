"""Jobs that update or repair stored tables without a full reload."""

from coursemart.maintenance.courses import catalog_merge
from coursemart.maintenance.enrolments import (
    enrolment_history,
    merge_enrolment_changes,
    roster_incremental_refresh,
)
from coursemart.maintenance.event_mart import (
    compact_events,
    erase_deleted_users,
    repair_conference_events,
)
from coursemart.maintenance.log_ingest import ingest_log_lines
from coursemart.maintenance.periods import activity_window_advance, rebuild_user_stats
from coursemart.maintenance.text_marts import retype_roster

__all__ = [
    "activity_window_advance",
    "catalog_merge",
    "compact_events",
    "enrolment_history",
    "erase_deleted_users",
    "ingest_log_lines",
    "merge_enrolment_changes",
    "rebuild_user_stats",
    "repair_conference_events",
    "retype_roster",
    "roster_incremental_refresh",
]
