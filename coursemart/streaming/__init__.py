"""Streaming jobs that update tables incrementally as files arrive.

Each `follow_*` function starts a streaming query on a `FileStreamSource`, and the `follow` job
runs one of them. Each `stream_*` job replays a stored table's new rows through the same query and
returns the result.
"""

from coursemart.streaming.counts import (
    stream_course_activity,
    stream_failed_login_alerts,
)
from coursemart.streaming.enrolments import stream_enrolment_counts
from coursemart.streaming.ingest import (
    live_event_feed,
    stream_component_events,
    stream_log_ingest,
)
from coursemart.streaming.live import follow
from coursemart.streaming.rooms import stream_room_occupancy, stream_view_to_join
from coursemart.streaming.visits import stream_course_visits

__all__ = [
    "follow",
    "live_event_feed",
    "stream_component_events",
    "stream_course_activity",
    "stream_course_visits",
    "stream_enrolment_counts",
    "stream_failed_login_alerts",
    "stream_log_ingest",
    "stream_room_occupancy",
    "stream_view_to_join",
]
