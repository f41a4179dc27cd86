"""Default values for job parameters."""

from datetime import date

# Lookback window for activity reports, in days before the reporting date.
WINDOW_DAYS = 180

# Local time zone of the campus.
CAMPUS_ZONE = "America/Bogota"

# Maximum gap, in seconds, between consecutive events in the same session.
SESSION_GAP = 1800

_reporting_date: date | None = None


def set_reporting_date(day: date | None) -> None:
    """Set the process-wide reporting date, used by jobs that are called without `as_of`."""
    global _reporting_date
    _reporting_date = day


def resolve_reporting_date(as_of: date | None) -> date:
    """Return `as_of` or the process-wide reporting date; raise ValueError if neither is set.

    There is no hardcoded default because it would silently become stale.
    """
    day = as_of or _reporting_date
    if day is None:
        raise ValueError("pass as_of, or call set_reporting_date first")
    return day
