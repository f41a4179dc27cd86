"""Calendar arithmetic on epoch seconds. Nothing here depends on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    last_day,
    lit,
    nullif,
    pmod,
    raise_error,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from coursemart.functions.columns import ColumnOrName, as_column, floor_div

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

_FIRST_MONDAY = 4 * DAY
_MAX_EPOCH_SECONDS = 2**63 // 1_000_000


def utc_midnight_seconds(day: date) -> int:
    """Epoch seconds of 00:00 UTC on a date."""
    return (day - date(1970, 1, 1)).days * DAY


def window_start(as_of: date, days: int) -> int:
    """Epoch seconds of 00:00 UTC, `days` before the reporting date."""
    return utc_midnight_seconds(as_of) - days * DAY


def monday_after(day: date) -> date:
    """The first Monday strictly after a date."""
    return day + timedelta(days=7 - day.weekday())


def _validate_epoch_seconds(seconds: ColumnOrName) -> Column:
    """The seconds, or an error that names them if no timestamp can hold that many."""
    value = as_column(seconds)
    problem = concat(lit(f"{seconds} is too far from 1970 for a timestamp: "), value)
    too_far = ~value.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return when(too_far, raise_error(problem)).otherwise(value)


def utc_time(seconds: ColumnOrName, *, zero_as_null: bool = False) -> Column:
    """Epoch seconds as a zoneless UTC timestamp, which reaches some 292,000 years either way.

    The platform writes 0 for "never"; `zero_as_null` reads it that way.
    """
    value = (
        nullif(_validate_epoch_seconds(seconds), lit(0))
        if zero_as_null
        else _validate_epoch_seconds(seconds)
    )
    return timestamp_add("SECOND", value, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def local_seconds(seconds: ColumnOrName, zone: str) -> Column:
    """Epoch seconds shifted so that, read as UTC, they show the wall clock of a zone."""
    if zone == "UTC":
        return _validate_epoch_seconds(seconds)
    return unix_seconds(
        from_utc_timestamp(timestamp_seconds(_validate_epoch_seconds(seconds)), zone)
    )


def local_time(seconds: ColumnOrName, zone: str) -> Column:
    """Epoch seconds as the wall-clock time of a zone, by the zone's rules at that instant."""
    return utc_time(local_seconds(seconds, zone))


def hour_of_day(seconds: ColumnOrName) -> Column:
    """The UTC hour, from 0 to 23."""
    return floor_div(pmod(seconds, DAY), HOUR).cast("int")


def day_of_week(seconds: ColumnOrName) -> Column:
    """The UTC weekday, from 1 for Monday to 7 for Sunday."""
    return (
        floor_div(pmod(as_column(seconds) - _FIRST_MONDAY, WEEK), DAY).cast("int") + 1
    )


def format_timestamp(time: ColumnOrName) -> Column:
    """A zoneless whole-second timestamp as 'yyyy-MM-dd HH:mm:ss'.

    `date_format` would go through the session's zone and shift times in its daylight-saving gap.
    """
    return as_column(time).cast("string")


def to_epoch_day(seconds: ColumnOrName) -> Column:
    """Days since 1970-01-01 of the UTC date."""
    return floor_div(seconds, DAY)


def from_epoch_day(day: ColumnOrName) -> Column:
    """The date with this day number."""
    return date_from_unix_date(as_column(day).try_cast("int"))


def utc_date(seconds: ColumnOrName) -> Column:
    """The UTC date."""
    return from_epoch_day(to_epoch_day(seconds))


def truncate_to_month(time: ColumnOrName) -> Column:
    """First day of the month of a date or zoneless timestamp."""
    return trunc(as_column(time).cast("date"), "month")


def utc_month(seconds: ColumnOrName) -> Column:
    """First day of the UTC month."""
    return truncate_to_month(utc_date(seconds))


def week_start(seconds: ColumnOrName) -> Column:
    """Epoch seconds of the latest Monday 00:00 UTC at or before the time."""
    seconds = as_column(seconds)
    return seconds - pmod(seconds - _FIRST_MONDAY, WEEK)


def week_end(seconds: ColumnOrName) -> Column:
    """Epoch seconds of the first Monday 00:00 UTC strictly after the time."""
    return week_start(seconds) + WEEK


def month_end(seconds: ColumnOrName) -> Column:
    """Epoch seconds of the first start of a UTC month strictly after the time."""
    return (unix_date(last_day(utc_date(seconds))).cast("long") + 1) * DAY
