"""Codes used in the platform's tables, and column expressions that interpret them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, substring_index, when

from coursemart.functions.columns import ColumnOrName, as_column

CONFERENCE_COMPONENT = "mod_bigbluebuttonbn"

# Maps event mart labels to the log's context level codes.
CONTEXT_LEVELS = {
    "system": 10,
    "user": 30,
    "category": 40,
    "course": 50,
    "activity": 70,
    "block": 80,
}

STUDENT_ROLE = "student"
TEACHER_ROLES = ("editingteacher", "teacher")

# Fallback when no role is found. Downstream consumers of the marts rely on this exact spelling.
NO_ROLE = "no_enroled"

_IPV4 = r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z"


def context_label(level: ColumnOrName) -> Column:
    """Return the label for a context level, or null if the level is unknown."""
    level = as_column(level)
    return coalesce(
        *(when(level == code, label) for label, code in CONTEXT_LEVELS.items())
    )


def is_read() -> Column:
    """Check whether a log event is a read operation."""
    return col("crud") == "r"


def is_write() -> Column:
    """Check whether a log event is a create, update or delete operation."""
    return col("crud").isin("c", "u", "d")


def is_action(*actions: str) -> Column:
    """Check whether a log event has one of the given actions."""
    return col("action").isin(*actions)


def is_view_of(target: str) -> Column:
    """Check whether a log event is a view of the given target type."""
    return is_action("viewed") & (col("target") == target)


def is_failed_login() -> Column:
    """Check whether a log event is a failed login attempt."""
    return is_action("failed") & (col("target") == "user_login")


def network_of(address: ColumnOrName) -> Column:
    """Return the first two octets of an IPv4 address, 'ipv6' for IPv6, or 'unknown' otherwise."""
    address = as_column(address)
    return (
        when(address.rlike(_IPV4), substring_index(address, ".", 2))
        .when(address.contains(":"), "ipv6")
        .otherwise("unknown")
    )
