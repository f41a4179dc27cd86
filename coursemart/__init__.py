"""Reporting marts and learning analytics for a course platform, on Apache Spark."""

from coursemart.defaults import set_reporting_date
from coursemart.session import build_session
from coursemart.sources.database import Database
from coursemart.sources.platform import Platform

__all__ = ["Database", "Platform", "build_session", "set_reporting_date"]
