"""Data quality checks for source errors that would silently propagate to the marts."""

from coursemart.audits.counters import stats_log_reconciliation, stats_overcount_audit
from coursemart.audits.integrity import (
    category_tree_audit,
    roster_gap_audit,
    source_integrity_audit,
)
from coursemart.audits.log import log_delivery_audit, log_lateness_audit, log_silences
from coursemart.audits.marts import access_time_audit, mart_drift_audit

__all__ = [
    "access_time_audit",
    "category_tree_audit",
    "log_delivery_audit",
    "log_lateness_audit",
    "log_silences",
    "mart_drift_audit",
    "roster_gap_audit",
    "source_integrity_audit",
    "stats_log_reconciliation",
    "stats_overcount_audit",
]
