"""Approximate metrics over the full log, computed from bounded-size sketches."""

from coursemart.estimates.audiences import (
    approx_category_overlap,
    approx_category_reach,
    approx_course_users,
)
from coursemart.estimates.distributions import approx_reads_quantiles, heavy_addresses

__all__ = [
    "approx_category_overlap",
    "approx_category_reach",
    "approx_course_users",
    "approx_reads_quantiles",
    "heavy_addresses",
]
