"""Graph jobs that traverse categories, courses, accounts or activities to arbitrary depth."""

from coursemart.graphs.accounts import account_clusters
from coursemart.graphs.ancestry import (
    category_closure,
    category_path_rebuild,
    course_lineage,
)
from coursemart.graphs.communities import community_alignment, course_communities
from coursemart.graphs.navigation import activity_pagerank

__all__ = [
    "account_clusters",
    "activity_pagerank",
    "category_closure",
    "category_path_rebuild",
    "community_alignment",
    "course_communities",
    "course_lineage",
]
