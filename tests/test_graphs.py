"""Tests for graph jobs that have no reference SQL query."""

from collections import Counter
from itertools import pairwise

import pytest

from coursemart import graphs
from coursemart.operators import networks
from tests.support import query_duckdb, assert_rows, table

VISITS_SQL = """
    SELECT userid, timecreated, contextinstanceid FROM mdl_logstore_standard_log
    WHERE contextlevel = 70 AND userid > 0 AND contextinstanceid IS NOT NULL
    ORDER BY userid, timecreated, id
"""


def compute_expected_pagerank(visits):
    edge_weights = Counter()
    out_weights = Counter()
    in_weights = Counter()
    for (user, time, src), (next_user, next_time, dst) in pairwise(visits):
        if user == next_user and next_time - time <= 1800 and src != dst:
            edge_weights[src, dst] += 1
            out_weights[src] += 1
            in_weights[dst] += 1
    nodes = {activity for _, _, activity in visits}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, score, in_weights[node]) for node, score in scores.items()]


@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
def test_pagerank_matches_reference_with_salted_hub_nodes(
    spark, sources, monkeypatch, data
):
    monkeypatch.setattr(networks, "LINKS_PER_LANE", 3)

    ranks_df = graphs.activity_pagerank(spark, sources[data])

    assert_rows(
        ranks_df,
        "activity_id score arrivals",
        *compute_expected_pagerank(query_duckdb(sources[data], VISITS_SQL))
    )


def test_shared_course_does_not_merge_programme_communities(spark, source):
    induction_course_id = 1
    programmes = [(10, 11, 12), (20, 21, 22), (30, 31)]
    enrolments = [
        (10 * programme_index + student_index, course)
        for programme_index, course_ids in enumerate(programmes, start=1)
        for student_index in range(5)
        for course in (induction_course_id, *course_ids)
    ] + [(99, 40)]
    source_dir = source(
        users=table("id", *{(user,) for user, _ in enrolments}, deleted=0, suspended=0),
        roles=[{"id": 5, "shortname": "student"}],
        methods=table(
            "id courseid", *{(course, course) for _, course in enrolments}, roleid=5
        ),
        enrolments=table("userid enrolid", *enrolments),
        courses=table("id category", (20, 3), (21, 4), (22, 4)),
        categories=table(
            "id name path",
            (1, "Arts", "/1"),
            (2, "Law", "/2"),
            (3, "", "/1/3"),
            (4, "", "/2/4"),
        ),
    )

    courses_by_id = {
        row.course_id: row
        for row in graphs.course_communities(spark, source_dir).collect()
    }

    programme_communities = [
        {courses_by_id[course].community_id for course in programme}
        for programme in programmes
    ]
    assert [len(community_ids) for community_ids in programme_communities] == [1, 1, 1]
    assert len(set.union(*programme_communities)) == 3
    assert (
        courses_by_id[induction_course_id].cohesion < 0.5 < courses_by_id[20].cohesion
    )
    assert tuple(courses_by_id[40]) == (40, 40, 1, 1, None)

    alignment_df = graphs.community_alignment(spark, source_dir)
    assert_rows(
        alignment_df.filter("categories > 0 OR community_id = 40"),
        "categories principal_category alignment",
        (2, "Law", 2 / 3),
        (0, None, None),
    )
