"""Tests comparing generic operators to brute force, with low thresholds to force skew handling."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from coursemart import conferences, learners
from coursemart.operators import intervals, itemsets, networks, timeline
from coursemart.operators.joins import repeat_rows, anti_join_stored
from coursemart.operators.running import with_preceding
from coursemart.operators.trees import ancestor_closure, find_roots
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_carry_across_slices(spark, descending):
    rng = Random(1)
    rows = [
        (rng.choice([1, 1, 2, None]), n, rng.choice([None, 1, 5, -3]))
        for n in range(-50, 250)
    ]
    result = with_preceding(
        spark.createDataFrame(rows, "key long, place long, value long"),
        keys=["key"],
        slices=[shiftright("place", 6), shiftright("place", 2)],
        order=["place"],
        aggregates={"total": (F.sum, "value"), "least": (F.min, "value")},
        descending=descending,
    )

    expected, values_by_key = [], {}
    for key, position, value in rows[:: -1 if descending else 1]:
        preceding = values_by_key.setdefault(key, [])
        expected.append(
            (
                position,
                sum(preceding) if preceding else None,
                min(preceding, default=None),
            )
        )
        preceding += [] if value is None else [value]
    assert_rows(result, "place total least", *expected)


@pytest.mark.parametrize(
    "job",
    [
        learners.component_transitions,
        learners.study_time,
        conferences.conference_meetings,
        conferences.conference_reconnects,
        conferences.conference_stays,
    ],
)
def test_splitting_event_bursts_preserves_results(spark, sources, monkeypatch, job):
    monkeypatch.setattr(timeline, "burst_limit", lambda *_: 12)
    monkeypatch.setattr(timeline, "ID_BLOCK_BITS", 8)

    assert_matches_sql(job(spark, sources["awkward"]), job, sources["awkward"])


def test_duplicate_events_are_distributed_across_slices(spark):
    events = spark.range(600_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS userid", "if(id % 3 = 0, 0, id) AS timecreated"
    )
    user_timeline = timeline.Timeline.of(events, "userid")

    max_slice_size = (
        user_timeline.events.groupBy("userid", *user_timeline.slices)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 25_000


@pytest.mark.parametrize("list_length", [2, 1000])
def test_max_covering_value_matches_brute_force(spark, monkeypatch, list_length):
    monkeypatch.setattr(intervals, "LIST_LENGTH", list_length)
    rng = Random(2)
    interval_rows = [
        (3, 0, 5, 1),
        (1, intervals.NO_START, -60, 2),
        (1, 70, intervals.NO_END, 3),
    ]
    for value in rng.sample(range(4, 200), 70):
        start = rng.randrange(-70, 70)
        interval_rows.append(
            (
                rng.choice([1, 1, 2]),
                start,
                start + rng.choice([-1, 0, 1, 2, 7, 40]),
                value,
            )
        )
    points = [(key, time) for key in (1, 1, 2, 3, 4, None) for time in range(-80, 120)]

    result = intervals.with_max_covering_value(
        spark.createDataFrame(points, "key long, time long"),
        "time",
        spark.createDataFrame(
            interval_rows, "key long, start long, end long, cover long"
        ),
        ["key"],
    )

    def get_expected_max(key, time):
        return max(
            (
                v
                for k, start, end, v in interval_rows
                if k == key and start <= time < end
            ),
            default=None,
        )

    assert_rows(
        result,
        "key time cover",
        *((*point, get_expected_max(*point)) for point in points),
    )


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_frequent_itemsets_with_large_baskets(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", 4)
    rng = Random(3)
    baskets = [
        sorted(rng.sample(range(14), size))
        for size in (14, 11, 9, 7, 6, 5, *[4, 3, 1] * 6)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    result = itemsets.find_frequent_itemsets(
        spark.createDataFrame(basket_items, "basket long, item long"),
        min_baskets,
        max_size=4,
    )

    support_counts = Counter(
        itemset
        for basket in baskets
        for n in (2, 3, 4)
        for itemset in combinations(basket, n)
    )
    expected = sorted(item for item in support_counts.items() if item[1] >= min_baskets)
    assert (
        sorted((tuple(row["items"]), row.baskets) for row in result.collect())
        == expected
    )


def test_largest_basket_is_not_expanded_into_all_pairs(spark):
    large_basket = spark.range(50_000).selectExpr("0L AS basket", "id AS item")
    basket_items = large_basket.union(
        spark.createDataFrame([(1, 7), (1, 9)], large_basket.schema)
    )

    assert_rows(
        itemsets.pair_occurrences(basket_items, 2),
        "basket item other",
        (0, 7, 9),
        (1, 7, 9),
    )


@pytest.fixture
def parents():
    """Parent map: a shuffled 70-node chain, a 5-cycle with a tail, a self-loop and an isolated node."""
    chain = Random(4).sample(range(100, 170), 70)
    edge_cases = {1: 2, 2: 3, 3: 4, 4: 5, 5: 1, 6: 1, 7: 6, 8: 8, 9: None}
    return dict(zip(chain, [None, *chain], strict=False)) | edge_cases


def walk_ancestors(parents, node):
    visited = []
    while node is not None and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited


def test_find_roots_resolves_only_acyclic_paths(spark, parents):
    edges = spark.createDataFrame(list(parents.items()), "id long, up long")
    paths = [walk_ancestors(parents, node) for node in parents]

    expected = [
        (path[0], path[-1], len(path) - 1, "".join(f"/{node}" for node in path[-2::-1]))
        for path in paths
        if parents[path[-1]] is None
    ]
    assert_rows(find_roots(edges, with_trail=True), "id top steps trail", *expected)


def test_ancestor_closure_returns_shortest_distances(spark, parents):
    edges = spark.createDataFrame(list(parents.items()), "id long, up long")

    expected = [
        (node, ancestor, distance)
        for node in parents
        for distance, ancestor in enumerate(walk_ancestors(parents, node))
    ]
    assert_rows(ancestor_closure(edges), "id ancestor distance", *expected)


def test_connected_components_of_long_chain_and_star(spark):
    chain = Random(5).sample(range(300), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(999, leaf) for leaf in range(500, 600)] * 2

    components = networks.connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )

    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert_rows(components, "high low", *expected)


def test_repeat_rows(spark):
    counts = {"none": 0, "negative": -2, "one": 1, "step": 10_000, "many": 20_001}
    df = spark.createDataFrame(list(counts.items()), "name string, copies long")

    expected = [(name, n + 1) for name, copies in counts.items() for n in range(copies)]
    assert_rows(repeat_rows(df, col("copies"), "number"), "name number", *expected)


def test_anti_join_keeps_unmatched_keys_below_and_above_stored_max(spark):
    assert_rows(
        anti_join_stored(spark.range(3, 9), spark.range(0, 8, 3), "id"),
        "id",
        (4,),
        (5,),
        (7,),
        (8,),
    )
