"""Tests that top-k search with block-max pruning exactly matches brute-force search."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from coursemart.llm import queries
from coursemart.llm.top_k import BlockIndex, top_k
from tests.llm.corpus import read_generated_rows
from tests.support import assert_rows

COLUMNS = "query_id rank vec_id score"
SCHEMA = "vec_id long, vector array<long>"
EDGE_CASE_EMBEDDINGS = [
    (0, [0.5, -0.5]),
    (20, None),
    (40, [1.0, None]),
    (60, []),
    (-20, [-0.001, 0.0, 3.0]),
    (1, [math.nan, 1.0]),
    (2, [math.inf, 1.0]),
    (3, [-math.inf, 1.0]),
    (4, [0.25]),
    (4, [0.25]),
    (5, [0.25, 0.0]),
    (None, [9.0, 9.0]),
    (80, [3e6 + 0.25, 1 / 64]),
    (2**40 + 1, [3e6 + 0.75, 1 / 64]),
]


def compute_expected_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_rows:
        others = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        hits = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id) for vec_id, vector in others
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(hits[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("case", ["generated", "odd", "empty"])
def test_results_match_brute_force_search(spark, corpus, case):
    cases = {
        "generated": read_generated_rows("embeddings", "vec_id", "embedding"),
        "odd": EDGE_CASE_EMBEDDINGS,
    }
    embeddings = cases.get(case, [])
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in embeddings
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    result = queries.nearest_embeddings(spark, corpus(embeddings=embeddings))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(
        result,
        COLUMNS,
        *compute_expected_top_k(
            [row for row in vectors if row[0] % 20 == 0], vectors, 20
        )
    )


def test_handles_ties_and_duplicates_across_blocks_shards_and_groups(spark):
    rng = np.random.default_rng(0)
    vectors = [*rng.integers(-2, 3, (400, 3)).tolist(), *[[2, 1, 2]] * 200]
    rows = list(zip(rng.permutation(600).tolist(), vectors, strict=True))
    candidates = rows + [(7, [2, 2, 2])] * 50
    input_dfs = (
        spark.createDataFrame(data, SCHEMA) for data in (rows[::7] * 2, candidates)
    )
    result = top_k(*input_dfs, 9, block_rows=4, shard_rows=100, group_rows=40)
    assert_rows(result, COLUMNS, *compute_expected_top_k(rows[::7], candidates, 9))


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (40, 16))[rng.integers(0, 40, 4000)]
    vectors = vectors + rng.integers(-2, 3, vectors.shape)
    ids = np.arange(4000)
    index = BlockIndex(ids, vectors, 16)
    hits = index.search(ids[:30], vectors[:30], 10)
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    assert hits.T.tolist() == [
        [query_id, *hit]
        for query_id, _, *hit in compute_expected_top_k(rows[:30], rows, 10)
    ]
    assert index.blocks_scored < 30 * 250 / 4


def test_raises_when_dot_product_overflows_int64(spark):
    overflow_df = spark.createDataFrame([(1, [2**32]), (2, [2**32])], SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        top_k(overflow_df, overflow_df, 1).collect()
