"""Exact top-k search by inner product, with block-max pruning (Mallia et al., 2024).

Candidates are hash-partitioned into shards and queries into groups, both of bounded size, and each
task searches one shard for one group. Nothing is broadcast, regardless of the number of queries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from coursemart.functions.columns import ColumnOrName
from coursemart.llm.batches import flatten_lists
from coursemart.llm.workers import ship_package
from coursemart.operators.running import top_n_per_key

_QUERIES_PER_BATCH = 1024
_MAX_BLOCKS_PER_ROUND = 16


def quantize(embedding: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null or not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(embedding, quantize_component)


def _reorder_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> np.ndarray:
    """Reorder rows by recursive bisection on the highest-variance dimension to tighten bounds."""
    if len(rows) <= block_rows:
        return rows
    values = vectors[rows]
    rows = rows[np.argsort(values[:, values.var(axis=0).argmax()], kind="stable")]
    halves = np.split(rows, [-(-len(rows) // (2 * block_rows)) * block_rows])
    return np.concatenate(
        [_reorder_by_similarity(vectors, half, block_rows) for half in halves]
    )


class _TopKCollector:
    """Tracks each query's current top `k` hits and the score and id threshold for a new hit."""

    def __init__(self, n_queries: int, k: int) -> None:
        self._k = k
        self._kth_score = np.full((n_queries, 1), np.iinfo(np.int64).min)
        self._kth_id = np.zeros((n_queries, 1), np.int64)
        self.hits = np.empty((3, 0), np.int64)

    def beaten(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        threshold = self._kth_score[query_idx]
        return (scores > threshold) | (
            (scores == threshold) & (ids < self._kth_id[query_idx])
        )

    def add(self, hits: list[np.ndarray]) -> None:
        query_idx, hit_ids, scores = merged = np.concatenate([self.hits, *hits], axis=1)
        merged = merged[:, np.lexsort([hit_ids, -scores, query_idx])]
        rank = np.arange(merged.shape[1]) - merged[0].searchsorted(merged[0])
        self.hits = merged[:, rank < self._k]
        query_idx, hit_ids, scores = merged[:, rank == self._k - 1]
        self._kth_id[query_idx, 0], self._kth_score[query_idx, 0] = hit_ids, scores


class BlockIndex:
    """Stores vectors in blocks of `block_rows`, each with a forward index and per-dimension bounds.

    A negative query weight scores highest at a dimension's minimum, so both minima and maxima are
    stored.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        order = _reorder_by_similarity(
            vectors, np.argsort(ids, kind="stable"), block_rows
        )
        ids, vectors, starts = (
            ids[order],
            vectors[order],
            np.arange(0, len(ids), block_rows),
        )
        self._blocks = list(
            zip(np.split(ids, starts[1:]), np.split(vectors, starts[1:]))
        )
        self._least_ids = np.minimum.reduceat(ids, starts)
        self._maxima = np.maximum.reduceat(vectors, starts)
        self._minima = np.minimum.reduceat(vectors, starts)
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top `k` hits as three array rows: query id, candidate id and score.

        Each query scans blocks by descending upper bound until the bound cannot beat its k-th hit.
        Queries advance in rounds, so those that need the same block share one matrix product.
        """
        bounds = (
            queries.clip(min=0) @ self._maxima.T + queries.clip(max=0) @ self._minima.T
        )
        bounds = bounds.astype(np.int64)
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)
        collector = _TopKCollector(len(queries), k)
        pos = 0
        all_idx = np.arange(len(queries))
        while collector.beaten(
            all_idx, bounds[:, pos : pos + 1], self._least_ids.min()
        ).any():
            span = slice(pos, pos + min(pos + 1, _MAX_BLOCKS_PER_ROUND))
            unpruned = collector.beaten(
                all_idx, bounds[:, span], self._least_ids[order[:, span]]
            )
            active_idx = np.nonzero(unpruned)[0]
            blocks = order[:, span][unpruned]
            hits = []
            for block in np.unique(blocks):
                query_idx, (ids, vectors) = (
                    active_idx[blocks == block],
                    self._blocks[block],
                )
                scores = (queries[query_idx] @ vectors.T).astype(np.int64)
                rows, cols = np.nonzero(collector.beaten(query_idx, scores, ids))
                block_hits = np.array([query_idx[rows], ids[cols], scores[rows, cols]])
                hits.append(block_hits[:, query_ids[block_hits[0]] != block_hits[1]])
            collector.add(hits)
            self.blocks_scored, pos = self.blocks_scored + len(blocks), span.stop
        return np.array([query_ids[collector.hits[0]], *collector.hits[1:]])


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix: float64 if all inner products stay exact, otherwise int64."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    float_matrix = matrix.astype(np.float64)
    score_bound = np.square(np.abs(float_matrix).max(axis=0)).sum()
    if score_bound >= 2.0**63:
        raise OverflowError(
            "the inner products of these vectors may not fit into 64 bits"
        )
    return float_matrix if score_bound < 2.0**53 else matrix


def _search_tile(k: int, block_rows: int, tile: pa.Table) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    vectors = _to_padded_matrix(tile["vector"].combine_chunks())
    hits = [np.empty((3, 0), np.int64)]
    if is_query.any() and not is_query.all():
        index = BlockIndex(ids[~is_query], vectors[~is_query], block_rows)
        rows = np.flatnonzero(is_query)
        for batch in np.split(
            rows, range(_QUERIES_PER_BATCH, len(rows), _QUERIES_PER_BATCH)
        ):
            hits.append(index.search(ids[batch], vectors[batch], k))
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>)"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_rows: int = 128,
    shard_rows: int = 32_768,
    group_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Duplicate candidates match once per occurrence,
    queries are deduplicated, and queries with the same id share one result list. An empty input
    returns no rows. The search fails if inner products could overflow 64 bits.
    """
    ship_package(queries.sparkSession)
    n_groups = queries.count() // group_rows + 1
    n_shards = candidates.count() // shard_rows + 1

    def assign_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        axes = [("group", n_groups), ("shard", n_shards)]
        (bucket_col, n_buckets), (replica_col, n_replicas) = (
            axes if is_query else reversed(axes)
        )
        return df.select(
            "vec_id",
            "vector",
            lit(is_query).alias("asks"),
            pmod(F.hash("vec_id", "vector"), lit(n_buckets)).alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )

    # A result holds at most k copies of a row, so cap duplicates at k to limit shard skew.
    capped_candidates = (
        _select_valid_vectors(candidates)
        .groupBy("vec_id", "vector")
        .count()
        .selectExpr("*", f"explode(sequence(1, least(count, {k:d})))")
    )
    search = partial(_search_tile, k, block_rows)
    hits = (
        assign_tiles(_select_valid_vectors(queries).distinct(), True)
        .unionByName(assign_tiles(capped_candidates, False))
        .groupBy("group", "shard")
        .applyInArrow(
            lambda tile: search(tile), "query_id long, vec_id long, score long"
        )
    )
    top_hits = top_n_per_key(hits, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")
