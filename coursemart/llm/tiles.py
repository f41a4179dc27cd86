"""Per-task steps of the Jaccard join, operating on bounded subsets of a cluster's texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from coursemart.llm.batches import SLICE_BYTES, Terms, to_list_array, release_memory
from coursemart.llm.minhash import label_components, find_similar_pairs

_SEVERAL = -1


def make_arrow_task(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind `args` to `func` for `applyInArrow`, releasing memory after each large group."""

    def run(group):
        result = func(group, *args)
        if group.get_total_buffer_size() > SLICE_BYTES // 8:
            release_memory()
        return result

    return run


def _build_ngram_sets(texts: pa.ChunkedArray, n: int) -> Terms:
    return Terms.words(texts.combine_chunks()).ngrams(n).distinct()


def verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Find similar pairs within one block or between two blocks, using full n-gram sets.

    For each matched `node`, returns its number of matching documents (`links`) and the minimum
    node of its component in this tile (`low`). This preserves connectivity without emitting pairs.
    """
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    block_rows = [np.flatnonzero(blocks == block) for block in np.unique(blocks)]
    ngram_sets = [_build_ngram_sets(tile["text"].take(rows), n) for rows in block_rows]
    left, right = find_similar_pairs(ngram_sets[0], ngram_sets[-1], threshold)
    src = block_rows[0][left]
    dst = block_rows[-1][right]
    if len(block_rows) > 1:
        src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    degrees = np.bincount(src, copies[dst] * (src != dst), len(nodes)).astype(np.int64)
    component_ids = nodes[label_components(len(nodes), src, dst)]
    results = tile.select(["root", "split", "node"]).append_column("links", [degrees])
    return results.append_column("low", [component_ids]).filter(degrees > 0)


def join_tiles(results: pa.Table) -> pa.Table:
    """Merge a cluster's tile results, setting `low` to each connected component's minimum node."""
    edges = np.array([results["node"], results["low"]])
    nodes, inverse = np.unique(edges, return_inverse=True)
    labels = label_components(len(nodes), inverse.ravel(), inverse[::-1].ravel())
    return results.select(["node", "links"]).append_column(
        "low", [nodes[labels[inverse[0]]]]
    )


def deal_ngrams(block: pa.Table, n: int) -> pa.Table:
    """Hash-partition a block's distinct n-grams (`grams`) into one row per partition (`lane`).

    `nodes` holds the only node that contains each n-gram, or `_SEVERAL` if it is shared.
    """
    sets = _build_ngram_sets(block["text"], n)
    ngrams, first_idx, doc_freq = np.unique(
        sets.hashes.view(np.int64), True, return_counts=True
    )
    nodes = np.where(
        doc_freq == 1, block["node"].to_numpy()[sets.owners[first_idx]], _SEVERAL
    )
    partition_ids = ngrams % block["blocks"][0].as_py()
    order = np.argsort(partition_ids, kind="stable")
    partitions, starts = np.unique(partition_ids[order], return_index=True)
    offsets = np.append(starts, len(ngrams))
    return pa.table(
        {
            "root": pa.repeat(block["root"][0], len(partitions)),
            "lane": partitions,
            "grams": to_list_array(ngrams[order], offsets),
            "nodes": to_list_array(nodes[order], offsets),
        }
    )


def count_own_ngrams(lane: pa.Table) -> pa.Table:
    """Count a partition's n-grams that are unique to each `node` within its cluster, as `own`."""
    ngrams, nodes = (
        lane[name].combine_chunks().flatten().to_numpy() for name in ("grams", "nodes")
    )
    _, first_idx, block_counts = np.unique(
        ngrams, return_index=True, return_counts=True
    )
    node_ids, unique_counts = np.unique(
        nodes[first_idx[block_counts == 1]], return_counts=True
    )
    return pa.table({"node": node_ids, "own": unique_counts}).filter(
        node_ids != _SEVERAL
    )
