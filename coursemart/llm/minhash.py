"""Task-local computations for the Jaccard join: MinHash LSH banding and exact set intersections."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coursemart.llm.batches import Terms, to_list_array, mix_hashes, lengths_to_offsets

# N-grams found in more than this many texts of a block are counted by matrix product, not pairwise.
_COMMON_NGRAM_THRESHOLD = 24
_COLUMNS_PER_BATCH = 2048
_NGRAMS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Banding:
    """Splits the MinHash signature of a text's word `n`-grams into LSH `bands` of `rows` values."""

    n: int
    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, n: int, threshold: float, recall: float, max_hashes: int
    ) -> "Banding":
        """Return the most selective banding that achieves `recall` at the similarity threshold."""
        for rows in range(max_hashes, 0, -1):
            p_match = threshold**rows
            bands = (
                math.ceil(math.log1p(-recall) / math.log1p(-p_match))
                if p_match < 1
                else 1
            )
            if bands * rows <= max_hashes:
                return cls(n, bands, rows)
        raise ValueError(
            f"a recall of {recall} at {threshold} needs over {max_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def __call__(self, texts: pa.Array) -> dict:
        ngrams = Terms.words(texts).ngrams(self.n).distinct()
        signatures = self._signatures(ngrams).reshape(self.rows, self.bands, -1)
        hashes = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in signatures:
            hashes = mix_hashes(mix_hashes(hashes) + row)
        offsets = lengths_to_offsets(self.bands * (ngrams.counts > 0))
        buckets = to_list_array(hashes.T.ravel().view(np.int64), offsets)
        return {"n_grams": ngrams.counts, "buckets": buckets}

    def _signatures(self, ngrams: Terms) -> np.ndarray:
        """Compute the minimum hash per permutation for each text that has n-grams."""
        seeds = mix_hashes(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        factors = seeds.astype(np.uint32) | 1
        masks = (seeds >> 32).astype(np.uint32)
        values = ngrams.hashes.astype(np.uint32)
        starts = ngrams.offsets[:-1][ngrams.counts > 0]
        signatures = np.empty((len(seeds), len(starts)), np.uint32)
        # Process texts in small batches that stay in the CPU cache across all permutations.
        bounds = [
            *np.flatnonzero(np.diff(starts // _NGRAMS_PER_BATCH, prepend=-1)),
            len(starts),
        ]
        for first, stop, batch in zip(
            bounds, bounds[1:], np.split(values, starts[bounds[1:-1]])
        ):
            permuted = np.empty_like(batch)
            batch_offsets = starts[first:stop] - starts[first]
            for signature, factor, mask in zip(
                signatures[:, first:stop], factors, masks
            ):
                np.multiply(np.bitwise_xor(batch, mask, permuted), factor, permuted)
                np.minimum.reduceat(permuted, batch_offsets, out=signature)
        return signatures


def _sort_by_ngram(ngram_sets: Terms) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ngram_sets.hashes)
    return ngram_sets.hashes[order], ngram_sets.owners[order]


def _build_incidence_matrix(
    ngrams: np.ndarray, text_ids: np.ndarray, n_texts: int, vocab: np.ndarray
) -> np.ndarray:
    """Build a binary matrix of texts by `vocab` n-grams. `ngrams` and `vocab` must be sorted."""
    span = slice(ngrams.searchsorted(vocab[0]), ngrams.searchsorted(vocab[-1], "right"))
    columns = vocab.searchsorted(ngrams[span])
    in_vocab = vocab[columns] == ngrams[span]
    matrix = np.zeros((n_texts, len(vocab)), np.float32)
    matrix[text_ids[span][in_vocab], columns[in_vocab]] = 1
    return matrix


def count_shared_ngrams(left: Terms, right: Terms) -> np.ndarray:
    """Return the intersection size for every pair of left and right n-gram sets."""
    shape = len(left.counts), len(right.counts)
    left_ngrams, left_ids = _sort_by_ngram(left)
    right_ngrams, right_ids = (
        (left_ngrams, left_ids) if right is left else _sort_by_ngram(right)
    )
    first_match = right_ngrams.searchsorted(left_ngrams)
    match_counts = right_ngrams.searchsorted(left_ngrams, "right") - first_match
    shared = np.zeros(shape, np.int64)

    rare = np.flatnonzero(match_counts <= _COMMON_NGRAM_THRESHOLD)
    offset = 0
    while len(rare := rare[match_counts[rare] > offset]):
        flat_idx = left_ids[rare] * shape[1] + right_ids[first_match[rare] + offset]
        np.add.at(shared.ravel(), flat_idx, 1)
        offset += 1

    common = np.unique(left_ngrams[match_counts > _COMMON_NGRAM_THRESHOLD])
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        batch = common[start : start + _COLUMNS_PER_BATCH]
        left_matrix = _build_incidence_matrix(left_ngrams, left_ids, shape[0], batch)
        right_matrix = _build_incidence_matrix(right_ngrams, right_ids, shape[1], batch)
        shared += (left_matrix @ right_matrix.T).astype(np.int64)
    return shared


def find_similar_pairs(
    left: Terms, right: Terms, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of pairs with Jaccard similarity >= `threshold`."""
    shared = count_shared_ngrams(left, right)
    return np.nonzero(
        shared / (left.counts[:, None] + right.counts - shared) >= threshold
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes with their connected component's minimum id. Needs edges in both directions."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels[labels] != labels).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src, dst = src[unmerged], dst[unmerged]
    return labels
