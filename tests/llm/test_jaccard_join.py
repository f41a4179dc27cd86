"""Test the Jaccard join's matches and clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coursemart.llm import queries
from coursemart.llm.batches import Terms
from coursemart.llm.jaccard_join import JaccardJoin
from coursemart.llm.minhash import Banding, label_components, count_shared_ngrams
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, words
from tests.support import assert_rows

COLUMNS = "doc_id class_id n_links"


def ngrams(text: str | None) -> set[tuple]:
    terms = words(text)
    return (
        {tuple(terms[n : n + 5]) for n in range(max(len(terms) - 4, 1))}
        if terms
        else set()
    )


def compute_expected_clusters(documents: list[tuple]) -> list[tuple]:
    ngram_sets = [ngrams(text) for _, text in documents]
    clusters = [{n} for n in range(len(ngram_sets))]
    link_counts = [0] * len(ngram_sets)
    for a, b in combinations(range(len(ngram_sets)), 2):
        min_size, max_size = sorted([len(ngram_sets[a]), len(ngram_sets[b])])
        overlap = (
            len(ngram_sets[a] & ngram_sets[b]) if 5 * min_size >= 4 * max_size else 0
        )
        is_exact_duplicate = (
            documents[a][1] is not None and documents[a][1] == documents[b][1]
        )
        if is_exact_duplicate or (
            overlap and 5 * overlap >= 4 * (min_size + max_size - overlap)
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    ids = [doc_id for doc_id, _ in documents]
    cluster_ids = [
        min({ids[n] for n in members} - {None}, default=None) for members in clusters
    ]
    return list(zip(ids, cluster_ids, link_counts, strict=True))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    terms = text.split()
    for position in random.Random(seed).sample(range(len(terms)), num_edits):
        terms[position] = f"edit{seed}"
    return " ".join(terms)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_clusters_match_pairwise_comparison(spark, corpus, documents):
    result = queries.near_duplicate_classes(spark, corpus(documents=documents))
    assert_rows(result, COLUMNS, *compute_expected_clusters(documents))


@pytest.mark.parametrize("task_results", [100, 10**6])
def test_block_splitting_handles_large_clusters_chains_and_shared_passages(
    spark, task_results
):
    base_text = generate_text(0, 200)
    texts = [
        *[base_text] * 100,
        *(apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(150)),
        *(make_numbered_words(start, start + 100) for start in range(0, 480, 6)),
        *(
            f"{generate_text(1, 80)} {generate_text(seed, 25)}"
            for seed in range(10, 110)
        ),
        *(
            f"{generate_text(1, 80)} {generate_text(seed, 27)}"
            for seed in range(10, 50)
        ),
    ]
    documents = list(enumerate(random.Random(0).sample(texts, len(texts))))
    join = JaccardJoin(block_texts=20, task_results=task_results)
    docs = create_df(spark, documents)
    expected = compute_expected_clusters(documents)
    assert_rows(join.classes(docs), COLUMNS, *expected)
    assert_rows(join.representatives(docs), "doc_id", *{row[1:2] for row in expected})


def test_skewed_buckets_of_near_duplicates_or_shared_passages_avoid_tiling(
    spark, monkeypatch
):
    near_duplicates = [
        apply_random_edits(generate_text(0, 400), seed, 1) for seed in range(1500)
    ]
    shared_passage_texts = [
        f"{generate_text(1, 150)} {generate_text(seed, 50)}" for seed in range(10, 1510)
    ]
    original_verified = JaccardJoin._verified
    row_counts = []

    def spy_verified(self, candidates, threshold):
        row_counts.append(candidates.count())
        return original_verified(self, candidates, threshold)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    result = JaccardJoin(block_texts=50).classes(
        create_df(spark, enumerate(near_duplicates + shared_passage_texts))
    )

    assert_rows(
        result, COLUMNS, *((n, 0, 1499) if n < 1500 else (n, n, 0) for n in range(3000))
    )
    assert sum(row_counts) < 3200


def test_threshold_is_inclusive_and_deduplication_keeps_one_row_per_cluster(spark):
    documents = [
        (1, make_numbered_words(0, 13)),
        (2, make_numbered_words(1, 14)),
        (3, make_numbered_words(100, 112)),
        (4, make_numbered_words(101, 113)),
        (None, "Short, text"),
        (6, "short text!"),
        (6, "short text!"),
        (2, "another text under a used id"),
        (7, ""),
        (8, ""),
        (9, None),
        (10, None),
    ]
    join = JaccardJoin()
    docs = create_df(spark, documents)
    expected_matches = [
        (1, 1, 1),
        (2, 1, 1),
        (None, 6, 2),
        (6, 6, 2),
        (6, 6, 2),
        (7, 7, 1),
        (8, 7, 1),
    ]
    assert_rows(
        join.classes(docs),
        COLUMNS,
        *expected_matches,
        *((n, n, 0) for n in (2, 3, 4, 9, 10)),
    )
    expected_representatives = (documents[n] for n in (0, 2, 3, 5, 7, 8, 10, 11))
    assert_rows(join.representatives(docs), "doc_id text", *expected_representatives)


def test_banding_meets_target_recall_at_threshold():
    banding = Banding.for_recall(5, 0.8, 0.999, 160)
    assert (banding.bands, banding.rows) == (23, 6)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.3) < 0.02
    starts = [start + offset for start in range(0, 300_000, 100) for offset in (0, 5)]
    buckets = banding(pa.array([make_numbered_words(n, n + 49) for n in starts]))[
        "buckets"
    ].to_pylist()
    band_matches = np.array(buckets[::2]) == np.array(buckets[1::2])
    assert band_matches.mean() == pytest.approx(0.8**6, abs=0.01)
    assert band_matches.any(axis=1).mean() >= 0.997
    with pytest.raises(ValueError, match="hashes"):
        Banding.for_recall(5, 0.1, 0.999, 10)


def test_overlap_counts_include_rare_and_common_ngrams():
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(generate_text(0, 2500), seed % 50, 30)
            for seed in range(70)
        ),
    ]
    left, right = (
        Terms.words(pa.array(batch)).ngrams(5).distinct()
        for batch in (texts[:30], texts)
    )
    ngram_sets = [ngrams(text) for text in texts]
    assert count_shared_ngrams(left, right).tolist() == [
        [len(a & b) for b in ngram_sets] for a in ngram_sets[:30]
    ]


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(500) + 2
    src = np.r_[chain[1:], chain[:-1]]
    dst = np.r_[chain[:-1], chain[1:]]
    assert label_components(503, src, dst).tolist() == [0, 1, *[2] * 500, 502]
