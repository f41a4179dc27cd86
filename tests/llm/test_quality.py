"""Tests for nearest-neighbour voting and quality prediction on held-out documents."""

from zlib import crc32

import numpy as np
import pytest

from coursemart.llm import queries
from coursemart.llm.quality import QualityModel
from tests.llm.corpus import (
    create_df,
    read_generated_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_multiset

HIGH_QUALITY_DOCS = [(1000 + n, generate_text(n, 80)) for n in range(20)]
LOW_QUALITY_DOCS = [
    (2000 + n, generate_text(n, 80).upper().replace(" ", "!! ")) for n in range(20, 30)
]
LABELS = [
    (doc_id, int(doc_id < 2000)) for doc_id, _ in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
]


def held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, corpus):
    documents = read_generated_rows("documents", "doc_id", "text")
    labels = dict(read_generated_rows("labels", "doc_id", "quality"))
    result = collect_multiset(
        queries.quality_scores(
            spark, corpus(documents=documents, labels=labels.items())
        )
    )
    assert {(row[0], row[1]) for row in result} == {
        (n, held_out(n)) for n, _ in documents
    }
    for label in (0, 1):
        predictions = [
            predicted
            for n, is_held_out, _, predicted in result
            if is_held_out and labels.get(n) == label
        ]
        assert np.mean(np.equal(predictions, label)) > 0.9
    flipped = [(n, label ^ held_out(n)) for n, label in labels.items()]
    assert (
        collect_multiset(
            queries.quality_scores(spark, corpus(documents=documents, labels=flipped))
        )
        == result
    )


def test_handles_edge_case_documents_and_labels(spark, corpus):
    documents = [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, *make_edge_case_documents()]
    labels = [
        *LABELS,
        *LABELS,
        (1000, 0),
        (None, 1),
        (1, None),
        (99, 1),
        (-7, 1),
        (555, 0),
    ]
    rows = queries.quality_scores(
        spark, corpus(documents=documents, labels=labels)
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in documents]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert scores[0] == scores[1] == 0
    assert scores[2**40] > 0.5 and scores[None] > 0.5 and scores[2025] < 0.5


def test_scores_are_neutral_without_labels(spark, corpus):
    assert queries.quality_scores(spark, corpus(labels=LABELS)).count() == 0
    result = queries.quality_scores(spark, corpus(documents=[(1, "text"), (2, None)]))
    assert_rows(result, "score predicted", (0.5, 1), (0.5, 1))


def test_training_sample_is_capped_and_deduplicated(spark):
    docs_df = create_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    labels_df = create_df(spark, LABELS, "labels")
    assert len(QualityModel.fit(docs_df, labels_df, max_examples=7).examples) == 7
    duplicates_df = create_df(spark, [(doc_id, "the same") for doc_id, _ in LABELS])
    assert QualityModel.fit(duplicates_df, labels_df).labels.tolist() == pytest.approx(
        [2 / 3]
    )


def test_votes_are_weighted_by_similarity_and_include_ties():
    examples = np.array([[1, 0], [0.8, 0.6], [0.8, -0.6], [0.6, 0.8]])
    model = QualityModel(np.empty(0), examples, np.array([0, 1, 1, 1]), neighbours=2)
    tied_weight = 2 * 0.8**16
    assert model.vote(np.array([[1, 0], [-1, 0]])) == pytest.approx(
        [tied_weight / (1 + tied_weight), 0]
    )
