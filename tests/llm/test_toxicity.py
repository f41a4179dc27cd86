"""Tests for classifier chain training and toxicity prediction on held-out documents."""

import numpy as np
import pytest

from coursemart.llm import queries
from coursemart.llm.toxicity import (
    ClassifierChain,
    fit_classifier_chain,
    fit_logistic,
    score_toxicity,
)
from tests.llm.corpus import (
    create_df,
    read_generated_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, get_dataset_path

# The abusive phrases are synthetic test data.
ENDINGS = ["you idiot", "I will hurt them", "", "", "", ""]
TEXTS = [(1000 + n, f"{generate_text(n, 30)} {ENDINGS[n % 6]}") for n in range(240)]


def test_held_out_recall_and_false_positive_rate(spark):
    labels = dict(read_generated_rows("labels", "doc_id", "toxic", size="sf0.1"))
    rows = (
        queries.toxicity_scores(spark, get_dataset_path("sf0.1"))
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.toxic for row in rows if labels.get(row.doc_id) == 1]) > 0.85
    assert np.mean([row.toxic for row in rows if labels.get(row.doc_id) == 0]) < 0.01


def test_handles_edge_case_documents_and_labels(spark, corpus):
    long_docs = [(3000, f"{generate_text(7, 100_000)} you IDIOT!")]
    documents = [*TEXTS, *make_edge_case_documents(), *long_docs]
    labels = [(doc_id, None, int(n % 6 < 2)) for n, (doc_id, _) in enumerate(TEXTS)]
    labels += [*labels[:9], (None, 1, 1), (5, 1, None), (0, 1, 0), (99, 1, 0)]
    rows = queries.toxicity_scores(
        spark, corpus(documents=documents, labels=labels)
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in documents]
    toxic_ids = {doc_id for doc_id, _, label in labels if label and doc_id}
    assert {row.doc_id for row in rows if row.toxic} == {*toxic_ids, 3000}
    by_id = {row.doc_id: row for row in rows}
    assert by_id[0].score == by_id[1].score == 0
    assert by_id[1000].p_insult > 0.5 > by_id[1000].p_threat
    assert by_id[1001].p_threat > 0.5 > by_id[1001].p_insult


def test_flags_nothing_without_labels(spark, corpus):
    assert queries.toxicity_scores(spark, corpus()).count() == 0
    result = queries.toxicity_scores(
        spark, corpus(documents=[(1, "you idiot"), (2, None)])
    )
    assert_rows(result, "score toxic", (0.5, False), (0.0, False))


def test_categories_can_be_labelled_directly(spark):
    rows = [
        (1000 + n, n % 6 == 0, n % 6 == 1 if n < 200 else None, n % 6 < 2)
        for n in range(240)
    ]
    labels_df = spark.createDataFrame(
        rows, "doc_id long, rude boolean, menace boolean, bad boolean"
    )
    chain = ClassifierChain.fit(
        create_df(spark, TEXTS), labels_df, ["rude", "menace", "bad"]
    )
    scored_df = score_toxicity(
        create_df(spark, enumerate([*ENDINGS[:2], "kalo"])), chain
    )
    flags_df = scored_df.selectExpr(
        "doc_id", "p_rude > 0.5", "p_menace > 0.5", "p_bad > 0.5"
    )
    expected = [
        (0, True, False, True),
        (1, False, True, True),
        (2, False, False, False),
    ]
    assert_rows(flags_df, "*", *expected)


def test_logistic_fit_converges_to_known_optimum():
    features = [(np.arange(4000), np.ones(4000)), (np.arange(2000), np.ones(2000))]
    labels = np.concatenate(
        [np.arange(2000) % 4 > 0, np.arange(2000) % 10 == 0]
    ).astype(float)
    _, probabilities = fit_logistic(features, labels, penalty=0.01)
    assert probabilities[[0, -1]] == pytest.approx([0.75, 0.1], abs=0.002)


def test_chain_weights_are_fit_on_out_of_fold_predictions():
    labels = np.tile(np.arange(300) // 3 % 2, (2, 1)).T.astype(float)
    toxic_indices = np.flatnonzero(labels[:, 0])

    def fit_chain_weight(groups: list[np.ndarray]) -> float:
        features = [(rows, np.ones(len(rows))) for rows in groups]
        return fit_classifier_chain(features, labels, folds=3, penalty=0.1)[1][-1]

    assert fit_chain_weight(np.split(toxic_indices, 25)) > 5
    assert abs(fit_chain_weight(np.split(toxic_indices, 150))) < 0.5
