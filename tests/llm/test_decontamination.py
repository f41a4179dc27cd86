"""Test contamination detection and the positional index against a brute-force scan."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from coursemart.llm import positional_index, queries
from coursemart.llm.decontamination import find_contamination
from coursemart.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    read_generated_rows,
    generate_text,
    words,
)
from tests.support import assert_rows, overridden

COLUMNS = "doc_id n_words n_hit n_items items_sha256 contaminated"


def compute_expected_contamination(
    documents: list[tuple], benchmark: list[tuple]
) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        terms = words(text)
        for start in range(max(len(terms) - 12, 1) if terms else 0):
            items_by_ngram[tuple(terms[start : start + 13])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in items_by_ngram}
    rows = []
    for doc_id, text in documents:
        terms = words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(terms) - size + 1):
                if matches := items_by_ngram.get(tuple(terms[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids.update(
                        str(item_id) for item_id in matches if item_id is not None
                    )
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(terms)
        rows.append(
            (
                doc_id,
                len(terms),
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    return rows


def test_overlap_matches_brute_force_scan(spark, corpus, documents):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 95),
        (None, generate_text(2, 15)),
        (9, generate_text(4, 9)),
        (9, generate_text(4, 9)),
    ]
    benchmark = [
        *read_generated_rows("benchmark", "item_id", "text"),
        *edge_cases,
        (100, generate_text(0, 40)),
    ]
    result = queries.benchmark_overlap(
        spark, corpus(documents=documents, benchmark=benchmark)
    )
    assert_rows(result, COLUMNS, *compute_expected_contamination(documents, benchmark))


def test_empty_benchmark_has_no_matches(spark, corpus):
    documents = [(1, "some words"), (2, None)]
    result = queries.benchmark_overlap(spark, corpus(documents=documents))
    assert_rows(result, COLUMNS, *compute_expected_contamination(documents, []))


def test_ngram_and_contamination_threshold_boundaries(spark):
    item = [f"w{i}" for i in range(15)]
    texts = [
        item[:12],
        item[:13] + ["x"] * 247,
        item[:13] + ["x"] * 248,
        ["x", *item, "x", *item[1:14]],
        item[:6] + ["x"] + item[6:],
        ["Écho", "ÉCHO", "écho"],
    ]
    docs = create_df(spark, enumerate(", ".join(text) for text in texts))
    benchmark = create_df(
        spark, [(10, " ".join(item).upper()), (9, "Écho")], "benchmark"
    )
    rows = sorted(find_contamination(docs, benchmark).collect())
    assert [(row.n_hit, row.contaminated, row.spans, row.item_ids) for row in rows] == [
        (0, False, [], []),
        (13, True, [(0, 13)], ["10"]),
        (13, False, [(0, 13)], ["10"]),
        (28, True, [(1, 16), (17, 30)], ["10"]),
        (0, False, [], []),
        (2, True, [(0, 2)], ["9"]),
    ]


@pytest.mark.parametrize("slack, broadcast", [(0, True), (0, False), (2, True)])
def test_phrase_and_proximity_search_with_high_frequency_terms(
    spark, tmp_path, monkeypatch, slack, broadcast
):
    rng = random.Random(slack)
    texts = [rng.choices("aaabbc", k=rng.randrange(40)) for _ in range(30)]
    phrases = [rng.choices("abc", k=size) for size in range(7) for _ in range(4)] + [
        ["a", "z"]
    ]
    expected = [
        (doc_id, phrase_id, start)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(text))
        if phrase[:1] == [text[start]]
        and all(
            term in text[start + n : start + n + slack + 1]
            for n, term in enumerate(phrase)
        )
    ]
    if not broadcast:
        monkeypatch.setattr(positional_index, "BROADCAST_BYTES", 0)
    index_path = str(tmp_path / "index")
    PositionalIndex.build(create_df(spark, enumerate(map(" ".join, texts))), index_path)
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = PositionalIndex(spark, index_path).search(phrases_df, slack)
        assert_rows(result, "doc.doc_id phrase_id start", *expected)
