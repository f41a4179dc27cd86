"""Tests that each corpus pipeline stage filters out only the expected documents."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.support import assert_rows, collect_multiset

CLEAN_DOCS = [(1000 + n, generate_text(n + 10, 120), "xx") for n in range(20)]
LOW_QUALITY_DOCS = [
    (2000 + n, generate_text(n + 50, 80).upper().replace(" ", "!! "), "xx")
    for n in range(10)
]
LABELS = [
    (doc_id, int(doc_id < 2000))
    for doc_id, *_ in CLEAN_DOCS[:12] + LOW_QUALITY_DOCS[:5]
]
BENCHMARK = [(1, generate_text(100, 30))]


def test_encodes_only_clean_deduplicated_documents(spark, corpus):
    rejected_docs = [
        (1, "12345 !!!", "xx"),
        (2, None, None),
        (3000, CLEAN_DOCS[0][1], "xx"),
        (3001, f"{CLEAN_DOCS[1][1]} and more", "xx"),
        CLEAN_DOCS[2],
        (3002, f"{generate_text(101, 200)} {BENCHMARK[0][1]}", "xx"),
    ]
    low_overlap_doc = (4000, f"{generate_text(102, 700)} {BENCHMARK[0][1]}", None)
    documents = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *rejected_docs, low_overlap_doc]
    result = run(spark, corpus(documents=documents, labels=LABELS, benchmark=BENCHMARK))
    assert_rows(
        result.selectExpr("doc_id", "lossless AND n_tokens = size(token_ids)"),
        "*",
        *((doc_id, True) for doc_id, *_ in [*CLEAN_DOCS, low_overlap_doc]),
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_cases_without_modifying_retained_rows(
    spark, corpus, name, stage
):
    source_dir = corpus(
        documents=[*CLEAN_DOCS, *LOW_QUALITY_DOCS, *make_edge_case_documents()],
        labels=LABELS,
        benchmark=BENCHMARK,
    )
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    result = stage(spark, docs_df, source_dir)
    if name == "byte_bpe":
        assert collect_multiset(
            result.filter("lossless"), "doc_id"
        ) == collect_multiset(docs_df, "doc_id")
        return
    input_rows = collect_multiset(docs_df)
    output_rows = collect_multiset(result)
    assert result.dtypes == docs_df.dtypes and not output_rows - input_rows
    dropped_ids = [row[0] for row in (input_rows - output_rows).elements()]
    if name == "quality":
        assert {0, 1, *(row[0] for row in LOW_QUALITY_DOCS)} <= set(dropped_ids)
        assert not {None, -7, 2**40, *(row[0] for row in CLEAN_DOCS)} & set(dropped_ids)
    else:
        no_letter_ids = range(5)
        unknown_language_ids = [9, 10, 11, 13, 14, 15]
        expected = {
            "language_id": [*no_letter_ids, *unknown_language_ids],
            "near_duplicates": [6, 99],
        }
        assert sorted(dropped_ids) == expected.get(name, [])


def test_empty_tables_produce_empty_result(spark, corpus):
    assert run(spark, corpus()).count() == 0
