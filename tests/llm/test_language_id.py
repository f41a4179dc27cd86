"""Tests for cross-parsing phrase counts and language identification on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from coursemart.llm import queries
from coursemart.llm.language_id import (
    TextBlocks,
    CrossParser,
    LanguageModel,
    filter_by_language_score,
)
from tests.llm.corpus import (
    create_df,
    read_generated_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_multiset, physical_plan

SYLLABLES = {"north": "sk rn fj øl th gr av", "south": "ma ña lo ri ca do ci"}
LABELLED_DOCS = [
    (1000 + 2 * n + lang_index, generate_text(n, 100, syllables), lang)
    for lang_index, (lang, syllables) in enumerate(SYLLABLES.items())
    for n in range(10)
]


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


def count_greedy_phrases(reference: str, text: str) -> int:
    phrase_count, phrase = 0, None
    for char in text:
        can_extend = phrase is not None and phrase + char in reference
        phrase_count, phrase = (
            (phrase_count, phrase + char) if can_extend else (phrase_count + 1, char)
        )
    return phrase_count


@settings(deadline=None)
@given(
    st.builds(
        str.__mul__,
        st.text("abc", min_size=1, max_size=60),
        st.sampled_from([1, 3, 200]),
    ),
    st.lists(
        st.builds(str.__mul__, st.text("aaabbcd", max_size=60), st.integers(1, 300))
    ),
)
@example("abcab" * 3, ["abcab" * 500, "", "d" * 256, "ab" * 256])
def test_phrase_counts_match_naive_greedy_parse(reference, texts):
    phrase_counts = CrossParser(reference.encode()).phrases(
        TextBlocks([text.encode() for text in texts])
    )
    assert phrase_counts.tolist() == [
        count_greedy_phrases(reference, text) for text in texts
    ]


def test_identifies_held_out_documents_without_label_leakage(spark, corpus):
    documents = read_generated_rows("documents", "doc_id", "text", "lang")
    result = collect_multiset(
        queries.document_languages(spark, corpus(documents=documents))
    )
    true_langs = {doc_id: lang for doc_id, _, lang in documents}
    assert {(row[0], row[1]) for row in result} == {
        (n, held_out(n)) for n in true_langs
    }
    assert (
        np.mean(
            [lang == true_langs[n] for n, is_held_out, lang, _ in result if is_held_out]
        )
        > 0.98
    )
    masked = [
        (n, text, "hidden" if held_out(n) else lang) for n, text, lang in documents
    ]
    assert (
        collect_multiset(
            queries.document_languages(spark, corpus(documents=masked[::-1]))
        )
        == result
    )


def test_handles_edge_case_documents(spark, corpus):
    documents = [*LABELLED_DOCS, *make_edge_case_documents()]
    result = queries.document_languages(spark, corpus(documents=documents))
    assert_rows(
        result.selectExpr(
            "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0.5 AND 1"
        ),
        "*",
        *(
            (doc_id, held_out(doc_id), not has_letters, has_letters)
            for doc_id, text, *_ in documents
            for has_letters in [any(map(str.isalpha, text or ""))]
        ),
    )


def test_language_is_undetermined_without_training_examples(spark, corpus):
    assert queries.document_languages(spark, corpus()).count() == 0
    result = queries.document_languages(
        spark, corpus(documents=[(1, "text"), (2, "12", "xx")])
    )
    assert_rows(result, "lang_pred score", ("und", 0.0), ("und", 0.0))


def test_prediction_uses_full_text_and_ignores_case(spark):
    model = LanguageModel.fit(create_df(spark, LABELLED_DOCS))
    text = f"{generate_text(50, 2000, SYLLABLES['north'])} {generate_text(51, 6000, SYLLABLES['south']).upper()}"
    assert model(pa.array([text]))["lang_pred"].to_pylist() == ["south"]


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    model = LanguageModel({"b": "same bbb", "a": "same aaa"})
    tied = model(pa.array(["same"]))
    assert (tied["lang_pred"].to_pylist(), tied["score"].to_pylist()) == (["a"], [0.5])
    assert_rows(
        filter_by_language_score(create_df(spark, [(1, "same"), (2, "bbb")]), model),
        "doc_id",
        (2,),
    )


def test_unseen_scripts_are_filtered_out(spark):
    model = LanguageModel(
        {"long": generate_text(1, 900), "short": generate_text(2, 300)}
    )
    texts = [
        "日本語のテキスト" * 50,
        "это совсем другой язык " * 50,
        "q" * 500,
        generate_text(3, 40),
        "K",
    ]
    predicted = model(pa.array(texts))
    assert min(predicted["score"].to_pylist()) > 0.5
    assert [fit > 0.1 for fit in predicted["fit"].to_pylist()] == [False] * 3 + [
        True
    ] * 2
    filtered_df = filter_by_language_score(create_df(spark, enumerate(texts)), model)
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert_rows(filtered_df, "doc_id", (3,), (4,))


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        LanguageModel.fit(create_df(spark, LABELLED_DOCS), max_languages=1)
