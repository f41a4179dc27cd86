"""Tests that token counts, encoding and decoding match the reference tokenizer libraries."""

import random
import struct
from base64 import b64decode
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coursemart.llm import byte_bpe, queries
from coursemart.llm.byte_bpe import SPLIT_PATTERN, ByteCodec, decode, encode
from coursemart.llm.chunks import MemoCache, vocabulary_file
from coursemart.llm.token_counts import TokenCounter, count_merges, count_tokens
from coursemart.llm.token_files import DocumentEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text
from tests.support import assert_rows, physical_plan

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u0085'.,!-|<>sta1é\u0301日Σ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=20,
)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(name)))


@cache
def ranked(
    name: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_file(name).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def own(kind: type, name: str, *options):
    return kind(vocabulary_file(name), *options)


def test_token_counts_match_reference_tokenizer(spark, corpus, documents):
    expected = []
    for doc_id, text in documents:
        count = len(
            tokenizer("byte_bpe_50k.json").encode(text or "", add_special_tokens=False)
        )
        expected.append((doc_id, len((text or "").encode()), count, count > 512))
    result = queries.token_counts(spark, corpus(documents=documents))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_rows(result, "doc_id n_bytes n_tokens over_limit", *expected)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, documents):
    expected = []
    for doc_id, text in documents:
        ids = ranked().encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    result = queries.encoding_digests(spark, corpus(documents=documents))
    assert_rows(result, "doc_id n_tokens ids_sha256 decoded_sha256", *expected)


@settings(deadline=None, max_examples=150)
@given(TEXTS)
@example(["\n\n", "0", "the end.\n\n", "", "next", "a.", " ", "b"])
def test_matches_reference_tokenizers_on_arbitrary_text(texts):
    batch = pa.array(texts, pa.string())
    counts = own(TokenCounter, "byte_bpe_50k.json")(batch)["n_tokens"]
    assert counts.tolist() == [
        len(tokenizer("byte_bpe_50k.json").encode(text)) for text in texts
    ]

    codec = own(ByteCodec, "byte_bpe_50k.tiktoken")
    ids = codec.encode(batch)
    assert ids.to_pylist() == [ranked().encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    ids_with_eos = [
        [*tokenizer("word_bpe_49k.json").encode(text).ids, 1] for text in texts
    ]
    records = own(DocumentEncoder, "word_bpe_49k.json", 1, True).records(batch)
    assert records == [struct.pack(f"<{len(ids)}H", *ids) for ids in ids_with_eos]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+ \S+|\S+|\n"])
def test_supports_other_vocabularies_and_split_patterns(pattern):
    name = "byte_bpe_multi_50k.tiktoken"
    texts = EDGE_CASE_TEXTS[1:]
    ids = own(ByteCodec, name, pattern).encode(pa.array(texts))
    assert ids.to_pylist() == [
        ranked(name, pattern).encode_ordinary(text) for text in texts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("", {}) == 0
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("baaa", {("a", "a"): 0, ("b", "a"): 1}) == 1


def test_counts_long_pretoken_without_truncation():
    text = "".join(random.Random(0).choices("etaoin", k=300_000))
    count = own(TokenCounter, "byte_bpe_50k.json")(pa.array([text]))["n_tokens"][0]
    assert count == len(tokenizer("byte_bpe_50k.json").encode(text))


def test_encodes_long_pretoken_without_truncation():
    text = "".join(random.Random(0).choices("etaoin", k=60_000))
    ids = own(ByteCodec, "byte_bpe_50k.tiktoken").encode(pa.array([text]))
    assert ids.to_pylist() == [ranked().encode_ordinary(text)]


@pytest.mark.parametrize("fewest", [1, 16, 10**6])
def test_batched_and_individual_merges_produce_same_ids(monkeypatch, fewest):
    monkeypatch.setattr(byte_bpe, "_FEWEST_IN_STEP", fewest)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(0, 2000)]
    ids = ByteCodec(vocabulary_file("byte_bpe_50k.tiktoken")).encode(pa.array(texts))
    assert ids.to_pylist() == [ranked().encode_ordinary(text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(vocabulary_file("word_bpe_49k.json"))


def test_decode_works_as_standalone_operator(spark):
    codec = own(ByteCodec, "byte_bpe_50k.tiktoken")
    encoded_df = encode(create_df(spark, enumerate(EDGE_CASE_TEXTS)), codec)
    expected = [(text, (text or "").encode()) for text in EDGE_CASE_TEXTS]
    assert_rows(decode(encoded_df, codec), "text decoded", *expected)
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<long>"
    )
    assert_rows(decode(invalid_ids_df, codec), "decoded", (b"",), (b"ab",))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT string(unhex('61FF62')) AS text")
    counts_df = count_tokens(docs_df, vocabulary_file("byte_bpe_50k.json"))
    assert_rows(counts_df, "n_tokens", (len(ranked().encode_ordinary("a\ufffdb")),))


def test_filter_on_token_count_evaluates_udf_once_without_shuffle(spark, corpus):
    plan = physical_plan(queries.token_counts(spark, corpus()).filter("over_limit"))
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_full_cache_evicts_infrequent_strings_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings)
        return pa.array(map(len, strings), pa.int32())

    memo = MemoCache(compute_lengths, capacity=200)
    for batch_index in range(5):
        strings = [
            "often",
            "often",
            "",
            *(f"{batch_index}" * size for size in range(1, 30)),
        ]
        assert memo(pa.array(strings, pa.large_string())).to_pylist() == [
            *map(len, strings)
        ]
    memo(pa.array(["0" * 29], pa.large_string()))
    assert (cache_misses.count("often"), cache_misses.count("0" * 29)) == (1, 2)
