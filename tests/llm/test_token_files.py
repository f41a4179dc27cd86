"""Tests for token file round trips, partial reads and corruption detection."""

import struct
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from coursemart.llm import queries
from coursemart.llm.chunks import vocabulary_file
from coursemart.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from coursemart.llm.token_files import (
    DocumentEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import create_df, generate_text
from tests.support import assert_rows, overridden

RECORDS = [b"first" * 50, b"", b"third"]
TEXTS = {doc_id: generate_text(doc_id, 20) for doc_id in range(60, 0, -2)}


def test_documents_are_stored_in_id_order(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(str(vocabulary_file("word_bpe_49k.json")))
    expected = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids))))
    result = queries.token_file_checksums(spark, corpus(documents=documents[::-1]))
    assert_rows(result, "doc_id n_tokens ids_crc32", *expected)
    rows = sorted(
        result.collect(), key=lambda row: (row.doc_id is None, row.doc_id, row.start)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_stay_aligned_when_tokenizer_splits_a_word(name):
    texts = [
        generate_text(0, 300),
        "İstanbul J\u030cal it's 42",
        generate_text(1, 300),
        "",
        "İİ\nİİ",
    ]
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    records = DocumentEncoder(vocabulary_file(name), 1, by_word=True).records(
        pa.array(texts)
    )
    assert records == [struct.pack(f"<{len(ids)}H", *ids) for ids in expected]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write a dataset of many small shards using whole-text tokenization and return its path."""
    dataset_dir = tmp_path_factory.mktemp("tokens") / "déjà vu"
    encoder = DocumentEncoder(vocabulary_file("byte_bpe_50k.json"), end_id=70_000)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        write_token_files(
            create_df(spark, TEXTS.items()), str(dataset_dir), encoder, shard_tokens=10
        )
    return dataset_dir


def test_read_by_id_returns_tokens_and_global_offsets(spark, stored):
    tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    ids = {
        doc_id: [*tokenizer.encode(text).ids, 70_000] for doc_id, text in TEXTS.items()
    }
    rows = read_token_files(spark, str(stored), [2, 3, 34, 36, 60, 999]).collect()
    assert len(list(stored.glob("shards/*.zst"))) >= 15
    assert {row.doc_id: row.token_ids for row in rows} == {
        n: ids[n] for n in (2, 34, 36, 60)
    }
    for row in rows:
        assert row.start == sum(len(ids[n]) for n in ids if n < row.doc_id)
    assert read_token_files(spark, str(stored), []).count() == 0


def test_duplicate_rows_are_distributed_across_tasks(spark, tmp_path):
    docs_df = spark.range(4000, numPartitions=8).selectExpr(
        "greatest(id, 3000) doc_id", "'a' text"
    )
    encoder = DocumentEncoder(vocabulary_file("byte_bpe_50k.json"), end_id=0)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs_df, str(tmp_path), encoder)
    shards = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert max(shard.n_docs for shard in shards) <= 1500
    rows = sorted(
        read_token_files(spark, str(tmp_path)).select("start", "doc_id").collect()
    )
    assert rows == [(2 * n, max(n, 3000)) for n in range(4000)]


def test_ignores_orphaned_shard_from_failed_task(spark, stored):
    (stored / "shards" / "tokens-000000-0000-lost.zst").write_bytes(b"half a shard")
    assert read_token_files(spark, str(stored)).count() == len(TEXTS)


def test_write_fails_if_dataset_exists(spark, stored):
    encoder = DocumentEncoder(vocabulary_file("byte_bpe_50k.json"), end_id=0)
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, []), str(stored), encoder)


@pytest.fixture
def content():
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream)
    writer.extend(RECORDS)
    writer.finish(b"about")
    return stream.getvalue().to_pybytes()


def test_file_is_readable_by_standard_zstd_decompressor(content):
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert zstd_reader.readall() == b"".join(RECORDS)
    reader = FrameReader(pa.BufferReader(content))
    assert (reader.read(0, 3), reader.metadata) == (RECORDS, b"about")


def test_corruption_fails_only_the_affected_frame(content):
    # Simulate corruption by replacing bytes directly; a record this short is stored uncompressed.
    reader = FrameReader(pa.BufferReader(content.replace(b"third", b"thirD")))
    assert reader.read(0, 2) == RECORDS[:2]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(2, 3)


@pytest.mark.parametrize("kept", [0, 5, -1])
def test_rejects_truncated_file(content, kept):
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(pa.BufferReader(content[:kept]))
