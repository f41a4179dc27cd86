"""Store token ids in seekable Zstandard shards that support random access by document.

A dataset is a folder with `shards/`, whose files hold one frame per document in ascending `doc_id`
order, and `manifest/`, a Parquet table that lists the shards. Each task attempt uses unique file
names, and the manifest is written last, so orphaned files from a lost executor are never read.
"""

from collections.abc import Collection, Iterator
from functools import cached_property, partial
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from coursemart.functions.columns import floor_div, or_zero
from coursemart.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    release_memory,
    sum_segments,
    slices,
)
from coursemart.llm.byte_bpe import pack_ids
from coursemart.llm.chunks import CACHE_SLICE_BYTES, MemoCache, whole_texts, word_chunks
from coursemart.llm.seekable import FrameReader, FrameWriter
from coursemart.llm.workers import ship_package
from coursemart.operators.running import with_preceding
from coursemart.session import get_shuffle_partitions
from coursemart.sources.files import Location
from coursemart.sources.scratch import staged

_SHARD_FIELDS = "file string, task long, number long, first_id long, last_id long, n_docs long, n_tokens long"
_SHARD_SCHEMA = pa.schema(
    (name, pa.string() if dtype == "string" else pa.int64())
    for name, dtype in map(str.split, _SHARD_FIELDS.split(","))
)
_CHUNKS_PER_CALL = 256
_WORDS_PER_LINE = 64


class _ChunkEncoder:
    """Tokenizes text chunks individually or joined into lines; both produce the same ids."""

    def __init__(self, tokenizer_json: str, id_dtype: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._id_type = id_dtype
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[[*vocab.values()]] = [
                token.endswith(suffix) for token in vocab
            ]

    def one_by_one(self, chunks: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return to_list_array(np.array(ids, self._id_type), offsets)

    def in_lines(self, chunks: list[str]) -> pa.ListArray:
        """Encode alphabetic words joined into lines, then split the ids at end-of-word tokens.

        Per-text overhead dominates the cost of short texts. A line has more end-of-word tokens than
        words only if the tokenizer split a word; that line's words are then encoded individually,
        like all other chunks.
        """
        if not self._ends_word.any():
            return self.one_by_one(chunks)
        texts = np.array(chunks, object)
        word_idx = np.flatnonzero(
            [chunk.lstrip(" \t\n\r").isalpha() for chunk in chunks]
        )
        lines = np.split(
            texts[word_idx], range(_WORDS_PER_LINE, len(word_idx), _WORDS_PER_LINE)
        )
        encoded = self.one_by_one([*map(" ".join, lines)])
        sizes = [*map(len, lines)]
        ids, offsets = flatten_lists(encoded)
        valid = sum_segments(self._ends_word[ids.to_numpy()], offsets) == sizes
        ids = encoded.filter(valid).flatten().to_numpy()
        done_idx = word_idx[np.repeat(valid, sizes)]
        word_tokens = to_list_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )
        fallback_idx = np.delete(np.arange(len(chunks)), done_idx)
        combined = pa.concat_arrays(
            [word_tokens, self.one_by_one(texts[fallback_idx].tolist())]
        )
        return combined.take(np.argsort(np.concatenate([done_idx, fallback_idx])))


class DocumentEncoder:
    """Encodes texts with a `tokenizer.json` file, adds no special tokens, and appends `end_id`.

    `by_word` tokenizes each distinct word only once, which is many times faster. Use it only if
    the tokenizer always splits on whitespace and at boundaries between letters and punctuation.
    """

    def __init__(
        self, tokenizer_file: str | Path, end_id: int, by_word: bool = False
    ) -> None:
        self._spec = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._cut = word_chunks if by_word else whole_texts
        max_id = max(end_id, *Tokenizer.from_str(self._spec).get_vocab().values())
        self.id_bytes = 2 if max_id < 1 << 16 else 4

    def records(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian unsigned integers of `id_bytes` bytes."""
        chunks, text_offsets = self._cut(texts)
        ids, chunk_offsets = flatten_lists(self._memo(chunks))
        content = ids.to_numpy().tobytes()
        eos = self._end_id.to_bytes(self.id_bytes, "little")
        byte_offsets = (chunk_offsets[text_offsets] * self.id_bytes).tolist()
        return [
            content[start:stop] + eos
            for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]

    @cached_property
    def _memo(self) -> MemoCache:
        encoder = _ChunkEncoder(self._spec, f"<u{self.id_bytes}")
        return MemoCache(
            encoder.in_lines if self._cut is word_chunks else encoder.one_by_one
        )


class _ShardWriter:
    """Writes one shard file. Its metadata is the token id width, then all non-null document ids."""

    def __init__(self, folder: str, number: int, id_bytes: int) -> None:
        partition_id = TaskContext.get().partitionId()
        name = f"tokens-{partition_id:06}-{number:04}-{uuid4().hex}.zst"
        file_system, path = FileSystem.from_uri(folder)
        self._frames = FrameWriter(
            file_system.open_output_stream(f"{path}/{name}", None)
        )
        self._place = {"file": name, "task": partition_id, "number": number}
        self._id_bytes = id_bytes
        self._doc_ids: list[pa.Array] = []
        self.n_tokens = 0

    def extend(self, doc_ids: pa.Array, records: list[bytes]) -> None:
        self._frames.extend(records)
        # Copy the ids, because a slice would keep the whole batch and its texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self.n_tokens += sum(map(len, records)) // self._id_bytes

    def finish(self) -> pa.RecordBatch:
        doc_ids = pa.concat_arrays(self._doc_ids)
        valid_ids = doc_ids.drop_null().to_numpy().astype("<i8")
        self._frames.finish(bytes([self._id_bytes]) + valid_ids.tobytes())
        bounds = (
            {"first_id": valid_ids[0], "last_id": valid_ids[-1]}
            if len(valid_ids)
            else {}
        )
        entry = (
            self._place | bounds | {"n_docs": len(doc_ids), "n_tokens": self.n_tokens}
        )
        return pa.RecordBatch.from_pylist([entry], _SHARD_SCHEMA)


def _write_shards(
    encoder: Broadcast,
    folder: str,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    writer, shard_number = None, 0
    for batch in batches:
        for rows in slices(batch["text"], CACHE_SLICE_BYTES):
            writer = writer or _ShardWriter(
                folder, shard_number, encoder.value.id_bytes
            )
            writer.extend(
                batch["doc_id"][rows], encoder.value.records(batch["text"][rows])
            )
            if writer.n_tokens >= shard_tokens:
                yield writer.finish()
                writer, shard_number = None, shard_number + 1
        release_memory()
    if writer:
        yield writer.finish()


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    *,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each full text into a new dataset. Shards roll over soon after `shard_tokens`.

    A null or empty text encodes to just the end id. Null ids sort last, rows with the same id are
    ordered by a hash of their text, and duplicate rows are kept. An empty input produces a dataset
    with no shards. Other columns are ignored. The folder must not already contain a dataset, and
    PyArrow must be able to open its file system on the executors.
    """
    spark = docs.sparkSession
    shards, manifest = (
        Location(spark, folder) / name for name in ("shards", "manifest")
    )
    if (manifest / "_SUCCESS").exists():
        raise FileExistsError(f"{folder} already holds token files")
    shards.create_folder()
    ship_package(spark)
    sort_keys = [asc_nulls_last("doc_id"), col("text_hash")]
    encoder_bc = spark.sparkContext.broadcast(encoder)
    written_shards = (
        docs.select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        # Duplicates can be in any order, so salt by source partition to spread them across tasks.
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shards, encoder_bc, shards.full_uri(), shard_tokens),
            _SHARD_FIELDS,
        )
    )
    with staged(written_shards) as entries:
        manifest_df = with_preceding(
            entries,
            keys=[],
            slices=[floor_div("task", 4096)],
            order=["task", "number"],
            aggregates={"start": (F.sum, "n_tokens")},
        )
        manifest_df.withColumn("start", or_zero("start")).write.parquet(manifest.uri)


def _coalesce_frame_ranges(
    frames: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Group adjacent frames into ranges small enough to read and return as one batch."""
    breaks = (np.diff(frames) > 1) | (np.diff(offsets[frames] // SLICE_BYTES) > 0)
    runs = np.split(frames, np.flatnonzero(breaks) + 1)
    return ((run[0], run[-1] + 1) for run in runs if len(run))


def _read_shard(
    reader: FrameReader, shard_offset: int, wanted: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    id_bytes = reader.metadata[0]
    ids = np.frombuffer(reader.metadata[1:], "<i8")
    doc_ids = pa.concat_arrays(
        [pa.array(ids), pa.nulls(len(reader.sizes) - len(ids), "i8")]
    )
    offsets = lengths_to_offsets(reader.sizes // id_bytes)
    frames = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(ids, wanted))
    )
    for start, stop in _coalesce_frame_ranges(frames, offsets):
        values = np.frombuffer(b"".join(reader.read(start, stop)), f"<u{id_bytes}")
        tokens = to_list_array(
            values.astype(np.int32), offsets[start : stop + 1] - offsets[start]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": shard_offset + offsets[start:stop],
                "n_tokens": np.diff(offsets[start : stop + 1]),
                "token_ids": pack_ids(tokens) if packed else tokens,
            }
        )


def _read_shards(
    folder: str,
    wanted: np.ndarray | None,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for batch in batches:
        for shard in batch.to_pylist():
            with file_system.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _read_shard(
                    FrameReader(file), shard["start"], wanted, packed
                )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `token_ids` for all documents, or only `doc_ids`.

    `start` is the document's token offset in the dataset. Only the requested frames are fetched and
    decompressed, and a checksum mismatch fails the read. Unknown document ids are ignored. Token
    ids are returned as an array, or as little-endian unsigned 32-bit integers if `packed` is set.
    """
    ship_package(spark)
    location, wanted = Location(spark, folder), None
    shards = spark.read.parquet((location / "manifest").uri)
    if doc_ids is not None:
        wanted = np.array(sorted(doc_ids), np.int64)
        first, last = col("first_id"), col("last_id")
        shards = shards.filter(
            exists(lit(wanted), lambda doc_id: doc_id.between(first, last))
        )
    token_ids_type = "binary" if packed else "array<int>"
    return (
        shards.select("file", "start")
        .repartitionByRange(get_shuffle_partitions(spark), "start")
        .mapInArrow(
            partial(_read_shards, (location / "shards").full_uri(), wanted, packed),
            f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}",
        )
    )
