"""Count BPE tokens by merging with a heap and a linked list, without producing token ids."""

import json
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from coursemart.llm.batches import flatten_lists, sum_segments
from coursemart.llm.chunks import CACHE_SLICE_BYTES, MemoCache, word_chunks
from coursemart.llm.workers import model_column, with_struct_fields


def count_merges(pretoken: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    Symbols form a doubly linked list terminated by an empty sentinel. Merges leave stale pairs in
    the heap, which are skipped when popped. Runs in O(n log n) time.
    """
    get_rank = ranks.get
    symbols = [*pretoken, ""]
    next_idx = list(range(1, len(pretoken) + 2))
    prev_idx = list(range(-1, len(pretoken)))
    pairs = enumerate(map(get_rank, zip(pretoken, pretoken[1:])))
    heap = [(rank, left) for left, rank in pairs if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be counted by their merges"
        )


class TokenCounter:
    """Computes token counts matching the byte-level BPE tokenizer in a `tokenizer.json` file."""

    def __init__(self, tokenizer_file: str | Path) -> None:
        spec = json.loads(Path(tokenizer_file).read_bytes())
        _require_byte_level(spec)
        self._ranks = {
            tuple(merge.split(" ") if isinstance(merge, str) else merge): rank
            for rank, merge in enumerate(spec["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = "|".join(
            rf"\Q{content}\E" for content in reversed(special_tokens)
        )

    def __call__(self, texts: pa.Array) -> dict:
        segments = texts.fill_null("")
        text_offsets = np.arange(len(texts) + 1)
        if self._special:
            segments, text_offsets = flatten_lists(
                pc.split_pattern_regex(segments, self._special)
            )
        chunks, segment_offsets = word_chunks(segments)
        bpe_counts = sum_segments(
            self._memo(chunks).to_numpy(), segment_offsets[text_offsets]
        )
        return {"n_tokens": bpe_counts + np.diff(text_offsets) - 1}

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._count_chunks)

    def _count_chunks(self, chunks: list[str]) -> pa.Array:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        counts = [0] * len(chunks)
        for i, chunk in enumerate(chunks):
            for pretoken, _ in pre_tokenize(chunk):
                counts[i] += len(pretoken) - count_merges(pretoken, self._ranks)
        return pa.array(counts, pa.int32())


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add an `n_tokens` column: each full text's initial symbol count minus its BPE merges.

    Special tokens in the text count as one token each, and none are added. Null and empty texts
    have 0 tokens. Equally ranked pairs merge leftmost first. Rows and their order are preserved,
    including duplicates and null ids, so empty input gives empty output. An existing `n_tokens`
    column is replaced.
    """
    counter = TokenCounter(tokenizer_file)
    counts = model_column(
        docs.sparkSession, counter, "n_tokens long", slice_bytes=CACHE_SLICE_BYTES
    )
    return with_struct_fields(docs, counts)
