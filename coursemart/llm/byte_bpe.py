"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge."""

from base64 import b64decode
from collections.abc import Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from coursemart.llm.batches import (
    Bytes,
    to_list_array,
    flatten_lists,
    concat_lists,
    lengths_to_offsets,
)
from coursemart.llm.chunks import CACHE_SLICE_BYTES, MemoCache, whole_texts, word_chunks
from coursemart.llm.workers import model_column, with_struct_fields

# Standard pre-tokenization into pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for the rank of an unmergeable pair and the id at a position vacated by a merge.
_NO_TOKEN = 2**31 - 1
_POSITION_BITS = 32
_LEAVES_PER_BATCH = 1 << 17

# With fewer active pieces than this, a vectorized step is slower than a scalar loop.
_FEWEST_IN_STEP = 16


class PairRanks:
    """Merge ranks of adjacent token pairs. Call with arrays, or use `by_key` for a single pair."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = sorted(
            (ranks[token[:split_at]] << _POSITION_BITS | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs.append((_NO_TOKEN << _POSITION_BITS | _NO_TOKEN, _NO_TOKEN))
        self._keys, self._ranks = np.array(pairs).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _POSITION_BITS | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_TOKEN)

    @cached_property
    def by_key(self) -> dict[int, int]:
        """Ranks keyed by packed pair: left token id in the high bits, right in the low bits."""
        return dict(zip(self._keys.tolist(), self._ranks.tolist(), strict=True))


class SegmentTrees:
    """One min segment tree per piece, over the ranks of the pairs starting at each byte position.

    Each node packs a rank with its position in the low bits, so the root is the leftmost minimum.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        self._width = width = ranks.shape[1]
        self._levels = np.arange(width.bit_length())[:, None]
        self._nodes = nodes = np.empty((len(ranks), 2 * width), np.int64)
        nodes[:, width:] = ranks << _POSITION_BITS | np.arange(width)
        while width > 1:
            children = nodes[:, width : 2 * width]
            nodes[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2

    def lowest(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each selected tree."""
        return np.divmod(self._nodes[tree_indices, 1], 1 << _POSITION_BITS)

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Set one leaf per selected tree and update its ancestors.

        Ancestors take the cumulative minimum of the leaf and the siblings along its path.
        """
        path = tree_indices * (2 * self._width) + (
            (positions + self._width) >> self._levels
        )
        nodes = self._nodes.ravel()
        leaves = ranks << _POSITION_BITS | positions
        nodes[path] = np.minimum.accumulate(
            np.concatenate([leaves[None], nodes[path[:-1] ^ 1]])
        )

    def nodes_of(self, tree_index: int) -> memoryview:
        """Return a view of one tree's nodes. The root is 1, and node n has children 2n and 2n + 1."""
        return self._nodes[tree_index].data


def _apply_remaining_merges(
    nodes: memoryview,
    ids: memoryview,
    next_pos: memoryview,
    prev_pos: memoryview,
    ranks: dict,
) -> None:
    """Apply one piece's remaining merges in place. Tree updates stop at the first unchanged node."""
    width = len(nodes) // 2
    while True:
        merged_id, left = divmod(nodes[1], 1 << _POSITION_BITS)
        if merged_id == _NO_TOKEN:
            return
        predecessor = prev_pos[left]
        right = next_pos[left]
        successor = next_pos[right]
        ids[left], ids[right] = merged_id, _NO_TOKEN
        next_pos[left], prev_pos[successor] = successor, left
        for position in (right, max(predecessor, 0), left):
            rank = ranks.get(
                ids[position] << _POSITION_BITS | ids[next_pos[position]], _NO_TOKEN
            )
            node = width + position
            min_value = rank << _POSITION_BITS | position
            while node and nodes[node] != min_value:
                nodes[node] = min_value
                if (sibling := nodes[node ^ 1]) < min_value:
                    min_value = sibling
                node >>= 1


def merge_pieces(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply all BPE merges to each row of byte ids. Padding and vacated positions hold `_NO_TOKEN`.

    Each vectorized step applies one merge per active row and updates three leaves: the two of the
    merged pair and that of the preceding token. The last few rows, such as a single very long
    piece, are finished sequentially. The row width must be a power of two.
    """
    n_rows, width = ids.shape
    # The extra column is a sentinel both after a row's last symbol and, as -1, before its first.
    ids = np.pad(ids, [(0, 0), (0, 1)], constant_values=_NO_TOKEN)
    next_pos = np.tile(np.arange(1, width + 2), (n_rows, 1))
    prev_pos = next_pos - 2
    trees = SegmentTrees(pair_ranks(ids[:, :-1], ids[:, 1:]))
    rows = np.arange(n_rows)
    while True:
        merged_ids, left = trees.lowest(rows)
        is_active = merged_ids != _NO_TOKEN
        rows = rows[is_active]
        merged_ids = merged_ids[is_active]
        left = left[is_active]
        if len(rows) < _FEWEST_IN_STEP:
            for row in rows:
                row_buffers = ids[row].data, next_pos[row].data, prev_pos[row].data
                _apply_remaining_merges(
                    trees.nodes_of(row), *row_buffers, pair_ranks.by_key
                )
            return ids[:, :-1]
        predecessor = prev_pos[rows, left]
        right = next_pos[rows, left]
        successor = next_pos[rows, right]
        ids[rows, left], ids[rows, right] = merged_ids, _NO_TOKEN
        next_pos[rows, left], prev_pos[rows, successor] = successor, left
        changed_positions = np.array([np.maximum(predecessor, 0), left, right])
        ranks = pair_ranks(
            ids[rows, changed_positions], ids[rows, next_pos[rows, changed_positions]]
        )
        for positions, new_ranks in zip(changed_positions, ranks):
            trees.update(rows, positions, new_ranks)


class ByteCodec:
    """Byte-level BPE codec loaded from a file of `base64 rank` lines. Ranks serve as token ids."""

    def __init__(self, ranks_file: str | Path, pattern: str = SPLIT_PATTERN) -> None:
        fields = Path(ranks_file).read_bytes().split()
        ranks = dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = pattern
        self._rank_of = PairRanks(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunk_fn = word_chunks if self._pattern == SPLIT_PATTERN else whole_texts
        chunks, text_offsets = chunk_fn(texts)
        return concat_lists(self._memo(chunks), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        values, offsets = flatten_lists(ids)
        in_range = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, len(self._tokens))
        )
        tokens = Bytes.of(self._tokens.take(pc.if_else(in_range, values, None)))
        return Bytes(tokens.data, tokens.offsets[offsets]).to_arrow(pa.binary())

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        pre_tokenize = Split(
            Regex(self._pattern), "removed", invert=True
        ).pre_tokenize_str
        pieces, chunk_offsets = [], [0]
        for chunk in chunks:
            pieces += [piece for piece, _ in pre_tokenize(chunk)]
            chunk_offsets.append(len(pieces))
        return concat_lists(
            self._encode_pieces(pa.array(pieces, pa.large_binary())), chunk_offsets
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        content = Bytes.of(pieces)
        starts = content.offsets[:-1]
        lengths = np.diff(content.offsets)
        ids = np.full(len(content.data), _NO_TOKEN, np.int32)
        # Pieces already in the vocabulary need no merging.
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        tree_heights = np.where(
            ids[starts] == _NO_TOKEN, np.ceil(np.log2(lengths)), 0
        ).astype(int)
        for height in np.unique(tree_heights[tree_heights > 0]).tolist():
            piece_indices = np.flatnonzero(tree_heights == height)
            positions = np.arange(1 << height)
            batch_size = max(_LEAVES_PER_BATCH >> height, 1)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                in_bounds = positions < lengths[batch, None]
                byte_indices = (starts[batch, None] + positions)[in_bounds]
                padded_ids = np.full(in_bounds.shape, _NO_TOKEN)
                padded_ids[in_bounds] = self._byte_ids[content.data[byte_indices]]
                ids[byte_indices] = merge_pieces(padded_ids, self._rank_of)[in_bounds]
        is_token = ids != _NO_TOKEN
        return to_list_array(
            ids[is_token], lengths_to_offsets(is_token)[content.offsets]
        )


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of ids into one binary value of little-endian unsigned 32-bit integers."""
    values, offsets = flatten_lists(ids)
    return Bytes(values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets).to_arrow(
        pa.binary()
    )


def _encode_batch(
    codec: ByteCodec, packed: bool, decoded: bool, texts: pa.Array
) -> dict:
    ids = codec.encode(texts)
    fields = {
        "token_ids": pack_ids(ids) if packed else ids,
        "n_tokens": ids.value_lengths().cast(pa.int64()),
    }
    return fields | _decode_batch(codec, ids) if decoded else fields


def _decode_batch(codec: ByteCodec, ids: pa.ListArray) -> dict:
    return {"decoded": codec.decode(ids)}


def encode(
    docs: DataFrame, codec: ByteCodec, *, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full text. Special tokens are treated as plain text.

    The ids are an array, or the binary format of `pack_ids` if `packed` is set. If `decoded` is
    set, the same pass also adds the column produced by `decode`.

    Null and empty texts produce no ids. Rank ties are broken by merging the leftmost pair first,
    and a piece of n bytes takes O(n log n) time. Rows are preserved in order, including duplicates
    and null ids, so empty input gives empty output. Existing columns with these names are replaced.
    """
    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if decoded else ""
    model = partial(_encode_batch, codec, packed, decoded)
    result = model_column(
        docs.sparkSession, model, schema, slice_bytes=CACHE_SLICE_BYTES
    )
    return with_struct_fields(docs, result)


def decode(df: DataFrame, codec: ByteCodec, ids: str = "token_ids") -> DataFrame:
    """Decode the `ids` array column into a binary `decoded` column, replacing any existing one.

    Null arrays, null ids and out-of-vocabulary ids produce no bytes.
    """
    model = partial(_decode_batch, codec)
    return with_struct_fields(
        df, model_column(df.sparkSession, model, "decoded binary", col(ids))
    )
