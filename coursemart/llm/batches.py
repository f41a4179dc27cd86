"""Vectorized text operations on flattened Arrow batches, avoiding per-word Python loops."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Working memory is dozens of times the input size, so tasks process text in slices of this size.
SLICE_BYTES = 2 << 20

# Minimum size counted per value, which caps the number of rows in a slice.
_ROW_BYTES = 1024
_C_LIBRARY = ctypes.CDLL(None) if sys.platform == "linux" else None


def release_memory() -> None:
    """Release unused memory to the OS so the executor can use it while the worker is idle."""
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):
        _C_LIBRARY.malloc_trim(0)


def build_translation_table(
    translate: Callable[[str], str], beyond_ascii: str | None = None
) -> bytes:
    """Build a `bytes.translate` table by applying `translate` to each ASCII character.

    Non-ASCII bytes map to `beyond_ascii` if given, and are otherwise unchanged.
    """
    non_ascii_table = (
        beyond_ascii.encode() * 128 if beyond_ascii else bytes(range(128, 256))
    )
    return (
        "".join(translate(chr(code)) for code in range(128)).encode() + non_ascii_table
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup array that is true at the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


_WORD_BYTES = build_translation_table(
    lambda char: char.lower() if char.isalnum() else " "
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and their list offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each segment defined by `offsets` into a single list."""
    values, value_offsets = flatten_lists(lists)
    return to_list_array(values, value_offsets[offsets])


def slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_size` bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(
        length_fn(values).fill_null(0).to_numpy().clip(_ROW_BYTES)
    )[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // target_size, prepend=-1)).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class Bytes:
    """Byte strings in a contiguous buffer: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Bytes":
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary())
        strings = strings.fill_null(b"") if strings.null_count else strings
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(content, offsets - offsets[0])

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        """Convert to an Arrow array of the given string or binary type."""
        large_type = (
            pa.large_string()
            if data_type in (pa.string(), pa.large_string())
            else pa.large_binary()
        )
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(large_type, len(self.offsets) - 1, buffers).cast(
            data_type
        )

    def translate(self, table: bytes) -> "Bytes":
        """Map each byte through a translation table."""
        return Bytes(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def squeeze(self, byte_values: bytes) -> "Bytes":
        """Collapse consecutive repeats of any byte in `byte_values` to a single byte."""
        repeat_indices = np.flatnonzero(self.data[1:] == self.data[:-1]) + 1
        keep_mask = np.ones(len(self.data) + 1, bool)
        keep_mask[repeat_indices] = ~build_byte_mask(byte_values)[
            self.data[repeat_indices]
        ]
        keep_mask[self.offsets] = True
        keep_indices = np.flatnonzero(keep_mask[:-1])
        return Bytes(
            self.data[keep_indices], np.searchsorted(keep_indices, self.offsets)
        )


def _split(texts: Bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the token dictionary, token indices and per-text offsets."""
    tokens, offsets = flatten_lists(
        pc.ascii_split_whitespace(texts.to_arrow(pa.large_string()))
    )
    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        lengths_to_offsets(is_nonempty)[offsets],
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings))


@dataclass(frozen=True)
class Terms:
    """64-bit term hashes for a batch of texts: text `i` has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Terms":
        """Hash each word (a run of ASCII alphanumeric or non-ASCII characters), lowercasing A-Z."""
        return cls.between_spaces(Bytes.of(texts).translate(_WORD_BYTES))

    @classmethod
    def words_and_stems(cls, texts: pa.Array, stem_lengths: Sequence[int]) -> "Terms":
        """Hash each word followed by its stems, which are prefixes of the given byte lengths."""
        vocabulary, indices, offsets = _split(Bytes.of(texts).translate(_WORD_BYTES))
        hash_columns = [_hash_strings(vocabulary)]
        for length in stem_lengths:
            stems = pc.binary_slice(vocabulary, 0, length).dictionary_encode()
            hash_columns.append(
                _hash_strings(stems.dictionary)[stems.indices.to_numpy()]
                + np.uint64(length)
            )
        return cls(
            np.column_stack(hash_columns)[indices].ravel(), offsets * len(hash_columns)
        )

    @classmethod
    def between_spaces(cls, texts: Bytes) -> "Terms":
        """Hash each whitespace-delimited token."""
        vocabulary, indices, offsets = _split(texts)
        return cls(_hash_strings(vocabulary)[indices], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each term belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def ngrams(self, n: int) -> "Terms":
        """Return hashed n-grams. A non-empty text with fewer than `n` terms yields one hash."""
        ends = np.repeat(self.offsets[1:], self.counts)
        remaining = ends - np.arange(len(self.hashes))
        hashes = self.hashes
        for shift in range(1, n):
            hashes = mix_hashes(hashes) + np.where(
                remaining > shift, np.roll(self.hashes, -shift), 0
            )
        keep_mask = remaining >= n
        keep_mask[self.offsets[:-1][self.counts > 0]] = True
        return Terms(
            mix_hashes(hashes[keep_mask]), lengths_to_offsets(keep_mask)[self.offsets]
        )

    def doubled(self) -> np.ndarray:
        """Return a mask of terms that equal the previous term in the same text."""
        is_repeat = np.zeros(len(self.hashes) + 1, bool)
        is_repeat[1:-1] = self.hashes[1:] == self.hashes[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]

    def ordered(self) -> "Terms":
        """Return each text's term hashes in ascending order."""
        hashes = self.hashes.copy()
        for segment in np.split(hashes, self.offsets[1:-1]):
            segment.sort()
        return Terms(hashes, self.offsets)

    def distinct(self) -> "Terms":
        """Return each text's deduplicated term hashes in ascending order."""
        sorted_terms = self.ordered()
        is_first = ~sorted_terms.doubled()
        return Terms(
            sorted_terms.hashes[is_first], lengths_to_offsets(is_first)[self.offsets]
        )
