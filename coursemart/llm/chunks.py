"""Text chunking and memoization to avoid tokenizing the same word repeatedly."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursemart.llm.batches import Bytes

# MemoCache rehashes its keys on every call, so models that use it get larger slices.
CACHE_SLICE_BYTES = 6 << 20

_ENTRY_OVERHEAD = 32
_BLANK, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = {
    _BLANK: b" \t\n\r",
    # UTF-8 lead bytes of non-whitespace characters. C2 and E1-E3 can also start whitespace.
    _VISIBLE: bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
    _LETTER: string.ascii_letters.encode(),
    _STOP: b'!"#$%&()*+,-./:;?@',
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag, byte_values in _BYTE_CLASSES.items() if byte in byte_values)
    for byte in range(256)
)


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def word_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks and return the chunks and per-text offsets.

    Boundaries fall before the last whitespace character preceding a word, and between a letter and
    punctuation. Standard pre-tokenization patterns split at these positions regardless of context,
    so the chunks can be tokenized independently.
    """
    content = Bytes.of(texts)
    byte_classes = content.translate(_BYTE_CLASS_TABLE).data
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[:-2] = np.logical_and(
        byte_classes[:-1] & _BLANK, byte_classes[1:] & _VISIBLE
    )
    # Trailing whitespace must not be treated as preceding the next text's first word.
    is_boundary[content.offsets - 1] = False
    is_boundary[1:-1] |= np.logical_and(
        byte_classes[:-1] & _LETTER, byte_classes[1:] & _STOP
    )
    is_boundary[content.offsets] = True
    starts = np.flatnonzero(is_boundary)
    chunks = Bytes(content.data, starts).to_arrow(pa.large_string())
    return chunks, np.searchsorted(starts, content.offsets)


def whole_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return one chunk per text in `word_chunks` format, for tokenizers whose pieces may span words."""
    return Bytes.of(texts).to_arrow(pa.large_string()), np.arange(len(texts) + 1)


class MemoCache:
    """Memoizes an expensive string function, calling it only on distinct uncached strings.

    The most frequently used keys, relative to their size, are retained up to `capacity` bytes.
    Eviction does not affect results.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 20 << 20
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._keys = pa.array([], pa.large_string())
        self._values = compute([])
        self._uses = np.zeros(0, np.int64)

    def __call__(self, strings: pa.Array) -> pa.Array:
        n_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, strings]).dictionary_encode()
        keys = encoded.dictionary
        indices = encoded.indices[n_cached:]
        new_values = self._compute(
            keys[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        values = pa.concat_arrays([self._values, new_values])
        access_counts = np.bincount(indices.to_numpy(), minlength=len(keys))
        access_counts[:n_cached] += self._uses
        self._remember(keys, values, access_counts)
        return values.take(indices)

    def _remember(
        self, keys: pa.Array, values: pa.Array, access_counts: np.ndarray
    ) -> None:
        sizes = pc.binary_length(keys).to_numpy() + _ENTRY_OVERHEAD
        if sizes.sum() > self._capacity:
            priority_order = np.argsort(sizes / access_counts, kind="stable")
            keep_indices = priority_order[
                np.cumsum(sizes[priority_order]) <= self._capacity
            ]
            keys = keys.take(keep_indices)
            values = values.take(keep_indices)
            access_counts = access_counts[keep_indices]
        self._keys, self._values, self._uses = keys, values, access_counts
