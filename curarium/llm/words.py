"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curarium.llm.batches import to_binary_array, lengths_to_offsets, to_byte_buffer

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# An odd multiplier derived from the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: The distinct words, as bytes.
        codes: Each word's index in the vocabulary.
        borders: Word offsets. Text ``n`` spans words ``borders[n]`` to ``borders[n + 1] - 1``.
        starts: Each word's start byte offset, relative to the whole batch.
        ends: Each word's end byte offset (exclusive).
    """

    vocabulary: pa.Array
    codes: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> WordBatch:
    """Lowercase ASCII letters and split the texts into non-empty words on the ASCII ``separators``."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def run_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` values along the last axis."""
    num_windows = max(values.shape[-1] - window_size + 1, 0)
    values = values.astype(np.uint64, copy=False)
    hashes = np.full((*values.shape[:-1], num_windows), window_size, np.uint64)
    for offset in range(window_size):
        hashes += values[..., offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
