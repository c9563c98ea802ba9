"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a floating-point style
encoding: 6 bits for the leading-zero count and 10 bits for the mantissa. A register therefore takes 16 bits
instead of MinHash's 64, at the cost of rare random collisions, which the estimator corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from curarium.llm.words import WHITESPACE, run_hashes, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# Number of hash bits compared within a bucket. A double can represent this many exactly.
_RANKED_BITS = 53
# Registers with more leading zeros than this are too rare to affect the expected collision count.
_COLLISION_LEVELS = 24


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, WHITESPACE)
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_hashes = vocabulary_hashes[words.codes]
    shingles = run_hashes(word_hashes, shingle_size)
    hash_sets = []
    for start, stop in pairwise(words.borders.tolist()):
        if stop - start >= shingle_size:
            sorted_hashes = np.sort(shingles[start : stop - shingle_size + 1])
            hash_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            hash_sets.append(run_hashes(word_hashes[start:stop], max(stop - start, 1)))
    return hash_sets


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per sorted hash set. Empty buckets hold ``EMPTY_REGISTER``."""
    hashes = np.concatenate(hash_sets)
    row_offsets = np.repeat(
        np.arange(len(hash_sets)) * BUCKETS, list(map(len, hash_sets))
    )
    register_indices = row_offsets + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    min_positions = np.flatnonzero(np.diff(register_indices, prepend=-1))
    ranked_bits = hashes[min_positions] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _RANKED_BITS
    ) | np.uint64(1)
    fraction, bit_length = np.frexp(ranked_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full(len(hash_sets) * BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[register_indices[min_positions]] = (
        _RANKED_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(similarity: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is below the limit, or else 1."""
    widths = range(1, 17)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) < max_false_negative_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return a hash of each LSH band of ``band_width`` registers, per sketch.

    Short texts leave buckets empty and would all collide on empty bands, so sketches are densified first: each
    empty bucket copies the first non-empty bucket in its own fixed random order (Shrivastava, 2017).
    """
    bucket_ids = np.arange(BUCKETS, dtype=np.uint32)
    random_values = np.frombuffer(
        hashlib.shake_128().digest(4 * BUCKETS * BUCKETS), "<u4"
    )
    ranks = random_values.reshape(BUCKETS, BUCKETS) >> (BUCKET_BITS + 1)
    # Rows are source buckets and columns are targets. Each target picks its minimum entry, whose low bits encode the row.
    priorities = (
        np.where(np.eye(BUCKETS, dtype=bool), 0, ranks + 1).astype(np.uint32)
        << BUCKET_BITS
        | bucket_ids[:, None]
    )
    densified = registers.copy()
    for row in densified:
        if 0 < len(non_empty_buckets := np.flatnonzero(row)) < BUCKETS:
            row[:] = row[priorities[non_empty_buckets].min(axis=0) % BUCKETS]
    num_bands = BUCKETS // band_width
    indexed_registers = (
        densified[:, : num_bands * band_width].astype(np.uint32)
        | bucket_ids[: num_bands * band_width] << 16
    )
    return run_hashes(
        indexed_registers.reshape(len(densified), num_bands, band_width), band_width
    )[..., 0].view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match by chance between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they fall in
    the same quantisation interval, and the intervals halve in width with each additional leading zero.
    """
    load = size / BUCKETS
    other_loads = other_sizes / BUCKETS
    combined_loads = load + other_loads
    level_bounds = 0.5 ** np.arange(_COLLISION_LEVELS + 1)
    level_probabilities = np.diff(
        np.exp(-np.outer(combined_loads, level_bounds)), axis=1
    )
    return (
        BUCKETS
        * load
        * other_loads
        / combined_loads
        * (level_probabilities @ level_bounds[1:])
        / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's estimated Jaccard similarity to each other set, and the buckets used per estimate."""
    non_empty_buckets = np.flatnonzero(registers)
    compared_registers = other_registers[:, non_empty_buckets]
    match_counts = np.count_nonzero(
        compared_registers == registers[non_empty_buckets], axis=1
    )
    union_counts = np.count_nonzero(other_registers, axis=1) + np.count_nonzero(
        compared_registers == EMPTY_REGISTER, axis=1
    )
    return (
        np.maximum(match_counts - expected_collisions(size, other_sizes), 0)
        / union_counts,
        union_counts,
    )
