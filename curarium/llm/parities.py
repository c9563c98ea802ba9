"""A lower bound on the symmetric difference of two sets, from a few bits per element (Sandes et al., "Bitmap Filter").

Each element toggles one bit, so two bitmaps can differ only at bits hit by an element of exactly one set.
This prunes most pairs just below the threshold, which an estimate cannot rule out, with no false negatives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS_PER_MEMBER = 4


def build_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a set's parity bitmap. Its size is a power of two, so a longer bitmap can be XOR-folded to a shorter one."""
    num_bits = max(1 << (BITS_PER_MEMBER * len(hashes)).bit_length(), 256)
    return np.packbits(
        np.bincount((hashes % num_bits).astype(np.intp), minlength=num_bits) & 1
    ).tobytes()


class ParityBitmap(NamedTuple):
    """A set's parity bitmap as an integer, together with its length in bits."""

    count: int
    bits: int

    @classmethod
    def of(cls, data: bytes) -> ParityBitmap:
        """Deserialize the output of :func:`build_parity_bitmap`."""
        return cls(8 * len(data), int.from_bytes(data))

    def least_difference(self, other: ParityBitmap) -> int:
        """Return a lower bound on the size of the two sets' symmetric difference."""
        shorter, (num_bits, bits) = sorted([self, other])
        while num_bits > shorter.count:
            num_bits //= 2
            bits = bits >> num_bits ^ bits & ((1 << num_bits) - 1)
        return (bits ^ shorter.bits).bit_count()
