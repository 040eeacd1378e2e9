"""Hashes of words and byte strings for whole batches of texts at once.

The texts of an Arrow column lie one after the other in memory.  With
``sums[i]`` the sum of ``code[byte] * base**k`` over the bytes ``k`` before
``i``, all modulo 2**64, the hash of any stretch of bytes is a difference of
two sums divided by a power of ``base``, so equal stretches have equal hashes
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Texts are worked on in groups of about this many bytes, which fit the processor's cache.
GROUP_BYTES = 1 << 20


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(base: int, count: int) -> np.ndarray:
    return _powers(base, max(2 * GROUP_BYTES, 1 << count.bit_length()))[:count]


@cache
def byte_codes(ignore_case: bool) -> np.ndarray:
    """A fixed random number for each byte; with ``ignore_case`` A-Z have those of a-z."""
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if ignore_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts as ``(first row, bytes, offsets)``; a null text is empty.

    Text ``i`` of a group is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class StretchHashes:
    """Hashes of any stretches of one group of bytes."""

    def __init__(self, data: np.ndarray, ignore_case: bool = False):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(byte_codes(ignore_case)[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(_INVERSE, len(self.sums))[starts])

    def every(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each place on."""
        count = len(self.sums) - length
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[length:] - self.sums[:count]) * powers(_INVERSE, len(self.sums))[:count])
