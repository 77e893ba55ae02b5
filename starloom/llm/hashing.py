"""Vectorised 64-bit hashes of byte spans, used inside Arrow tasks.

A span's hash depends on its bytes alone, so equal spans of different
documents, tasks and runs have equal hashes.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers in which every bit of the input matters."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit code for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


class SpanHasher:
    """Hashes any spans of one byte string after a single pass over it."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(SpanHasher._powers) <= n:
            size = max(1 << 16, 2 * n)
            for name, factor in (("_powers", FACTOR), ("_inverses", INVERSE)):
                row = np.full(size, factor, np.uint64)
                row[0] = 1
                setattr(SpanHasher, name, np.cumprod(row))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * self._powers[:n], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ``size``-byte strings of a byte array; ``size`` is a power of two."""
    h, factor, width = BYTE_CODES[data], FACTOR, 1
    while width < size:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    return mix(h)
