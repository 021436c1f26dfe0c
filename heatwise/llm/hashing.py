"""Polynomial hashes of byte ranges, computed for whole arrays at once.

With ``S[i]`` the sum of ``value(byte) * B**j`` over positions ``j < i`` (modulo 2**64, B
odd), the range ``[a, b)`` has the hash ``(S[b] - S[a]) * B**-a``, whatever stands around it.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: One random odd value per byte.
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)


@functools.cache
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64."""
    return _powers(base, max(10, int(count - 1).bit_length()))[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class PrefixHash:
    """Prefix sums over one byte array; any range's hash then takes two lookups."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])

    def ranges(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[begin]) * powers(INVERSE, len(self.sums))[begin]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by start."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * powers(INVERSE, len(self.sums))[:count]
