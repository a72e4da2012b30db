"""Polynomial hashes of any part of a byte string, from one pass over it."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for ``n`` places at least."""
    if len(_tables[0]) < n:
        size = max(n, 2 * len(_tables[0]), 1 << 16)
        for i, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[i] = np.cumprod(steps)
    return _tables[0], _tables[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RollingHash:
    """Hashes of slices of ``data``; equal slices have equal hashes wherever they stand."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        powers, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * powers[: len(data)], out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every slice of ``size`` bytes, by its start."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self.inverse[:n])
