"""Hashes of all windows of an array, by one running sum."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # any odd number with well-mixed bits
BLOCK = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS = _powers(BASE, BLOCK)
INVERSES = _powers(pow(BASE, -1, 1 << 64), BLOCK)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` consecutive values (themselves hashes); equal windows have equal hashes.

    Long arrays are hashed block by block.
    """
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(count, np.uint64)
    step = BLOCK - width
    for start in range(0, count, step):
        part = values[start:start + step + width - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * POWERS[:len(part)], dtype=np.uint64)])
        found = (sums[width:] - sums[:-width]) * INVERSES[:len(part) - width + 1]
        out[start:start + len(found)] = found
    return out
