"""Window hashes are equal for equal windows, also across blocks, and differ otherwise."""

from __future__ import annotations

import numpy as np

from fundscope.llm import rolling


def test_equal_windows_have_equal_hashes():
    rng = np.random.default_rng(0)
    part = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    values = rng.integers(0, 1 << 63, 2 * rolling.BLOCK + 99).astype(np.uint64)
    places = [0, 77, rolling.BLOCK - 20, 2 * rolling.BLOCK + 40]
    for place in places:
        values[place:place + 50] = part
    hashes = rolling.window_hashes(values, 50)
    assert len(hashes) == len(values) - 49 and len(set(hashes[places].tolist())) == 1
    assert len(np.unique(hashes)) == len(hashes) - len(places) + 1
    assert len(rolling.window_hashes(values[:3], 4)) == 0
