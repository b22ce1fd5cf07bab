"""Hilbert curve positions of points on a grid, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``points`` (integers below 2**bits) on the curve.

    Bits of all coordinates together must fit 63.  From the highest bit down,
    each cell's part of the curve is a turned copy of the whole; the turns are
    undone before the bits are interleaved and read as a Gray code.
    """
    x = points.T.astype(np.int64).copy()
    count = len(x)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(count):
            mirrored = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[axis] ^= swapped
    keys = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(count):
            parity ^= x[axis] >> bit & 1
            keys = keys << 1 | parity
    return keys
