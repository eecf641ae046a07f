"""Golomb-Rice coding of sorted 64-bit hashes, in numpy."""

from __future__ import annotations

import struct

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Compress sorted unsigned 64-bit ``values``: gaps as a unary quotient and a remainder of fixed width."""
    n = len(values)
    if not n:
        return struct.pack("<IBQ", 0, 0, 0)
    gaps = np.diff(values)
    width = max(0, int(np.log2(max(1.0, float(values[-1] - values[0]) / n))))
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    stops = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if n > 1 else 0, np.uint8)
    unary[stops] = 1
    shifts = np.arange(width, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = struct.pack("<IBQ", n, width, int(values[0]))
    return head + np.packbits(rest).tobytes() + np.packbits(unary).tobytes()


def decode(data: bytes) -> np.ndarray:
    n, width, first = struct.unpack_from("<IBQ", data)
    if not n:
        return np.empty(0, np.uint64)
    at, size = struct.calcsize("<IBQ"), ((n - 1) * width + 7) // 8
    rest = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=(n - 1) * width).reshape(n - 1, width)
    remainders = (rest.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(1, dtype=np.uint64)
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, -1, at + size)))
    quotients = np.diff(np.r_[-1, stops]).astype(np.uint64) - np.uint64(1)
    gaps = (quotients << np.uint64(width)) + remainders
    return np.cumsum(np.r_[np.uint64(first), gaps], dtype=np.uint64)
