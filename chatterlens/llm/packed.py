"""Sorted 64-bit fingerprints as small byte strings, dealt into buckets by value.

A shuffle of one row per fingerprint spends most of its bytes on row headers.  These helpers
let a task send one row per bucket instead: the bucket holds a range of fingerprint values,
so its sorted members lie close together and their differences compress well.
"""

from __future__ import annotations

import numpy as np
import zstandard


def buckets_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """The bucket of each fingerprint: equal ranges of values, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def cuts(sorted_hashes: np.ndarray, n: int) -> np.ndarray:
    """Where each of the n buckets begins in sorted fingerprints, and the end of the last."""
    return np.searchsorted(buckets_of(sorted_hashes, n), np.arange(n + 1, dtype=np.uint64))


def pack(values: np.ndarray) -> bytes:
    """Compress an array with equal bytes of neighbouring values side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(dtype)


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress sorted 64-bit values by their differences."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)
