"""Vectors rounded down to whole numbers, packed tightly for shuffles and matrix products."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WIDTHS = (np.int8, np.int16, np.int32, np.int64)
#: Larger entries are held at this size, so that sums of them stay whole numbers.
LARGEST = 1 << 40


def round_down(vector, factor: int) -> np.ndarray | None:
    """``floor(factor * x)`` of every entry; None for a missing or empty vector and one with NULL or non-finite entries."""
    if vector is None or not len(vector):
        return None
    exact = np.array(vector, np.float64)
    if not np.isfinite(exact).all():
        return None
    return np.clip(np.floor(factor * exact), -LARGEST, LARGEST).astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds all of them; equal vectors give equal bytes."""
    low, high = values.min(), values.max()
    return values.astype(next(w for w in WIDTHS if np.iinfo(w).min <= low and high <= np.iinfo(w).max)).tobytes()


def unpack(packed: Iterable[bytes], size: int) -> np.ndarray:
    """The matrix of packed vectors of ``size`` entries, one in each row."""
    packed = list(packed)
    rows = np.empty((len(packed), size), np.int64)
    widths = np.fromiter(map(len, packed), np.int64, len(packed)) // size
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        joined = b"".join(packed[i] for i in chosen)
        rows[chosen] = np.frombuffer(joined, f"<i{width}").reshape(-1, size)
    return rows
