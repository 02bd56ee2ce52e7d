"""NumPy array hashing for use inside tasks. The resulting random numbers depend on a key, not on processing order."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 that makes correlated inputs look independent."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def random_streams(keys: np.ndarray, count: int) -> np.ndarray:
    """Return a row of ``count`` pseudorandom 64-bit integers for each uint64 key."""
    return mix64(keys[:, None] + GOLDEN * np.arange(1, count + 1, dtype=np.uint64))
