"""Vectorized hashes of a text's words and word windows."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multipliers have inverses modulo 2**64, which the window hashes rely on.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    factors = np.full(n, base % (1 << 64), dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def window_hashes(hashes: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, from the words' hashes.

    Each is the polynomial of its words' hashes; ``which`` picks one of two
    independent multipliers.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    base = MULTIPLIERS[which]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(base, len(hashes)), dtype=np.uint64)])
    return (sums[width:] - sums[:n]) * _powers(pow(base, -1, 1 << 64), n)
