"""Word hashes and hashes of runs of words, the same in every process."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTORS = np.random.default_rng(20260302).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the place where it starts."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total += hashes[i:i + n] * _FACTORS[i]
    return mix(total)
