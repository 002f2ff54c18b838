"""Word shingles of whole texts as hashed sets, and their min-hash signatures.

Plain numpy helpers that run inside Spark tasks, one document at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
_CHUNK = 2048  # shingles hashed at once, so very long texts need no more memory
_RNG = np.random.default_rng(20240229)
_WORD_FACTORS = _RNG.integers(0, 2**63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    A text of one to four words has one shingle, the whole sequence. A text
    without words has none.
    """
    words = lower_words(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = word_hashes(words)
    width = min(SHINGLE_WORDS, len(h))
    n = len(h) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for j in range(width):
        total += h[j : j + n] * _WORD_FACTORS[j]
    return np.unique(_mix(total))


class MinHasher:
    """Minima of ``size`` hash functions over a shingle set."""

    def __init__(self, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.factor = rng.integers(0, 2**31, size=size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = rng.integers(0, 2**32, size=size, dtype=np.uint32)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        best = np.full(len(self.factor), np.iinfo(np.uint32).max, dtype=np.uint32)
        for i in range(0, len(x), _CHUNK):
            np.minimum(best, (x[i : i + _CHUNK] * self.factor + self.shift).min(axis=0), out=best)
        return best
