"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that each bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words, as sorted hashes.

    Words are what ASCII white space separates, with A-Z in lower case. Fewer
    words form one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    mixed = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = scramble(mixed + hashes[i:len(hashes) - length + 1 + i])
    return np.unique(mixed)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of hashes that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0
