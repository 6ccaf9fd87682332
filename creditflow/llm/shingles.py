"""Words, word shingles and min-hash signatures of one text, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` consecutive word hashes."""
    count = len(hashes) - width + 1
    out = hashes[:count] + np.uint64(width)
    for step in range(1, width):
        out = (out ^ (out >> np.uint64(29))) * MIX + hashes[step:count + step]
    return scramble(out)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, A-Z read as a-z.

    Words are separated by ASCII white space. A text with fewer words than
    `width` is one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(rolling(hash_words(words), min(width, len(words))))


def coordinate_factors(coordinates: int) -> np.ndarray:
    """The odd multipliers that order shingles differently for each coordinate."""
    return scramble(np.arange(1, coordinates + 1, dtype=np.uint64) * MIX) | np.uint64(1)


def signature(shingles: np.ndarray, factors: np.ndarray, step: int = 4096) -> np.ndarray:
    """Smallest scrambled shingle for each coordinate, as signed 32-bit numbers."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), step):
        part = shingles[start:start + step, None] * factors
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
