"""Word and shingle hashing shared by the text operators (NumPy, inside Spark tasks)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

_CACHE_WORDS = 500_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Maximal runs of anything but ASCII white space; NULL has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordHashes(dict):
    """Word -> 64-bit hash, the same in every process; remembers a bounded number of words."""

    def __missing__(self, word: bytes | str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHE_WORDS:
            self[word] = value
        return value

    def of(self, words: Iterable[bytes | str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that low and high bits are usable as randomness."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` words; a shorter text is one window, no words are none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.zeros(count, np.uint64)
    for start in range(width):
        out = (out + hashes[start : start + count]) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return mix(out)
