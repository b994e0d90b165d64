"""64-bit hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np

#: A word: a run of characters that are not ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Word hashes that a task remembers; beyond that it forgets them all and starts again.
REMEMBERED = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hashes of words, alike in every process; a word that comes again is looked up."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the others."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive values, in order."""
    count = len(values) - length + 1
    h = np.zeros(max(0, count), dtype=np.uint64)
    for k in range(length if count > 0 else 0):
        h = mixed(h * _ODD + values[k : k + count])
    return h


def shingle_set(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """The distinct hashes of all runs of ``length`` words, ascending; fewer words are one run."""
    if len(word_hashes) == 0:
        return np.empty(0, dtype=np.uint64)
    return np.unique(run_hashes(word_hashes, min(length, len(word_hashes))))
