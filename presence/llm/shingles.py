"""Words of a text as hashes, and hashes of runs of words."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from presence.llm.common import Recent

TERM = re.compile(r"[^\W_]+")


class WordHashes:
    """Hashes of words in lower case; remembers those seen lately."""

    def __init__(self) -> None:
        self.table = Recent(lambda word: xxhash.xxh64_intdigest(word.lower()))

    def of(self, text: str) -> np.ndarray:
        words = TERM.findall(text)
        return np.fromiter(map(self.table.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words (given by their hashes)."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for i in range(size):
        found = (found ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found
