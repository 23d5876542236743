"""Word n-grams of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class WordHashes(dict):
    """Hash of each word, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order is as good as random."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_hashes(text: str, known: WordHashes) -> np.ndarray:
    """One hash per word; words are runs without ASCII white space, A-Z in lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Distinct ``width``-word n-grams, sorted; a shorter text is one n-gram, an empty one has none."""
    hashes = word_hashes(text or "", known)
    if not len(hashes):
        return hashes
    size = min(width, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for place in range(size):
        total = mixed(total + hashes[place : len(hashes) - size + 1 + place])
    return np.unique(total)
