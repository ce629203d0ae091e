"""Words, shingles and their hashes, for the operators that compare texts.

A word is a run of letters, digits and characters beyond ASCII, in lower case,
so copies that differ in case, punctuation or line breaks have equal words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

# Every ASCII byte that is neither a letter nor a digit becomes a space.
SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
LONGEST_KEY = 64
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Recent(dict):
    """Results of a function, keeping those used lately in bounded memory.

    When `limit` results are held, they become the old half and a new half
    starts, so at most twice that many are kept and frequent keys survive.
    Results of long keys are not kept.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.old = make, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_KEY:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for a null text."""
    return (text or "").lower().encode("utf-8").translate(SPACED).split()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    found = words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all inputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= FACTOR
        out += hashes[k:k + n]
    return mixed(out)
