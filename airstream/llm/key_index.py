"""Minimal perfect hash index: distinct 64-bit keys to the places 0 to n - 1.

Keys fall into a bit array by hash; those alone in their bit set it and are done,
the others go on to a next, smaller array. A key's place is the number of set bits
before its own, so the index takes a few bits a key and a lookup looks at one or two
bits on average, whatever the number of keys. A stored fingerprint tells a key of
the index from others.
"""

from __future__ import annotations

import numpy as np

from airstream.llm.textbytes import U, mix

BITS_PER_KEY = 2
NOT_FOUND = -1


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ U(0x5851F42D4C957F2D)) >> U(32)).astype(np.uint32)


def bit_of(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + U((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % U(size)).astype(np.int64)


class KeyIndex:
    """`sizes` are the bit arrays' lengths, `words` the arrays themselves in 64-bit words."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, marks: np.ndarray):
        self.sizes, self.words, self.marks = sizes, words, marks
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyIndex:
        """The index of distinct keys (uint64)."""
        sizes, words, left = [], [np.zeros(0, U)], keys
        while len(left):
            size = -(-BITS_PER_KEY * len(left) // 64) * 64
            at = bit_of(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(U))
            sizes.append(size)
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate(words), np.zeros(len(keys), np.uint32))
        index.marks[index.slots(keys)] = fingerprints(keys)
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Places of keys; a key that is not of the index may get any place or NOT_FOUND."""
        places, left, base = np.full(len(keys), NOT_FOUND, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            if not len(left):
                break
            bit = bit_of(keys[left], level, size) + base
            word, within = self.words[bit >> 6], (bit & 63).astype(U)
            hit = (word >> within & U(1)).astype(bool)
            below = np.bitwise_count(word & ((U(1) << within) - U(1)))
            places[left[hit]] = (self.before[bit >> 6] + below)[hit]
            left, base = left[~hit], base + size
        return places

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of keys, NOT_FOUND for those whose fingerprint is not the stored one."""
        places = self.slots(keys)
        if not len(self.marks):
            return places
        return np.where((places >= 0) & (self.marks[places] == fingerprints(keys)), places, NOT_FOUND)
