"""Vectorised hashing of the words of many texts at once.

The functions work on the UTF-8 buffer of an Arrow string column, so a task
handles a whole batch with a few numpy passes instead of a Python loop over
words. A word's hash is a polynomial in its bytes (A-Z count as a-z) modulo
2^64; memory stays within a few times `CHUNK` bytes plus eight bytes a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (two multiply and shift rounds)."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U)
    out[0] = 1
    return np.multiply.accumulate(out)


POWER = powers(BASE, CHUNK + 1)
INVERSE = powers(pow(BASE, -1, 1 << 64), CHUNK + 1)
BYTE_VALUE = mix(np.arange(1, 257, dtype=U))
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LINE_BREAK = np.zeros(256, dtype=bool)
LINE_BREAK[10] = True
# Everything in ASCII but letters and digits; bytes of other alphabets belong to words.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], text: int, size: int = 8 * CHUNK) -> Iterator[pa.RecordBatch]:
    """Batches with about `size` bytes of text in column number `text`, or one longer text, which bounds memory."""
    for batch in batches:
        _, offsets = buffers(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def next_cut(data: np.ndarray, offsets: np.ndarray, low: int, separator: np.ndarray) -> int:
    """The furthest word boundary within CHUNK bytes after `low`, or 0 if a single word is longer."""
    high = low + CHUNK
    if high >= len(data):
        return len(data)
    row = offsets[np.searchsorted(offsets, high, side="right") - 1]
    found = np.flatnonzero(separator[data[low:high]])
    cut = max(int(row), low + int(found[-1]) + 1 if len(found) else 0)
    return cut if cut > low else 0


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the number of its first word (one more at the end)."""
    hashes, places, low = [np.zeros(0, U)], [np.zeros(0, np.int64)], 0
    while low < len(data):
        high = next_cut(data, offsets, low, separator)
        if not high:  # one word longer than a chunk
            end = int(offsets[np.searchsorted(offsets, low, side="right")])
            stops = np.flatnonzero(separator[data[low:end]])
            high = low + int(stops[0]) if len(stops) else end
            digest = hashlib.blake2b(data[low:high].tobytes().lower(), digest_size=8).digest()
            hashes.append(np.frombuffer(digest, U))
            places.append(np.array([low]))
            low = high
            continue
        part = data[low:high]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = ~separator[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        first, last = np.searchsorted(offsets, (low, high))
        edge[offsets[first:last] - low] = True
        edge[-1] = True
        starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        sums = np.zeros(len(part) + 1, dtype=U)
        np.cumsum(BYTE_VALUE[part] * POWER[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * INVERSE[starts] + (ends - starts).astype(U)))
        places.append(starts + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, dtype=U)
    for j in range(size):
        out = (out ^ words[j:j + n]) * U(0xD6E8FEB86659FD93)
        out ^= out >> U(32)
    return out


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its `size`-word shingles.

    A text with fewer words is one shingle, its whole word sequence; a null,
    an empty text or one of white space alone has none.
    """
    words, first = word_hashes(*buffers(column))
    runs = sequence_hashes(words, size)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        else:
            yield sequence_hashes(words[start:end], end - start) if end > start else np.zeros(0, U)
