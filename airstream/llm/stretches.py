"""Token ids of many texts at once: each distinct stretch of text is encoded once.

Byte-level tokenisers cut a text into pieces before they merge bytes, and no piece
runs on from a visible character into white space, or from a letter or digit into
punctuation. A text can therefore be cut there, and the ids of the stretches follow each other as those
of the whole text would. Stretches repeat a great deal (mostly a space and a word),
so finding the distinct ones with Arrow leaves little to encode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from airstream.llm.textbytes import WHITE_SPACE, buffers

AT_ONCE = 2 << 20        # bytes of text that are looked at together
REMEMBERED = 250_000     # distinct stretches that a task remembers before it starts afresh
REMEMBERED_BYTES = 64    # longer stretches are not remembered

# 1 white space, 2 punctuation, 3 letters and digits, all in ASCII; 0 everything else.
KIND = np.array([1 if WHITE_SPACE[i] else 0 if i < 33 or i > 126 else 3 if chr(i).isalnum() else 2 for i in range(256)], np.uint8)

Encode = Callable[[list[bytes]], list[bytes]]


def cuts(data: np.ndarray) -> np.ndarray:
    """For each byte, whether every tokeniser piece ends before it.

    That is so where ASCII white space follows a visible character, and where ASCII
    punctuation follows an ASCII letter or digit. A byte above 127 counts as visible
    only in a two-byte character from U+00C0 on, since there is white space among
    the other characters.
    """
    kind = KIND[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (kind[1:] == 1) & (kind[:-1] > 1) | (kind[1:] == 2) & (kind[:-1] == 3)
    cut[2:] |= (kind[2:] == 1) & (data[1:-1] >= 128) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return cut


def spans(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Start bytes and the stretches' bounds of parts of `data`, a few MB each if the text allows a cut."""
    low = 0
    while low < len(data):
        size = AT_ONCE
        while True:
            high = min(low + size, len(data))
            cut = np.append(cuts(data[low:high]), high == len(data))
            cut[rows[np.searchsorted(rows, low):np.searchsorted(rows, high, side="right")] - low] = True
            cut[0] = True
            bounds = np.flatnonzero(cut)
            if len(bounds) > 1:
                break
            size *= 2
        yield low, bounds
        low += int(bounds[-1])


def token_ids(texts: pa.Array, encode: Encode, known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row (int32), and the place in it where each text ends, after a 0.

    `encode` gives the ids of stretches, each as the bytes of 32-bit integers;
    `known` keeps them from call to call. A null counts as an empty text.
    """
    data, rows = buffers(texts)
    ids, ends, total = [np.zeros(0, np.int32)], np.zeros(len(rows), np.int64), 0
    for low, bounds in spans(data, rows):
        part = data[low:low + int(bounds[-1])]
        stretches = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(part)]).dictionary_encode()
        which, distinct = stretches.indices.to_numpy(), stretches.dictionary.to_pylist()
        if len(known) > REMEMBERED:
            known.clear()
        new = [x for x in distinct if x not in known]
        found = dict(zip(new, encode(new)))
        parts = [found[x] if x in found else known[x] for x in distinct]
        known.update((x, y) for x, y in found.items() if len(x) <= REMEMBERED_BYTES)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat, first = np.frombuffer(b"".join(parts), np.int32), np.cumsum(sizes) - sizes
        counts = sizes[which]
        after = np.cumsum(counts)
        ids.append(flat[np.repeat(first[which] - after + counts, counts) + np.arange(after[-1])])
        here = slice(np.searchsorted(rows, low, side="right"), np.searchsorted(rows, low + len(part), side="right"))
        ends[here] = total + np.concatenate([[0], after])[np.searchsorted(bounds, rows[here] - low)]
        total += int(after[-1])
    return np.concatenate(ids), ends
