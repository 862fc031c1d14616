"""Find benchmark items inside documents, small edits included.

An item of m characters with at most k edits shares at least m - q + 1 - kq of
its q-grams with the place where it occurs, all within k + 1 neighbouring
diagonals (place in the text minus place in the item). Shared q-grams are
therefore counted in overlapping bands of diagonals; bands that reach the bound
are verified by a banded alignment. A text costs a few numpy passes, whatever the
number of items; only q-grams of the benchmark are looked at further. Items
shorter than a q-gram are looked up as they are wherever a word starts or ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.textbytes import CHUNK, INVERSE, POWER, U, mix
from airstream.session import ship_package, table_path

Q = 12                     # characters in a q-gram
EDITS = 0.05               # edits allowed, as a share of an item's length
BLOCK_CHARS = 4_000_000    # benchmark characters matched in one pass over the documents
WINDOW = CHUNK // 2        # characters of a text searched at a time
MAP_BITS = 22
START = re.compile(r"\b\w|[^\w\s]")  # where a short item can start
OUTSIDE = 0xFFFFFFFF       # stands before and after a text; equals no character
LEAK = "item_id long, start long, end long, edits int"


def characters(text: str) -> np.ndarray:
    """Lower-case code points with every run of white space as one space."""
    return np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le"), dtype=np.uint32)


def short_places(text: str, items: dict[str, list[int]]) -> Iterator[tuple[int, int, int]]:
    """(item, start, end) of short items in a normalised text that neither start nor end inside a word."""
    sizes = sorted({len(item) for item in items})
    for match in START.finditer(text):
        start = match.start()
        for end in (start + size for size in sizes):
            found = items.get(text[start:end])
            if found and not (text[end - 1].isalnum() and text[end:end + 1].isalnum()):
                yield from ((i, start, end) for i in found)


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """Hash of the q-gram at every place."""
    if len(chars) > CHUNK:
        return np.concatenate([gram_hashes(chars[at:at + WINDOW + Q - 1]) for at in range(0, len(chars) - Q + 1, WINDOW)])
    n = len(chars) - Q + 1
    if n <= 0:
        return np.zeros(0, U)
    sums = np.zeros(len(chars) + 1, dtype=U)
    np.cumsum((chars.astype(U) + U(1)) * POWER[:len(chars)], out=sums[1:])
    return mix((sums[Q:] - sums[:n]) * INVERSE[:n])


def exact_place(item: np.ndarray, region: np.ndarray) -> int:
    """First place of `item` in `region`, or -1."""
    inside, wanted, at = region.tobytes(), item.tobytes(), 0
    while (at := inside.find(wanted, at)) % region.itemsize and at >= 0:
        at += 1
    return at // region.itemsize


def fewest_edits(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Edits that turn `item` into its best substring of `region`, and where that starts and ends.

    The table runs over the diagonals of the region only, one numpy row for each
    character of the item. An entry is edits * width + the diagonal it started on.
    An exact copy is found without it.
    """
    same = exact_place(item, region)
    if same >= 0:
        return 0, same, same + len(item)
    width = len(region) - len(item) + 1
    step = np.arange(width) * width
    cost = np.arange(width)
    for i, char in enumerate(item):
        change = cost + (region[i:i + width] != char) * width
        change[:-1] = np.minimum(change[:-1], cost[1:] + width)
        cost = np.minimum.accumulate(change - step) + step
    best = int(cost.argmin())
    edits, start = divmod(int(cost[best]), width)
    return edits, start, best + len(item)


@dataclass
class Benchmark:
    """Items of one block and an index of their q-grams."""

    ids: list[int]
    items: list[np.ndarray]

    def __post_init__(self):
        grams = [gram_hashes(item) for item in self.items]
        flat = np.concatenate([np.zeros(0, U), *grams])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.present = np.zeros(1 << MAP_BITS, dtype=bool)
        self.present[self.grams >> U(64 - MAP_BITS)] = True
        size = np.array([len(item) for item in self.items], dtype=np.int64)
        self.size = size
        self.budget = np.maximum(0, np.minimum((EDITS * size).astype(np.int64), (size - Q) // Q))
        self.needed = size - Q + 1 - self.budget * Q
        self.short: dict[str, list[int]] = {}
        for i in np.flatnonzero(size < Q).tolist():
            self.short.setdefault(self.items[i].tobytes().decode("utf-32-le"), []).append(i)
        self.longest = int((size + self.budget).max()) if len(size) else 0

    def candidates(self, chars: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, lowest diagonal, highest diagonal) of bands that reach the bound."""
        grams = gram_hashes(chars)
        at = np.flatnonzero(self.present[grams >> U(64 - MAP_BITS)])
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        count = high - low
        if not count.sum():
            return
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        item, place = self.item[entry], self.place[entry]
        diagonal = np.repeat(at, count) - place
        step = self.budget[item] + 1
        band = diagonal // step
        # Each diagonal lies in two bands, so that any k + 1 neighbours share one.
        rows = np.stack([np.tile(item, 2), np.concatenate([band, band - 1]), np.tile(place, 2)])
        rows = np.unique(rows, axis=1)
        keys, shared = np.unique(rows[:2], axis=1, return_counts=True)
        for i, b in keys[:, shared >= self.needed[keys[0]]].T.tolist():
            yield i, b * int(self.budget[i] + 1), (b + 2) * int(self.budget[i] + 1) - 1

    def leaks(self, text: str | None) -> list[dict]:
        """Places of items in a text: item_id, start, end (in normalised characters) and edits."""
        chars, best = characters(text or ""), {}
        for first in range(0, max(1, len(chars)), WINDOW):
            part = chars[first:first + WINDOW + self.longest]
            for i, low, high in self.candidates(part):
                # Missing characters shift the diagonal past the ends of a text, so the region may go beyond them.
                start, stop = first + low - int(self.budget[i]), first + high + int(self.size[i] + self.budget[i]) + 1
                region = np.pad(chars[max(0, start):stop], (max(0, -start), max(0, stop - len(chars))), constant_values=OUTSIDE)
                edits, begin, end = fewest_edits(self.items[i], region)
                if edits <= self.budget[i]:
                    place = edits, max(0, start + begin), min(len(chars), start + end)
                    best[i] = min(best.get(i, place), place)
        if self.short:
            for i, start, end in short_places(chars.tobytes().decode("utf-32-le"), self.short):
                best.setdefault(i, (0, start, end))
        return [{"item_id": self.ids[i], "start": start, "end": end, "edits": edits}
                for i, (edits, start, end) in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark (item_id, text) in blocks of bounded size, without null and blank items."""
    ids, items, size = [], [], 0
    rows = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        chars = characters(text)
        if not len(chars):
            continue
        ids.append(item_id)
        items.append(chars)
        size += len(chars)
        if size >= BLOCK_CHARS:
            yield Benchmark(ids, items)
            ids, items, size = [], [], 0
    if ids:
        yield Benchmark(ids, items)


def leaks_in(text: str | Column, benchmark: DataFrame) -> Column:
    """Benchmark items found in a text, as an array of structs; empty for null and clean texts.

    All blocks of the benchmark are searched together, so a Python worker holds them all;
    `contaminated_passages` takes one at a time.
    """
    columns = [block_leaks(text, block, benchmark.sparkSession) for block in benchmark_blocks(benchmark)]
    none = F.from_json(F.lit("[]"), f"array<struct<{LEAK}>>".replace(" ", ":").replace(",:", ","))
    return reduce(F.concat, columns) if columns else none


def block_leaks(text: str | Column, block: Benchmark, spark: SparkSession) -> Column:
    """Items of one benchmark block found in a text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(f"array<struct<{LEAK.replace(' ', ':').replace(',:', ',')}>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
        return pa.array([shared.value.leaks(x.as_py()) for x in texts], kind)

    return found(text)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document.

    Returns doc_id, item_id, start, end and edits; places count characters of the
    lower-cased text with single spaces, and an item that occurs several times is
    reported where it needs fewest edits. Clean documents have no row, repeated rows
    repeat theirs; other columns are ignored. Each block of the benchmark is searched for in tasks of
    its own, so a Python worker holds one block, however large the benchmark.
    """
    search = lambda leaks: docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
    found = [search(block_leaks("text", block, docs.sparkSession)) for block in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else search(leaks_in("text", benchmark))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of `benchmark` found in `documents`."""
    return contaminated_passages(spark.read.parquet(table_path(data_dir, "documents")),
                                 spark.read.parquet(table_path(data_dir, "benchmark")))
