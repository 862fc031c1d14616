"""Exact ranked lexical search: best-first over intervals of documents.

Documents are indexed in blocks, each with one posting list for a term, and every list
has a sparse table that answers in two lookups which of its postings in an interval of
documents has the greatest impact. The sum of these maxima over a query's terms bounds
the score of every document in the interval. The search takes the intervals with the
highest bounds, scores the document of greatest single impact in each exactly, splits
the interval there, and drops whatever can't reach the best results found so far.

Score of a document: over the query's terms (repeats included) the sum of
w * ((10^9 * tf) div (1000 * tf + 8 * m)), where tf counts the term in the document, n
all its terms, m = 25 + (75 * n * N) div L for N documents with L terms in all, and
w = floor(1000 * ln((2 N + 2) / (2 df + 1))). All but the logarithm is in integers.

Terms are runs of ASCII letters, ASCII digits and characters beyond ASCII, with A-Z as
a-z. They are told apart by 64-bit hashes (two of n terms share one with a chance of
about n^2 / 2^65).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.llm.components import written
from airstream.llm.jaccard_join import candidate_bitmap
from airstream.llm.textbytes import NOT_ALPHANUMERIC, U, buffers, small_batches, word_hashes
from airstream.session import run_dir, ship_package, table_path

BLOCK_DOCUMENTS = 4096     # documents of an index block at most, which bounds the tables of its lists
BLOCK_POSTINGS = 400_000   # postings after which a block is closed
QUERY_TERMS = 100_000      # terms of the queries that are searched in one pass over the index
GROUP_TERMS = 4096         # terms of the queries that are searched together in a block
DOCUMENT_BITS = 12         # a document's number within its block
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id inside the index

BLOCK = "doc_ids array<long>, lengths array<long>, terms array<long>, sizes array<int>, docs array<int>, counts array<int>"


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... for each start, as many as its count."""
    after = np.cumsum(counts)
    return np.repeat(starts - after + counts, counts) + np.arange(after[-1] if len(after) else 0)


def first_of_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])) if len(sorted_values) else np.zeros(0, np.int64)


def term_counts(texts: pa.Array, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and its distinct terms: text, term, count.

    With a bitmap, only terms that pass it are listed.
    """
    terms, first = word_hashes(*buffers(texts), NOT_ALPHANUMERIC)
    lengths = np.diff(first)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    if bitmap is not None:
        high = terms >> U(40)
        kept = (bitmap[(high >> U(6)).astype(np.int64)] >> (high & U(63)) & U(1)).astype(bool)
        terms, rows = terms[kept], rows[kept]
    order = np.lexsort((terms, rows))
    terms, rows = terms[order], rows[order]
    new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))) if len(terms) else np.zeros(0, np.int64)
    return lengths, rows[new], terms[new].view(np.int64), np.diff(np.append(new, len(terms)))


def block_row(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One index block from (doc_ids, lengths, docs, terms, counts) of its parts."""
    before = np.cumsum([0, *(len(p[0]) for p in parts)])
    doc_ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    docs = np.concatenate([p[2] + b for p, b in zip(parts, before)])
    terms, counts = np.concatenate([p[3] for p in parts]), np.concatenate([p[4] for p in parts])
    order = np.argsort(doc_ids, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_term = np.lexsort((place[docs], terms))
    terms = terms[by_term]
    first = first_of_runs(terms)
    columns = [doc_ids[order], lengths[order], terms[first], np.diff(np.append(first, len(terms))).astype(np.int32),
               place[docs][by_term].astype(np.int32), counts[by_term].astype(np.int32)]
    return pa.record_batch([pa.array([c]) for c in columns], names=[c.split()[0] for c in BLOCK.split(", ")])


def index_blocks(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index blocks of a task's documents (doc_id, text); documents without terms are left out."""
    held, documents, postings = [], 0, 0
    for part in small_batches(batches, 1):
        lengths, docs, terms, counts = term_counts(part.column(1), bitmap)
        doc_ids, low = part.column(0).fill_null(NO_ID).to_numpy(), 0
        while low < len(doc_ids):
            ends = np.searchsorted(docs, [low, low + 1, len(doc_ids)])
            high = min(len(doc_ids), low + BLOCK_DOCUMENTS - documents)
            if postings + ends[2] - ends[0] > BLOCK_POSTINGS:
                room = np.searchsorted(docs, np.arange(low + 1, high + 1)) - ends[0] + postings <= BLOCK_POSTINGS
                high = low + max(int(room.sum()), 0 if held else 1)
            mine = slice(ends[0], np.searchsorted(docs, high))
            some = np.flatnonzero(lengths[low:high]) + low
            held.append((doc_ids[some], lengths[some], np.searchsorted(some, docs[mine]), terms[mine], counts[mine]))
            documents, postings = documents + len(some), postings + mine.stop - mine.start
            low = high
            if low < len(doc_ids):
                if documents:
                    yield block_row(held)
                held, documents, postings = [], 0, 0
    if documents:
        yield block_row(held)


class Queries(NamedTuple):
    """Some queries' terms: query number, term, weight (times its repeats), sorted by query."""
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class Best:
    """The best results of each query so far, in order: score, then doc_id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.doc_id = (np.zeros(0, np.int64) for _ in range(3))
        self.least, self.last = np.zeros(queries, np.int64), np.full(queries, NO_ID)

    def add(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        useful = self.may_enter(query, score, doc_id)
        if not useful.any():
            return
        query, score, doc_id = (np.concatenate([a, b[useful]]) for a, b in zip((self.query, self.score, self.doc_id), (query, score, doc_id)))
        order = np.lexsort((doc_id, -score, query))
        query = query[order]
        starts = first_of_runs(query)
        place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.least[query[place == self.k - 1]] = score[last]
        self.last[query[place == self.k - 1]] = doc_id[last]
        self.query, self.score, self.doc_id = query[place < self.k], score[kept], doc_id[kept]

    def may_enter(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        """Whether a result with this score, or an interval that begins at doc_id with this bound, can still count."""
        return (score > self.least[query]) | (score == self.least[query]) & (score > 0) & (doc_id < self.last[query])


class BlockSearch:
    """The posting lists of some queries' terms in one block, with their range-maximum tables."""

    def __init__(self, block: dict[str, np.ndarray], queries: Queries, documents: int, total: int):
        self.doc_ids = block["doc_ids"]
        wanted = np.unique(queries.term)
        at = np.minimum(np.searchsorted(block["terms"], wanted), len(block["terms"]) - 1)
        held = block["terms"][at] == wanted
        starts = np.cumsum(block["sizes"], dtype=np.int64) - block["sizes"]
        sizes = block["sizes"][at[held]].astype(np.int64)
        postings = expand(starts[at[held]], sizes)
        docs, tf = block["docs"][postings].astype(np.int64), block["counts"][postings].astype(np.int64)
        m = 25 + 75 * block["lengths"] * documents // total
        impact = 10**9 * tf // (1000 * tf + 8 * m[docs])
        # An impact with its document; of equal impacts the first document is the greater.
        self.tables = [impact << DOCUMENT_BITS | (1 << DOCUMENT_BITS) - 1 - docs]
        while (width := 1 << len(self.tables) - 1) < sizes.max(initial=0):
            before = self.tables[-1]
            self.tables.append(np.maximum(before, np.append(before[width:], before[-width:])))
        self.tables = np.stack(self.tables)
        self.log = np.log2(np.maximum(np.arange(len(self.doc_ids) + 1), 1)).astype(np.int64)
        # For each list and document, the place of the list's first posting from this document on.
        list_of = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.zeros((len(sizes), len(self.doc_ids) + 1), np.int32)
        self.place[list_of, docs + 1] = 1
        np.cumsum(self.place, axis=1, out=self.place)
        self.place += (np.cumsum(sizes) - sizes).astype(np.int32)[:, None]
        slot = np.where(held, np.cumsum(held) - 1, -1)[np.searchsorted(wanted, queries.term)]
        self.query, self.list, self.weight = queries.query[slot >= 0], slot[slot >= 0], queries.weight[slot >= 0]

    def bounds(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the intervals that hold any term: their numbers, bounds and documents of greatest impact."""
        first, last = np.searchsorted(self.query, query), np.searchsorted(self.query, query, side="right")
        pair, own = expand(first, last - first), np.repeat(np.arange(len(query)), last - first)
        lists = self.list[pair]
        begin, end = self.place[lists, low[own]], self.place[lists, high[own]]
        some = np.flatnonzero(end > begin)
        begin, end, own, weight = begin[some], end[some], own[some], self.weight[pair[some]]
        level = self.log[end - begin]
        top = np.maximum(self.tables[level, begin], self.tables[level, end - (1 << level)])
        part = weight * (top >> DOCUMENT_BITS)
        starts = first_of_runs(own)
        if not len(starts):
            return starts, starts, starts
        mask = (1 << DOCUMENT_BITS) - 1
        best = np.maximum.reduceat(part << DOCUMENT_BITS | top & mask, starts)
        return own[starts], np.add.reduceat(part, starts), mask - (best & mask)

    def run(self, best: Best) -> None:
        """Add the block's results that belong among the best."""
        query = np.unique(self.query)
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(self.doc_ids))
        at, bound, pivot = self.bounds(query, low, high)
        query, low, high, share = query[at], low[at], high[at], best.k
        while len(query):
            alive = np.flatnonzero(best.may_enter(query, bound, self.doc_ids[low]))
            alive = alive[np.lexsort((low[alive], -bound[alive], query[alive]))]
            starts = first_of_runs(query[alive])
            place = np.arange(len(alive)) - np.repeat(starts, np.diff(np.append(starts, len(alive))))
            now, later = alive[place < share], alive[place >= share]
            share *= 2  # a query that is not done by now has many similar documents
            # A document's bound over itself alone is its score.
            at, score, _ = self.bounds(query[now], pivot[now], pivot[now] + 1)
            best.add(query[now][at], score, self.doc_ids[pivot[now][at]])
            q, a, b = np.tile(query[now], 2), np.append(low[now], pivot[now] + 1), np.append(pivot[now], high[now])
            at, fresh, top = self.bounds(q, a, b)
            query, low, high = np.append(query[later], q[at]), np.append(low[later], a[at]), np.append(high[later], b[at])
            bound, pivot = np.append(bound[later], fresh), np.append(pivot[later], top)


def groups_of(queries: Queries) -> Iterator[Queries]:
    """Whole queries, so many at a time that their terms stay few."""
    starts, low = np.append(first_of_runs(queries.query), len(queries.query)), 0
    while low < len(starts) - 1:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + GROUP_TERMS, side="right")) - 1)
        yield Queries(*(column[starts[low]:starts[high]] for column in queries))
        low = high


def search_blocks(batches: Iterator[pa.RecordBatch], queries: Queries, names: np.ndarray, k: int, documents: int,
                  total: int) -> Iterator[pa.RecordBatch]:
    """A task's k best documents for each query, which `names` gives its name."""
    best, groups = Best(len(names), k), list(groups_of(queries))
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].values.to_numpy() for name in batch.schema.names}
            if len(block["terms"]):
                for group in groups:
                    BlockSearch(block, group, documents, total).run(best)
    yield pa.record_batch({"query": names[best.query], "doc_id": pa.array(best.doc_id, mask=best.doc_id == NO_ID), "score": best.score})


def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_batches(batches, 1):
        _, rows, terms, counts = term_counts(part.column(1))
        yield pa.record_batch({"query": part.column(0).take(pa.array(rows)), "term": terms, "repeats": counts})


def search(docs: DataFrame, items: DataFrame, k: int = 10, folder: str | None = None) -> DataFrame:
    """The k documents of `docs` (doc_id, text) with the highest scores for each of `items` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; documents with a score of 0 are no
    results. Equal scores rank by doc_id, a null one last. Repeated documents each rank;
    a repeated item counts once, and items with one id but different texts are ranked
    apart. Items without terms and null texts find nothing. Other columns are ignored.
    The queries are searched in as many passes over the index as their terms need.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or run_dir(spark, "ranked-search")
    items = written(items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
                    .withColumn("query", F.monotonically_increasing_id()), f"{folder}/items")
    terms = written(items.select("query", "text").mapInArrow(query_terms, "query long, term long, repeats long"), f"{folder}/terms")
    bitmap = candidate_bitmap(terms.select(F.col("term").alias("set_id")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = written(rows.mapInArrow(partial(index_blocks, bitmap=bitmap), BLOCK), f"{folder}/index")
    documents, total = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    df = written(index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).groupBy(F.col("list.terms").alias("term"))
                 .agg(F.sum("list.sizes").alias("df")), f"{folder}/frequencies")
    passes, found = -(-terms.count() // QUERY_TERMS) if documents else 0, []
    for number in range(passes):
        table = (terms.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).join(df, "term").orderBy("query", "term").toArrow())
        if not table.num_rows:
            continue
        names, numbers = np.unique(table["query"].to_numpy(), return_inverse=True)
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * table["df"].to_numpy() + 1))).astype(np.int64)
        queries = Queries(numbers, table["term"].to_numpy(), weight * table["repeats"].to_numpy())
        best = index.mapInArrow(partial(search_blocks, queries=queries, names=names, k=k, documents=documents, total=total), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        found.append(written(ranked.join(items, "query").select("item_id", "rank", "doc_id", "score"), f"{folder}/found-{number}"))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        result = part if len(found) == 1 else result.unionByName(part)
    return result


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by shared words."""
    return search(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
