"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Byte-pair merging gives each prefix of a byte string exactly one last token:
the only token that ends there and that merging keeps apart from the last token
of the prefix before it. Storing this token for every prefix gives the whole
encoding by walking back, lets bytes be appended without starting again, and
after an edit only needs new tokens until they agree with the old ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.stretches import token_ids
from airstream.llm.textbytes import small_batches
from airstream.session import ship_package, table_path

# Pieces that are encoded separately: English contractions, letters, numbers,
# other characters (each with a leading space) and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEPT_PIECES = 20_000  # distinct short pieces that a task remembers, besides whole stretches
KEPT_PREFIXES = 100_000  # prefixes of short pieces that a task remembers before it starts afresh
KEPT_PAIRS = 500_000  # pairs of neighbours of which a task remembers whether merging keeps them apart
IDS_AT_ONCE = 1 << 20  # ids that are decoded together
SHORT = 32  # characters of a short piece


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """Tokens by rank; a token's rank is its id and its merge priority."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = dict(zip(self.ids.values(), self.ids))
        # The id of every token, and -1 for what is only the end of one.
        self.endings = {token[i:]: -1 for token in self.ids for i in range(1, len(token))} | self.ids
        self.apart_memo: dict[tuple[int, int], bool] = {}
        self.last_memo: dict[bytes, int] = {b"": -1}

    def merge(self, data: bytes) -> list[bytes]:
        """Plain byte-pair merging, for strings of at most two tokens."""
        rank_of, none = self.ids.get, len(self.ids) * 2
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i:i + 2], none) for i in range(len(data) - 1)]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            parts[at:at + 2] = [self.tokens[rank]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = rank_of(parts[i] + parts[i + 1], none)
        return parts

    def apart(self, left: int, right: int) -> bool:
        """Whether merging keeps these neighbours as they are; left is -1 at the start."""
        known = self.apart_memo.get((left, right))
        if known is None:
            before, token = self.tokens.get(left, b""), self.tokens[right]
            known = self.merge(before + token) == ([before, token] if before else [token])
            if len(self.apart_memo) < KEPT_PAIRS:
                self.apart_memo[left, right] = known
        return known

    def last_token(self, prefix: bytes) -> int:
        """The one valid last token of a short byte string; -1 for an empty one.

        Strings that begin alike share the prefixes found so far. The longest
        candidate is tried first, so most prefixes inside tokens are never needed.
        """
        known = self.last_memo.get(prefix)
        if known is not None:
            return known
        candidates, start = [], len(prefix) - 1
        while start >= 0 and (found := self.endings.get(prefix[start:])) is not None:
            if found >= 0:
                candidates.append((start, found))
            start -= 1
        token = next(found for start, found in reversed(candidates) if self.apart(self.last_token(prefix[:start]), found))
        if len(self.last_memo) >= KEPT_PREFIXES:
            self.last_memo = {b"": -1}
        self.last_memo[prefix] = token
        return token


class PrefixEncoder:
    """The encoding of a byte string, kept up to date through appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def next_tokens(self) -> Iterator[int]:
        """Add the one valid last token of each further prefix, and yield it."""
        data, last, endings = self.data, self.last, self.vocabulary.endings
        memo, apart = self.vocabulary.apart_memo, self.vocabulary.apart
        for end in range(len(last), len(data) + 1):
            start = end - 1
            while True:
                found = endings[data[start:end]]
                if found >= 0:
                    before = last[start]
                    keeps = memo.get((before, found))
                    if apart(before, found) if keeps is None else keeps:
                        break
                start -= 1
            last.append(found)
            yield found

    def append(self, more: bytes) -> None:
        self.data += more
        for _ in self.next_tokens():
            pass

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put `new` in place of the bytes from start to end, encoding again only near the edit."""
        old, moved = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start + 1]
        longest, same = max(map(len, self.vocabulary.ids)), 0
        for at, _ in enumerate(self.next_tokens(), start + 1):
            # Once a longest token's length of prefixes agrees, all later ones do.
            same = same + 1 if at > start + len(new) and self.last[-1] == old[at - moved] else 0
            if same >= longest:
                self.last += old[at - moved + 1:]
                break

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class TextEncoder(dict):
    """Token ids of text pieces; short pieces are remembered."""

    def __init__(self, vocabulary: Vocabulary, split: str = SPLIT):
        super().__init__()
        self.vocabulary, self.pattern = vocabulary, regex.compile(split)
        self.stretches: dict[bytes, bytes] = {}

    def __missing__(self, piece: str) -> Sequence[int]:
        data = piece.encode()
        if len(piece) > SHORT:
            return PrefixEncoder(self.vocabulary, data).ids()
        ids = []
        while data:
            ids.append(self.vocabulary.last_token(data))
            data = data[:-len(self.vocabulary.tokens[ids[-1]])]
        found = tuple(reversed(ids))
        if len(self) < KEPT_PIECES:
            self[piece] = found
        return found

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.pattern.findall(text))))

    def encode_stretches(self, stretches: list[bytes]) -> list[bytes]:
        return [np.array(self.encode(x.decode()), dtype=np.int32).tobytes() for x in stretches]


def encoded(batches: Iterator[pa.Array], ranks: bytes) -> Iterator[pa.ListArray]:
    """Token ids of all texts in order, a few MB of text at a time, however large the batches are.

    What the encoder remembers goes with the task, and so do Arrow's free buffers: a Python
    worker has its memory back for other work.
    """
    encoder = TextEncoder(Vocabulary(ranks))
    for part in small_batches((pa.record_batch([texts], ["text"]) for texts in batches), 0):
        found, ends = token_ids(part.column(0), encoder.encode_stretches, encoder.stretches)
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
        del found, ends
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each token id, all that decoding needs."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line.strip())}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())


def encode(text: str | Column, spark: SparkSession, ranks: bytes) -> Column:
    """Token ids of a text (array<int>); none for a null or an empty text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded(batches, shared.value)

    return ids(text)


def decode(ids: str | Column, spark: SparkSession, ranks: bytes) -> Column:
    """The bytes that token ids stand for; a null stays null."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text(rows: pa.Array) -> pa.Array:
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
        return pc.if_else(rows.is_valid(), decoded(rows.flatten(), ends, token_bytes(shared.value)), pa.scalar(None, pa.large_binary())).cast(pa.binary())

    return text(ids)


def decoded(ids: pa.Array, ends: np.ndarray, tokens: pa.Array) -> pa.Array:
    """The bytes of several texts whose ids follow each other; `ends` says where each ends, after a 0."""
    parts, low = [pa.array([], pa.large_binary())], 0
    while low < len(ends) - 1:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + IDS_AT_ONCE, side="right")) - 1)
        taken = tokens.take(ids[ends[low]:ends[high]])
        # The tokens' bytes lie side by side, so a text is a stretch of them.
        _, places, data = taken.buffers()
        at = np.frombuffer(places, np.int64, len(taken) + 1)[ends[low:high + 1] - ends[low]] if len(taken) else np.zeros(high - low + 1, np.int64)
        parts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(at), data or pa.py_buffer(b"")]))
        low = high
    return pa.concat_arrays(parts)


def encode_and_decode(text: str | Column, spark: SparkSession, ranks: bytes) -> Column:
    """A text's token ids and the bytes they stand for, (ids, bytes), made in one pass of one Python worker."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids array<int>, bytes binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in encoded(batches, shared.value):
            text = decoded(lists.values, lists.offsets.to_numpy(), token_bytes(shared.value)).cast(pa.binary())
            yield pa.StructArray.from_arrays([lists, text], ["ids", "bytes"])

    return both(text)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every text of `docs` (doc_id, text) and digest both results.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and
    decoded_sha256 (of the decoded bytes). A null text counts as an empty one; other
    columns are ignored and repeated rows repeat.
    """
    spark = docs.sparkSession
    # The explode of one element keeps the optimizer from copying the encoding into each column that reads it.
    coded = docs.select("doc_id", F.explode(F.array(encode_and_decode("text", spark, ranks))).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts and digests of all `documents`; the rank file defaults to the one in $TOKENIZER_DIR."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(spark.read.parquet(table_path(data_dir, "documents")), read_ranks(path))
