"""Token ids of a corpus as binary shards with keyed access.

A corpus is a folder of shards in ascending order of doc_id. A shard is two files:

* `*.ids`: the ids of its documents, one after another, as little-endian unsigned
  integers of 16 bits, or of 32 for a vocabulary that needs them, each document closed
  by an end id;
* `*.index`: a header of five 64-bit integers (format number, bytes of an id, documents,
  distinct keys, levels of the hash), then where each document begins among the shard's ids
  (one more at the end), and a minimal perfect hash of the doc_ids with a
  fingerprint, the first document and the number of documents for each of them.

`shards` in the same folder is a Parquet table of the shards. A task names its files
freshly and reports them when they are complete, so the table only lists files of
tasks that Spark counted as done; a repeated task leaves unlisted files at most.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.llm.key_index import KeyIndex
from airstream.llm.stretches import token_ids
from airstream.llm.textbytes import U
from airstream.session import run_dir, ship_package, table_path

FORMAT = 1
END_ID = 0
SPACE = "\u0120"  # how byte-level vocabularies write a space
IDS_AT_ONCE = 2 << 20  # ids that a reader fetches together
SHARD_SCHEMA = "first_key long, last_key long, documents long, tokens long, file string"


@lru_cache(maxsize=2)
def library_encoder(definition: str):
    """The byte-level tokenizer of a definition (JSON text) as a function of stretches, the stretches it remembers, and the bytes an id needs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    model = tokenizer.model

    def encode(stretches: list[bytes]) -> list[bytes]:
        # A word, after a space or not, is one piece for the model; all else is first cut into pieces.
        plain = [x.isalpha() or x[:1] == b" " and x[1:].isalpha() for x in stretches]
        others = iter(tokenizer.encode_batch([x.decode() for x, p in zip(stretches, plain) if not p], add_special_tokens=False))
        return [array("i", [t.id for t in model.tokenize(x.decode().replace(" ", SPACE))] if p else next(others).ids).tobytes()
                for x, p in zip(stretches, plain)]

    return encode, {}, 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; without a scheme it is a mounted one."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_shard(batches: Iterator[pa.RecordBatch], folder: str, definition: Broadcast) -> Iterator[pa.RecordBatch]:
    """Encode one task's documents (doc_id, text), in order of doc_id, into a shard."""
    store, root = file_system(folder)
    encode, known, width = library_encoder(definition.value)
    name, out, keys, sizes = uuid.uuid4().hex, None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        out = out or store.open_output_stream(f"{root}/{name}.ids")
        ids, ends = token_ids(batch.column(1), encode, known)
        out.write(np.insert(ids, ends[1:], END_ID).astype(f"<u{width}").tobytes())
        keys.append(batch.column(0))
        sizes.append(np.diff(ends) + 1)
    if out is None:
        return
    out.close()
    column = pa.chunked_array(keys)
    doc_ids, starts = column.drop_null().to_numpy(), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    distinct, first, copies = np.unique(doc_ids, return_index=True, return_counts=True)
    index = KeyIndex.of(distinct.view(U))
    place = np.argsort(index.slots(distinct.view(U)))
    with store.open_output_stream(f"{root}/{name}.index") as file:
        head = np.array([FORMAT, width, len(column), len(distinct), len(index.sizes)])
        # Documents without a key come first.
        for part in (head, starts, index.sizes, index.words, index.marks, first[place] + column.null_count, copies[place]):
            file.write(part.astype(part.dtype.newbyteorder("<")).tobytes())
    yield pa.RecordBatch.from_pylist([{
        "first_key": int(distinct[0]) if len(distinct) else None, "last_key": int(distinct[-1]) if len(distinct) else None,
        "documents": len(column), "tokens": int(starts[-1]), "file": name}],
        schema=pa.schema({"first_key": pa.int64(), "last_key": pa.int64(), "documents": pa.int64(), "tokens": pa.int64(), "file": pa.string()}))


def write_corpus(docs: DataFrame, folder: str, definition: str, shards: int | None = None) -> None:
    """Encode `docs` (doc_id, text) into shards below `folder`, a new folder.

    `definition` is the tokenizer's JSON text. Documents go to the shards by ranges of
    doc_id, so equal ones share a shard, in the order of their texts; a null doc_id
    comes first and a null text is an empty one. `shards` defaults to the session's
    number of shuffle partitions, fewer for a small corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranges = rows.repartitionByRange(shards, "doc_id") if shards else rows.repartitionByRange("doc_id")
    write = partial(write_shard, folder=folder, definition=spark.sparkContext.broadcast(definition))
    ranges.sortWithinPartitions("doc_id", "text").mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/shards")


class Shard:
    """One shard, open for reading."""

    def __init__(self, folder: str, name: str):
        store, root = file_system(folder)
        self.payload = store.open_input_file(f"{root}/{name}.ids")
        with store.open_input_file(f"{root}/{name}.index") as file:
            data = file.read()
        (number, self.width, documents, keys, levels), at = np.frombuffer(data, "<i8", 5), 40
        if number != FORMAT:
            raise ValueError(f"{name}: unknown format {number}")

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            at += count * np.dtype(kind).itemsize
            return np.frombuffer(data, kind, count, at - count * np.dtype(kind).itemsize)

        self.starts = take("<i8", documents + 1)
        sizes = take("<i8", levels)
        self.index = KeyIndex(sizes, take("<u8", int(sizes.sum()) // 64), take("<u4", keys))
        self.first, self.copies = take("<i8", keys), take("<i8", keys)
        self.without_key = documents - int(self.copies.sum())

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the documents with these keys, and for each the place of its key in `keys`."""
        slots = self.index.find(keys.view(U))
        held = np.flatnonzero(slots >= 0)
        copies = self.copies[slots[held]]
        step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(self.first[slots[held]], copies) + step, np.repeat(held, copies)

    def ids(self, numbers: np.ndarray) -> Iterator[pa.Array]:
        """The ids of ascending documents as binary columns of 32-bit integers; neighbours are fetched together."""
        low, high = self.starts[numbers], self.starts[numbers + 1]
        begin = 0
        while begin < len(numbers):
            apart = np.flatnonzero((low[begin + 1:] != high[begin:-1]) | (high[begin + 1:] - low[begin] > IDS_AT_ONCE))
            end = begin + 1 + int(apart[0]) if len(apart) else len(numbers)
            data = self.payload.read_at(int(high[end - 1] - low[begin]) * self.width, int(low[begin]) * self.width)
            ids = np.frombuffer(data, f"<u{self.width}").astype("<u4")
            bounds = (np.append(low[begin:end], high[end - 1]) - low[begin]) * 4
            yield pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - begin, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
            begin = end


def shard_of(batches: Iterator[pa.RecordBatch], last_keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0)
        at = np.searchsorted(last_keys, keys.fill_null(np.iinfo(np.int64).min).to_numpy())
        yield pa.record_batch({"doc_id": keys, "shard": np.minimum(at, len(last_keys) - 1).astype(np.int32)})


def read_shards(batches: Iterator[pa.RecordBatch], folder: str, files: list[str], before: list[int]) -> Iterator[pa.RecordBatch]:
    """Documents of distinct keys that come sorted by shard and doc_id."""
    number, shard = -1, None
    for batch in batches:
        doc_ids, shards = batch.column(0), batch.column(1).to_numpy()
        for here in np.unique(shards).tolist():
            if here != number:
                number, shard = here, Shard(folder, files[here])
            mine = doc_ids.filter(pa.array(shards == here))
            keys = mine.drop_null().to_numpy()
            without = shard.without_key if mine.null_count else 0
            found, which = shard.documents(keys)
            wanted = np.concatenate([np.arange(without), found]).astype(np.int64)
            names, done = pa.concat_arrays([pa.nulls(without, pa.int64()), pa.array(keys[which])]), 0
            for ids in shard.ids(wanted):
                part = slice(done, done + len(ids))
                yield pa.record_batch({"doc_id": names[part], "start": shard.starts[wanted[part]] + before[here], "ids": ids})
                done += len(ids)


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """The documents of a corpus whose doc_id is in `keys`.

    Returns doc_id, start (how many ids the corpus holds before the document) and ids
    (binary, as in the files), a row for each document in the corpus: repeated keys
    count once, documents with equal doc_ids all come, and unknown keys give nothing.
    The table of shards, one row for each, is read by the driver.
    """
    spark = keys.sparkSession
    ship_package(spark)
    before = F.sum("tokens").over(Window.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1))
    table = (spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards").withColumn("before", F.coalesce(before, F.lit(0)))
             .orderBy(F.col("first_key").asc_nulls_first()).toArrow())
    schema = "doc_id long, start long, ids binary"
    if not table.num_rows:
        return spark.createDataFrame([], schema)
    last_keys = table["last_key"].fill_null(np.iinfo(np.int64).min).to_numpy()
    placed = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().mapInArrow(partial(shard_of, last_keys=last_keys), "doc_id long, shard int")
    read = partial(read_shards, folder=folder, files=table["file"].to_pylist(), before=table["before"].to_pylist())
    return placed.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(read, schema)


def document_ranges(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all `documents` as token shards, read them back and say where each document lies.

    Returns doc_id, start, n_tokens (the end id included) and ids_crc32. The
    tokenizer's definition defaults to the one in $TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), run_dir(spark, "token-files")
    write_corpus(docs, folder, definition)
    found = read_documents(docs.select("doc_id"), folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
