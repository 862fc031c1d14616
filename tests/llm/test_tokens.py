"""Token files, their key index and encoding by distinct stretches, against the libraries."""

import gc
import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airstream.llm import stretches
from airstream.llm.byte_bpe import TextEncoder, decode, encode, encoded, read_ranks, token_digests
from airstream.llm.key_index import NOT_FOUND, KeyIndex
from airstream.llm.token_files import END_ID, library_encoder, read_documents, write_corpus

FOLDER = os.environ["TOKENIZER_DIR"]
with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
    DEFINITION = file.read()
WHOLE = Tokenizer.from_str(DEFINITION)
WHOLE.encode_special_tokens = True
CHARACTERS = ["a", "b", "é", " ", "  ", "\n", " ", "　", "\u0085", "'s", "1", "!", "\t", "ß", "漢", "<|endoftext|>", "\x00", " don't"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(CHARACTERS), max_size=30).map("".join), max_size=8), st.sampled_from([7, 1 << 20]))
def test_stretches_give_the_ids_of_whole_texts(texts, at_once):
    usual, stretches.AT_ONCE = stretches.AT_ONCE, at_once
    try:
        ids, ends = stretches.token_ids(pa.array(texts, pa.string()), library_encoder(DEFINITION)[0], {})
    finally:
        stretches.AT_ONCE = usual
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [WHOLE.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_key_index_is_perfect_and_knows_strangers():
    keys = np.random.default_rng(5).integers(0, 1 << 62, 50_000).astype(np.uint64)
    for n in (0, 1, 2, 50_000):
        index = KeyIndex.of(keys[:n])
        assert sorted(index.find(keys[:n]).tolist()) == list(range(n))
        assert (index.find(keys + np.uint64(1)) == NOT_FOUND).mean() > 0.999
    assert index.sizes.sum() < 5 * len(keys)


def test_corpus_is_read_back_by_key(spark, out_dir):
    rng = random.Random(6)
    rows = [(i * 3 - 90, " ".join(rng.choice(["the", "of", "xyz", "é\n"]) for _ in range(rng.randint(0, 40)))) for i in range(200)]
    rows += [(None, "no key"), (None, None), (3, "another text"), (7, None), (8, ""), (9, "word " * 300_000), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    write_corpus(docs.repartition(5), f"{out_dir}/corpus", DEFINITION, shards=4)
    got = sorted(read_documents(docs.union(docs).select("doc_id"), f"{out_dir}/corpus").collect(), key=lambda r: r.start)
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = WHOLE.encode(text or "", add_special_tokens=False).ids + [END_ID]
        want.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in got] == want
    some = spark.createDataFrame([(3,), (5,), (3,)], "doc_id long")
    assert sorted(r.doc_id for r in read_documents(some, f"{out_dir}/corpus").collect()) == [3, 3]
    write_corpus(docs.limit(0), f"{out_dir}/none", DEFINITION)
    assert read_documents(docs.select("doc_id"), f"{out_dir}/none").count() == 0


def test_digests_of_repeated_rows_and_an_empty_table(spark):
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "twice"), (1, "twice"), (None, "no id")], "doc_id long, text string")
    assert len(set(token_digests(docs, ranks).collect())) == 2 and token_digests(docs, ranks).count() == 3
    assert token_digests(docs.limit(0), ranks).count() == 0
    texts = ["", "é twice", None, "a b" * 700_000]
    coded = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", encode("text", spark, ranks).alias("ids"))
    back = {r.i: r.b for r in coded.select("i", decode("ids", spark, ranks).alias("b")).collect()}
    assert [bytes(back[i]).decode() for i in range(4)] == [t or "" for t in texts]


def test_workers_keep_no_encoder_after_a_task(spark):
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    texts = spark.range(0, 40, 1, 4).select(F.concat(F.lit("text "), "id").alias("text"))
    assert texts.select(F.sum(F.size(encode("text", spark, ranks)))).first()[0] > 40
    kept = F.udf(lambda _: sum(isinstance(x, TextEncoder) for x in gc.get_objects()), "int")
    assert spark.range(0, 4, 1, 4).select(F.max(kept("id"))).first()[0] == 0


def test_a_large_batch_is_encoded_in_parts():
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    texts = ["a few words " * 100_000, None, "", "more of them " * 100_000] * 6
    parts = list(encoded(iter([pa.array(texts)]), ranks))
    # Memory goes with the longest part, not with the batch.
    assert max(len(part.values) for part in parts) < sum(len(part.values) for part in parts) / 1.5
    want = {t: WHOLE.encode(t or "", add_special_tokens=False).ids for t in texts[:4]}
    assert [ids for part in parts for ids in part.to_pylist()] == [want[t] for t in texts]
