"""The corpus pipeline on a small corpus with known survivors, and its stages on odd rows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LEAK = "which of these answers to the question about rivers and mountains is the right one in the end"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, component_id int"


def sentence(rng, n):
    return " ".join(rng.choice("the river runs along green hills where old farmers tell long stories of winter".split()) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and the benchmark: good prose, junk, copies, a leak and an address."""
    rng, folder = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    good = [f"{sentence(rng, 60).capitalize()}. {sentence(rng, 50).capitalize()}." for _ in range(300)]
    junk = ["$$ " + " ".join(rng.choice(["@@", "###", "0x9", "!!", "}{"]) for _ in range(80)) for _ in range(300)]
    texts = good + junk + [good[0], good[1].replace("the", "a", 1), good[2] + " " + LEAK, good[3] + " Write to someone@example.org today."]
    rows = [(i, t, "en", "web", len(t), 1, 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_whole_pipeline(spark, corpus):
    got = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, corpus).collect()}
    # 600 and 601 copy 0 and 1, and 602 leaks; with its one more sentence 603 is still like 3.
    assert set(range(300)) == set(got) and min(got.values()) > 100


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").filter("doc_id < 40 OR doc_id BETWEEN 300 AND 320")
    odd = [(9001, None, None, None, None, None, None), (9002, "", "", "", 0, 0, 0), (None, "no id at all here", "en", "web", 1, 1, 1), (9003, "word " * 200_000, "en", "web", 1, 1, 1)]
    docs = docs.unionByName(spark.createDataFrame(odd, SCHEMA)).unionByName(docs.filter("doc_id < 3"))
    out = stage(spark, docs, corpus)
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert set(ids) <= {r.doc_id for r in docs.select("doc_id").collect()} and set(range(40)) <= set(ids)
    if name != "tokens":
        assert out.columns == docs.columns
    assert ids.count(0) == (1 if name == "near duplicates" else 2)
    if name != "quality":
        assert {9001, 9002, 9003, None} <= set(ids)
        assert stage(spark, docs.limit(0), corpus).count() == 0
    if name == "personal data":
        letter = docs.limit(1).withColumn("text", F.lit("write to someone@example.org"))
        assert "someone@" not in stage(spark, letter, corpus).first().text
