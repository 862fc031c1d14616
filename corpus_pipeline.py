"""Prepares `documents` for language-model training, stage by stage.

Each stage takes what the one before kept; its result is written as Parquet and
read back, so a failed stage starts from finished files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.byte_bpe import encode, read_ranks
from airstream.llm.components import written
from airstream.llm.decontamination import leaks_in
from airstream.llm.jaccard_join import similar_groups
from airstream.llm.personal_data import redacted
from airstream.llm.quality import KEEP_FROM, fit_quality, quality_score
from airstream.session import run_dir, table_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    forest = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.filter(quality_score("text", forest) >= KEEP_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar texts; repeated rows stay once."""
    folder = run_dir(spark, "near-duplicates")
    groups = written(similar_groups(docs), f"{folder}/groups")
    # The few ids to drop or to look at again are found first, so that Spark knows how small they are.
    others = written(groups.filter("doc_id != component_id").select("doc_id").distinct(), f"{folder}/others")
    repeated = written(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), f"{folder}/repeated")
    first = docs.join(others, docs["doc_id"] == others["doc_id"], "left_anti")
    again = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    return first.join(repeated, again, "left_anti").unionByName(first.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return docs.filter(F.size(leaks_in("text", benchmark)) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redacted(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, ids, n_tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (docs.select("doc_id", "lang", "source", encode("text", spark, ranks).alias("ids"))
            .withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result goes to a fresh folder of the shared one."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
