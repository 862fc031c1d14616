"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most `most` labelled documents outside the held-out fold.

    The sample is the ids with the smallest hashes, so it is the same in every
    run. Rows without an id or a label are left out; an id labelled more than once
    counts as 1 if any of its labels is 1. The broadcast side is bounded by `most`.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
