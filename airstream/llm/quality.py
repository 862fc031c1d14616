"""Text quality by gradient-boosted trees over document statistics.

The statistics (length, kinds of characters, repetition of words and lines)
need no language model and treat all languages alike. The forest is fitted on a
bounded sample of labelled documents and travels to the tasks as a few arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm import boosted_trees
from airstream.llm.labelled import held_out, training_texts
from airstream.llm.textbytes import LINE_BREAK, buffers, small_batches, word_hashes
from airstream.session import ship_package, table_path

TRAINING_ROWS = 8000
KEEP_FROM = 0.7
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"?-()", "!", "#$%&*+/<=>@[\\]^_`{|}~", " ", "\n\t\r"]
KIND_OF_BYTE = np.array([[chr(i) in kind and i < 128 for kind in KINDS] + [i >= 128] for i in range(256)], dtype=float)


def repetition(hashes: np.ndarray) -> tuple[float, float, float]:
    """Shares of distinct items, of the most common item and of items equal to the one before."""
    if not len(hashes):
        return 0.0, 0.0, 0.0
    counts = np.unique(hashes, return_counts=True)[1]
    return len(counts) / len(hashes), counts.max() / len(hashes), float((hashes[1:] == hashes[:-1]).mean()) if len(hashes) > 1 else 0.0


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; all zero for a null or an empty one.

    A few MB of text are looked at together, so memory does not grow with the batch.
    """
    parts = small_batches([pa.record_batch([texts], ["text"])], 0)
    return np.concatenate([np.zeros((0, len(KINDS) + 11)), *(part_statistics(part.column(0)) for part in parts)])


def part_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = buffers(texts)
    words, word_at = word_hashes(data, offsets)
    lines, line_at = word_hashes(data, offsets, LINE_BREAK)
    out = np.zeros((len(texts), len(KINDS) + 11))
    for i in range(len(texts)):
        size = int(offsets[i + 1] - offsets[i])
        if not size:
            continue
        own, own_lines = words[word_at[i]:word_at[i + 1]], lines[line_at[i]:line_at[i + 1]]
        histogram = np.zeros(256)
        for low in range(int(offsets[i]), int(offsets[i + 1]), 1 << 22):
            histogram += np.bincount(data[low:min(low + (1 << 22), int(offsets[i + 1]))], minlength=256)
        kinds = histogram @ KIND_OF_BYTE / size
        distinct, top, again = repetition(own)
        # Distinct words fall with length in any text: compare with the square root too.
        out[i] = [*kinds, np.log1p(size), np.log1p(len(own)), size / max(1, len(own)), distinct,
                  distinct * np.sqrt(len(own)), top, again, *repetition(own_lines)[:2], len(own) / max(1, len(own_lines))]
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> boosted_trees.Forest:
    """Fit on at most `most` labelled documents outside the held-out fold."""
    ship_package(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                                   "features": pa.array(list(rows), pa.list_(pa.float64()))})

    sample = training_texts(docs, labels, "quality", most).select("doc_id", "text", "label")
    table = sample.mapInArrow(features, "doc_id long, label int, features array<double>").toArrow().sort_by("doc_id")
    width = len(KINDS) + 11
    rows = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, width) if len(table) else np.zeros((0, width))
    return boosted_trees.fit(rows, table["label"].to_numpy())


def quality_score(text: str | Column, forest: boosted_trees.Forest) -> Column:
    """Probability that a text is of good quality; null and empty texts score like texts without words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(statistics(texts)))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of `docs` (doc_id, text): doc_id, held_out, score, predicted.

    Other columns are ignored; repeated rows get equal scores.
    """
    forest = fit_quality(docs, labels, most)
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score("text", forest).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all `documents`, learnt from `labels`."""
    return score_quality(spark.read.parquet(table_path(data_dir, "documents")),
                         spark.read.parquet(table_path(data_dir, "labels")))
