"""Toxicity by FTRL-proximal logistic regression on hashed word n-grams.

Features are the presence of words, word pairs and pairs with one word between
them, hashed into 2^22 places. Each weight has its own learning rate, and L1
regularisation leaves most weights at zero, so the model that travels to the
tasks is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.labelled import held_out, training_texts
from airstream.llm.textbytes import NOT_ALPHANUMERIC, U, buffers, mix, word_hashes
from airstream.session import ship_package, table_path

BITS = 22
TRAINING_ROWS = 8000
TOXIC_FROM = 0.3


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the places of its words, word pairs and skip pairs (with repeats)."""
    words, first = word_hashes(*buffers(texts), NOT_ALPHANUMERIC)
    shift = U(64 - BITS)
    single = (words >> shift).astype(np.int32)
    pair = (mix(words[:-1] * U(3) + words[1:]) >> shift).astype(np.int32)
    skip = (mix(words[:-2] * U(5) + words[2:]) >> shift).astype(np.int32)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.concatenate([single[start:end], pair[start:max(start, end - 1)], skip[start:max(start, end - 2)]])


@dataclass
class Toxicity:
    places: np.ndarray   # sorted places with a weight
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray, dense: np.ndarray) -> float:
        hit = found[dense[found] != 0]
        return self.bias + float(dense[np.unique(hit)].sum())

    def scores(self, texts: pa.Array) -> np.ndarray:
        dense = np.zeros(1 << BITS, dtype=np.float32)
        dense[self.places] = self.weights
        margins = np.array([self.score(found, dense) for found in features(texts)])
        return 1 / (1 + np.exp(-np.clip(margins, -35, 35)))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 4.0, beta: float = 1.0, l1: float = 12.0,
             l2: float = 1.0, epochs: int = 5) -> Toxicity:
    """FTRL-proximal over rows of distinct feature places; the bias has no penalty.

    The default settings have the least `validated_loss` over the training folds.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS
    l1s = np.full(len(z), l1)
    l1s[bias] = 0
    weigh = lambda i: np.where(np.abs(z[i]) <= l1s[i], 0.0, -(z[i] - np.sign(z[i]) * l1s[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i = np.append(rows[k], bias)
            w = weigh(i)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[i] += slope - (np.sqrt(n[i] + slope ** 2) - np.sqrt(n[i])) / alpha * w
            n[i] += slope ** 2
    w = weigh(np.arange(len(z)))
    places = np.flatnonzero(w[:-1])
    return Toxicity(places, w[places], float(w[-1]))


def validated_loss(rows: list[np.ndarray], labels: np.ndarray, folds: np.ndarray, **settings: float) -> float:
    """Mean log loss of `fit_ftrl` with these settings, each fold scored by a model of the others."""
    loss, dense = 0.0, np.zeros(1 << BITS, dtype=np.float32)
    for fold in np.unique(folds):
        learn, judge = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
        model = fit_ftrl([rows[i] for i in learn], labels[learn], **settings)
        dense[model.places] = model.weights
        margins = np.array([model.score(rows[i], dense) for i in judge])
        loss += float(np.logaddexp(0, np.where(labels[judge] == 1, -margins, margins)).sum())
        dense[model.places] = 0
    return loss / len(rows)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Toxicity:
    """Fit on at most `most` labelled documents outside the held-out fold."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(x).astype(np.int32).tobytes() for x in features(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                                   "places": pa.array(found, pa.binary())})

    sample = training_texts(docs, labels, "toxic", most).select("doc_id", "text", "label")
    table = sample.mapInArrow(rows, "doc_id long, label int, places binary").toArrow().sort_by("doc_id")
    return fit_ftrl([np.frombuffer(x.as_py(), np.int32) for x in table["places"]], table["label"].to_numpy())


def toxicity_score(text: str | Column, model: Toxicity) -> Column:
    """Probability that a text is toxic; null and empty texts get the base rate."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of `docs` (doc_id, text): doc_id, held_out, score, predicted.

    Other columns are ignored; repeated rows get equal scores.
    """
    model = fit_toxicity(docs, labels, most)
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all `documents`, learnt from `labels`."""
    return score_toxicity(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "labels")))
