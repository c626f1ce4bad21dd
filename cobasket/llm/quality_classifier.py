"""Quality classifier: logistic regression over hashed word n-grams.

The model learns from labelled texts, one after the other, by
follow-the-regularised-leader updates with a step size for each weight. A text
is a sparse vector of length 1 over its distinct n-grams, and its score is the
logistic function of a dot product with the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_BITS = 18
#: Labelled texts to learn from, at most; further ones improve the model little.
MAX_TRAINING_ROWS = 20_000
#: Passes over the labelled texts: this many, and more over few texts, up to so many updates.
MIN_PASSES = 3
MIN_UPDATES = 60_000
#: Per-weight step size, its damping, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.001, 0.01
THRESHOLD = 0.3
#: One of so many documents is held out from learning.
FOLDS = 5


class Sparse(NamedTuple):
    """A text's features and their values."""

    at: np.ndarray
    x: np.ndarray


def features(text: str | None) -> Sparse:
    """Hashed words and word pairs of the whole text, and last a constant 1.

    The square of a value is the n-gram's share of all. A word that follows itself
    counts as one common pair, whatever the word.
    """
    words = np.fromiter(map(crc32, (text or "").encode("utf-8").split()), np.uint64)
    first, second = words[:-1], words[1:]
    pairs = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F))
    pairs[first == second] = 1 << 63
    hashed = np.concatenate([words * np.uint64(0x9E3779B97F4A7C15), pairs]) >> np.uint64(64 - FEATURE_BITS)
    at, counts = np.unique(hashed.astype(np.int64), return_counts=True)
    return Sparse(np.append(at, 1 << FEATURE_BITS), np.append(np.sqrt(counts / max(len(hashed), 1)), 1.0))


def logistic(x: float) -> float:
    return 1 / (1 + math.exp(-min(max(x, -35.0), 35.0)))


def fit(examples: list[tuple[Sparse, int]]) -> np.ndarray:
    """Weights learned from (features, label 0 or 1) pairs in their order."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights_at(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) > L1, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(max(MIN_PASSES, MIN_UPDATES // max(len(examples), 1)) if examples else 0):
        for (at, x), label in examples:
            w = weights_at(at)
            g = (logistic(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights_at(slice(None)).astype(np.float32)


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning; a null key isn't."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> np.ndarray:
    """Weights learned from documents with a label, held-out ones excepted.

    Uses the ``MAX_TRAINING_ROWS`` labelled keys that come first in the order of a
    hash. Of several labels of a key the lowest counts; null labels are left out.
    Without labelled documents all weights are 0.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING_ROWS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(i, features(t), y) for b in batches for i, t, y in zip(b["doc_id"], b["text"], b["label"], strict=True)]
        rows.sort(key=lambda r: crc32(str(r[0]).encode()))
        yield pd.DataFrame({"weights": [fit([(sparse, y) for _, sparse, y in rows]).tobytes()]})

    rows = texts.coalesce(1).mapInPandas(fitted, "weights binary").collect()
    # An empty table has no partition that could give weights.
    return np.frombuffer(rows[0]["weights"], np.float32) if rows else np.zeros((1 << FEATURE_BITS) + 1, np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for the whole text; null and empty texts get that of no words."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        sparse = map(features, texts)
        return pd.Series([logistic(weights[s.at] @ s.x) for s in sparse], dtype="float64")

    return scored(F.coalesce(text, F.lit("")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every document, learned from the ``labels`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    weights = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
