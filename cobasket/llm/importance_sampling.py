"""Draws the documents of a corpus that read most like a target set of texts.

Features are single words and pairs of neighbouring words, hashed into a fixed number of
buckets. A bucket gains by how much more frequent it is in the target than in the corpus,
and a document weighs the mean gain of its features. Noise drawn from the document's id
turns the highest scores into a random draw in proportion to the weights.

Exact ranks come from parallel sorting by regular sampling: every partition sorts its
scores and gives up samples at regular distances, the sorted samples give splitters, each
segment between two splitters is sorted on its own, and counts of the segments before it
turn places within a segment into ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm.stored import stored

BUCKETS = 10_000
#: Gains, weights and scores are whole thousandths.
SCALE = 1000
SHARE_PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: Segments grow with the rows up to this many; their splitters and counts pass through the driver.
MAX_SEGMENTS = 4096
SEGMENT_ROWS = 10_000
SAMPLES_PER_SEGMENT = 16
RUN_BITS = 33

#: Lower-cases A-Z and turns all other ASCII but digits and a-z into spaces.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def feature_buckets(text: bytes | None) -> np.ndarray:
    """Bucket of each word, then of each two neighbours joined by a space."""
    words = (text or b"").translate(WORD_BYTES).split()
    single = [*map(crc32, words)]
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return np.fromiter(chain(single, pairs), np.int64) % BUCKETS


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(feature_buckets(value.as_py()), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    parts = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in the corpus, with one more feature in every bucket."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def weights(text: Column, gains: np.ndarray) -> Column:
    """Struct of ``n_features`` and ``weight``, the mean gain rounded down; 0 without features."""

    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [gains[feature_buckets(t)] for t in texts]
        return pd.DataFrame({"n_features": [len(g) for g in found], "weight": [int(g.sum()) // max(len(g), 1) for g in found]})

    return weigh(text.cast("binary"))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on the key and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def regular_splitters(scores: DataFrame, n_rows: int) -> list[int]:
    """Scores that part the rows of ``scores`` into segments of nearly equal size, lowest first."""
    segments = min(math.ceil(n_rows / SEGMENT_ROWS), MAX_SEGMENTS)
    distance = max(n_rows // max(segments * SAMPLES_PER_SEGMENT, 1), 1)
    runs = scores.select("score").sortWithinPartitions("score").select("score", F.monotonically_increasing_id().alias("id"))
    # Runs start at different offsets, so that short ones are neither left out nor count for more.
    offset = F.pmod(F.xxhash64(F.shiftright("id", RUN_BITS)), F.lit(distance))
    place = F.col("id").bitwiseAND((1 << RUN_BITS) - 1) + offset
    samples = sorted(r["score"] for r in runs.where(place % distance == 0).select("score").collect())
    return sorted({samples[i * len(samples) // segments] for i in range(1, segments)}) if samples else []


def top_ranks(scores: DataFrame, n_rows: int, n_top: int) -> DataFrame:
    """``scores`` with ``rank`` from 1 for the ``n_top`` highest, equal ones by ``key``, and null for the rest.

    ``scores`` is a stored table with ``key``, ``n_features`` and ``score``.
    """
    splitters = regular_splitters(scores, n_rows)

    @F.pandas_udf("int")
    def segment_of(score: pd.Series) -> pd.Series:
        return pd.Series(len(splitters) - np.searchsorted(splitters, score, side="right"))

    dealt = scores.withColumn("segment", segment_of("score"))
    sizes = dict(dealt.groupBy("segment").count().collect())  # MAX_SEGMENTS rows at most
    ends = [*accumulate(sizes.get(k, 0) for k in range(len(splitters) + 1))]
    drawn = min(bisect_left(ends, n_top) + 1, len(ends)) if n_top else 0
    starts = scores.sparkSession.createDataFrame([*enumerate([0, *ends][:drawn])], "segment int, start long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "key", "n_features"))
    ranked = dealt.where(F.col("segment") < drawn).withColumn("place", place).join(F.broadcast(starts), "segment")
    rank = F.col("start") + F.col("place")
    rest = dealt.where(F.col("segment") >= drawn)
    return ranked.select(*scores.columns, F.when(rank <= n_top, rank).alias("rank")).unionByName(
        rest.select(*scores.columns, F.lit(None).cast("long").alias("rank"))
    )


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    share_percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with ``min_words`` words or more, ``share_percent`` percent are drawn: those
    with a rank, which counts from 1 at the highest score. Others have a null rank. Equal
    scores go by the smaller key, a null key first. A null text is empty; texts without a
    word weigh 0. Repeated rows are drawn one by one. An empty ``docs`` gives no rows, and
    an empty ``target`` prefers rare features. Other columns of ``docs`` are not read.
    """
    gains = bucket_gains(feature_counts(docs, text), feature_counts(target))
    found = docs.select(F.col(key).alias("key"), weights(F.col(text), gains).alias("w")).select("key", "w.*")
    scored = stored(found.withColumn("score", F.col("weight") + noise(F.col("key"), seed)), "scores")
    long_enough = F.col("n_features") >= max(2 * min_words - 1, 0)
    n_rows = scored.where(long_enough).count()
    ranked = top_ranks(scored.where(long_enough), n_rows, share_percent * n_rows // 100)
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).withColumnRenamed("key", key)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the ``documents`` in ``folder``, drawn to resemble its ``benchmark`` texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return draw_like_target(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
