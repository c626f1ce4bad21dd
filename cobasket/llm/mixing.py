"""Mixing documents so that domains reach target shares of all tokens.

A document need not belong to one domain: a classifier learned from labelled
documents gives it a probability for each. Every document gets a rate, the number
of times it is to be used on average. Projected gradient steps move the rates from 1
until the tokens expected in each domain meet their targets.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.quality_classifier import FEATURE_BITS, Sparse, features, fit, logistic
from cobasket.llm.stored import stored
from cobasket.llm.words import words_of

#: Shares of all tokens after mixing.
TARGETS = {"plain": 0.97, "toxic": 0.03}
#: Labelled documents to learn from, at most.
MAX_TRAINING_ROWS = 20_000
EMPHASIS = 10.0
MAX_STEPS = 40
#: Largest difference from a target that ends the steps, as a share of all tokens.
TOLERANCE = 0.0005


def domain_features(text: str | None) -> Sparse:
    """The text's features with larger values, so that a few telling words in a long text count."""
    found = features(text)
    return Sparse(found.at, np.append(found.x[:-1] * EMPHASIS, 1.0))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of labelled documents; several labels of one count as toxic if any is."""
    toxic = F.max(F.coalesce("toxic", F.lit(0)))
    return labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.when(toxic == 1, "toxic").otherwise("plain").alias("domain"))


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """One row of weights for each domain, learned against all others.

    Uses the ``MAX_TRAINING_ROWS`` labelled ids that come first in the order of a hash.
    """
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(i, domain_features(t), d) for b in batches for i, t, d in zip(b["doc_id"], b["text"], b["domain"], strict=True)]
        rows.sort(key=lambda r: crc32(str(r[0]).encode()))
        yield pd.DataFrame({"weights": [fit([(x, int(d == name)) for _, x, d in rows]).tobytes() for name in domains]})

    rows = texts.coalesce(1).mapInPandas(fitted, "weights binary").collect()
    if not rows:  # an empty table has no partition that could give weights
        return np.zeros((len(domains), (1 << FEATURE_BITS) + 1), np.float32)
    return np.stack([np.frombuffer(r["weights"], np.float32) for r in rows])


def posteriors(text: Column, weights: np.ndarray) -> Column:
    """Probabilities of the domains for each text, which add up to 1."""

    @F.pandas_udf("array<double>")
    def predicted(texts: pd.Series) -> pd.Series:
        scores = ([logistic(w[x.at] @ x.x) for w in weights] for x in map(domain_features, texts))
        return pd.Series([[s / sum(row) for s in row] for row in scores], dtype="object")

    return predicted(F.coalesce(text, F.lit("")))


def rate(shares: Column, steps: list[list[float]]) -> Column:
    """Rate of a document after the given steps, none below 0.

    A step holds one number for each domain, by which the rate of a document wholly
    in that domain falls.
    """
    out = F.lit(1.0)
    if steps:
        taken = F.array(*[F.array(*map(F.lit, s)) for s in steps])
        dot = lambda s: F.aggregate(F.zip_with(shares, s, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
        out = F.aggregate(taken, out, lambda r, s: F.greatest(r - dot(s), F.lit(0.0)))
    return out


def final_rate(shares: Column, steps: list[list[float]]) -> Column:
    """The rate to two places, so that documents close to 1 are used just once.

    The steps are fitted on exact rates: rounded ones make the totals jump.
    """
    return F.round(rate(shares, steps), 2)


def fit_rates(members: DataFrame, targets: dict[str, float]) -> list[list[float]]:
    """Steps that bring the domains' expected tokens to their targets.

    ``members`` has ``tokens`` and ``shares``, in the order of ``targets``. The domain
    with the largest target keeps its tokens, and the other totals follow from it. Each
    step is the gradient of the squared gaps, scaled by how far the domains overlap in
    documents still in use. Only a few sums reach the driver at each step. A domain
    without any tokens is left alone.
    """
    domains = range(len(targets))
    wanted = np.array([*targets.values()])
    main = int(wanted.argmax())
    steps: list[list[float]] = []
    goals = None
    while len(steps) < MAX_STEPS:
        rated = members.select("tokens", "shares", rate(F.col("shares"), steps).alias("rate"))
        in_use = F.when(F.col("rate") > 0, F.col("tokens"))
        totals = [F.col("tokens") * F.col("rate") * F.get("shares", k) for k in domains]
        overlaps = [in_use * F.get("shares", j) * F.get("shares", k) for j in domains for k in domains]
        sums = np.array(rated.agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in totals + overlaps]).first())
        totals, overlaps = sums[: len(wanted)], sums[len(wanted) :].reshape(len(wanted), -1)
        if goals is None:
            goals = np.where(totals > 0, totals[main] / wanted[main] * wanted, 0.0)
        gaps = totals - goals
        if abs(gaps).max() <= TOLERANCE * goals.sum():
            break
        steps.append(np.linalg.lstsq(overlaps, gaps)[0].tolist())
    return steps


def copies(rates: Column, text_key: Column) -> Column:
    """Whole number of uses whose average is the rate, fixed by a hash of ``doc_id`` and the text's own hash.

    So documents that share a ``doc_id`` or have none get their uses one by one.
    """
    chance = F.pmod(F.xxhash64("doc_id", text_key), F.lit(1 << 20)) / (1 << 20)
    return F.floor(rates + chance).cast("int")


def fitted_mixture(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, DataFrame, list[list[float]]]:
    """Classifier weights, each document's tokens and domain shares, and the steps for its rate."""
    weights = fit_domains(docs, labelled_domains(labels), [*TARGETS])
    tokens = F.size(words_of(F.col("text"))).cast("bigint")
    shares = posteriors(F.col("text"), weights).alias("shares")
    members = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), tokens.alias("tokens"), shares), "members")
    return weights, members, fit_rates(members, TARGETS) if weights.any() else []


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, domain probabilities, rate and number of uses for all ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    _, members, steps = fitted_mixture(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    shares = [F.get("shares", k).alias(f"p_{name}") for k, name in enumerate(TARGETS)]
    rated = members.select("doc_id", "text_key", "tokens", *shares, final_rate(F.col("shares"), steps).alias("rate"))
    return rated.withColumn("copies", copies(F.col("rate"), F.col("text_key"))).drop("text_key")


def mix_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with each row as often as its rate asks for, in the columns as they were.

    A null text has no tokens and is judged like an empty one. Without labels all
    documents are alike, and all stay.
    """
    weights, _, steps = fitted_mixture(docs, labels)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), posteriors(F.col("text"), weights).alias("shares"), F.struct("*").alias("row"))
    uses = copies(final_rate(F.col("shares"), steps), F.col("text_key"))
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), uses))).select("row.*")
