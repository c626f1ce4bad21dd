"""Groups of near-duplicate documents, found without comparing all pairs.

A document is the set of its word shingles. Universal hash functions give each
set a signature of minima; sets that agree in a whole band of their signatures
are candidates. Links are confirmed on the full sets, and linked documents form
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.components import connected_components
from cobasket.llm.stored import small, stored

#: Minima per band, and bands. Sets alike to 0.85 share no band once in ten million times.
BAND_ROWS = 5
BANDS = 28

_random = np.random.default_rng(7)
MULTIPLIERS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Multiplying by it undoes a multiplication by BASE.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers in which every bit depends on all."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64)


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted hashes of the distinct windows of ``k`` words, with A to Z in lower case.

    Fewer words are one window; no word gives an empty set.
    """
    data = np.frombuffer((text or "").encode("utf-8").lower(), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), dtype=np.uint64)])
    words = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    width = min(k, len(words))
    windows = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        windows = mixed(windows * BASE + words[i : len(words) - width + 1 + i])
    return np.unique(windows)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minima of the set under each hash function, by their upper 32 bits."""
    minima = np.full(len(MULTIPLIERS), np.uint64(2**64 - 1))
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096]
        np.minimum(minima, (MULTIPLIERS[:, None] * part + OFFSETS[:, None]).min(axis=1), out=minima)
    return (minima >> np.uint64(32)).astype(np.uint32)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each band; equal keys mean equal bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, BAND_ROWS).T:
        keys = mixed(keys * BASE + column)
    return keys.view(np.int64)


#: Largest difference between estimated and true likeness that signatures are trusted with.
MARGIN = 0.2
#: Clusters of candidates are compared in blocks of so many, and in so many blocks at most.
BLOCK_SETS = 128
MAX_BLOCKS = 32


def set_key(hashes: np.ndarray) -> int:
    """One number for a whole set."""
    return int(np.bitwise_xor.reduce(mixed(hashes + BASE)) ^ mixed(np.array([len(hashes)], np.uint64))[0]) - (1 << 63)


def signed_documents(docs: DataFrame, k: int) -> DataFrame:
    """For each document ``at``, its set's size, key (``node``) and band keys; no node for an empty set.

    ``at`` tells documents apart that share a ``doc_id`` or have none, and puts the latter last.
    """

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, k) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_shingles": [len(s) for s in sets],
                    "node": pd.array([set_key(s) if len(s) else None for s in sets], "Int64"),
                    "bands": [band_keys(signature(s)) if len(s) else None for s in sets],
                }
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    found = rows.mapInPandas(signed, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>")
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    return found.select(at.alias("at"), "n_shingles", "node", "bands")


def candidate_clusters(nodes: DataFrame) -> DataFrame:
    """``leader`` and ``node``: sets that share a band are in a cluster together.

    Of the sets with one band key, the one that shares most bands with others leads.
    Bands of a family of near copies so have few leaders, and few clusters.
    """
    rows = nodes.select("node", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(rows.join(sizes, "band"), "shared-bands")
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    leads = shared.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    return shared.join(stored(leads, "band-leaders"), "band").select("leader", "node").distinct()


def full_sets(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """``node``, ``shingles`` and ``minima`` for the ``wanted`` nodes, from the documents ``at`` that hold them."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for node, text in zip(batch["node"], batch["text"], strict=True):
                s = shingle_set(text, k)
                if len(s) and set_key(s) == node:
                    rows.append((node, s.tobytes(), signature(s).astype(np.uint16).tobytes()))
            yield pd.DataFrame(rows, columns=["node", "shingles", "minima"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("_id"), F.xxhash64("text").alias("_text_key"), "text")
    same = F.col("_id").eqNullSafe(F.col("at.doc_id")) & (F.col("_text_key") == F.col("at.text_key"))
    held = texts.join(small(wanted), same).select("node", "text")
    return held.mapInPandas(sets, "node bigint, shingles binary, minima binary").dropDuplicates(["node"])


def linked_sets(sets: list[np.ndarray], minima: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which confirmed links connect, as few as possible.

    Starts from any set, finds all sets linked with it, goes on from these, and so
    on. Sets that are connected already needn't be compared with each other.
    """
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(dense, np.cumsum([len(s) for s in sets])[:-1])
    found, left, marked = [], np.arange(len(sets)), np.zeros(len(dense), bool)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        for at in reached:
            if not len(left):
                break
            marked[parts[at]] = True
            alike = (minima[left] == minima[at]).mean(axis=1) >= percent / 100 - MARGIN
            linked = np.zeros(len(left), bool)
            for i in np.flatnonzero(alike):
                other = parts[left[i]]
                common = int(marked[other].sum())
                linked[i] = 100 * common >= percent * (len(parts[at]) + len(other) - common)
            marked[parts[at]] = False
            found += [(at, int(i)) for i in left[linked]]
            reached += left[linked].tolist()
            left = left[~linked]
    return found


def confirmed_links(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets of a cluster whose likeness reaches ``percent``.

    A large cluster is cut into blocks, and each two blocks are compared by a task
    of their own.
    """

    def links(group: pd.DataFrame) -> pd.DataFrame:
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        minima = np.stack([np.frombuffer(m, np.uint16) for m in group["minima"]])
        nodes = group["node"].to_numpy()
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in linked_sets(shingles, minima, percent)], columns=["a", "b"])

    clusters = stored(clusters, "clusters")
    sizes = stored(clusters.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1"), "cluster-sizes")
    blocks = F.least(F.ceil(F.col("n") / BLOCK_SETS), F.lit(MAX_BLOCKS)).cast("int")
    placed = clusters.join(sizes, "leader").select("leader", "node", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    pairs = placed.select("leader", "node", F.explode(met).alias("pair"))
    return pairs.join(sets, "node").groupBy("leader", "pair").applyInPandas(links, "a bigint, b bigint")


def grouped_documents(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """For each document ``at``, ``n_shingles`` and ``first``, the ``at`` of the first document reachable by links."""
    signed = stored(signed_documents(docs, k), "signed")
    nodes = stored(
        signed.where("node IS NOT NULL").groupBy("node").agg(F.min("at").alias("at"), F.first("bands").alias("bands")), "nodes"
    )
    clusters = stored(candidate_clusters(nodes), "candidates")
    wanted = stored(nodes.join(clusters.select("node").distinct(), "node").select("node", "at"), "wanted")
    sets = stored(full_sets(docs, wanted, k), "full-sets")
    roots = connected_components(confirmed_links(clusters, sets, percent))
    members = stored(
        roots.join(nodes.select("node", "at"), "node").unionByName(
            roots.select("root").distinct().withColumn("node", F.col("root")).join(nodes.select("node", "at"), "node")
        ),
        "members",
    )
    firsts = stored(members.groupBy("root").agg(F.min("at").alias("first")), "component-firsts")
    linked = members.join(firsts, "root").select("node", "first")
    component = stored(
        nodes.select("node", "at").join(linked, "node", "left").select("node", F.coalesce("first", "at").alias("first")), "node-components"
    )
    return signed.drop("bands").join(component, "node", "left").select("at", "n_shingles", F.coalesce("first", "at").alias("first"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """For each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``k``-word shingles have ``percent`` of their
    union in common. ``component_id`` is the smallest ``doc_id`` reachable by links, and
    that document is kept. Documents without a word are linked with nothing. Rows that
    repeat a ``doc_id`` with another text are documents of their own, and so are those
    with a null ``doc_id``, which comes after others.
    """
    kept = F.col("at").eqNullSafe(F.col("first")).alias("kept")
    return grouped_documents(docs, k, percent).select("at.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), kept)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` in ``folder``: three-word shingles, likeness of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), k=3, percent=85)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, in its columns as they were.

    Of rows that repeat both ``doc_id`` and text one stays.
    """
    kept = F.col("at").eqNullSafe(F.col("first")).alias("kept")
    groups = stored(grouped_documents(docs, 5, 80).select(F.col("at.doc_id").alias("id"), F.col("at.text_key").alias("text_key"), kept), "groups")
    removed = stored(groups.where("NOT kept").select("id", "text_key").distinct(), "removed")
    repeated = stored(groups.where("kept").groupBy("id", "text_key").count().where("count > 1").select("id", "text_key"), "repeated")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("own_id"), F.xxhash64("text").alias("own_key"), F.struct("*").alias("row"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key"))
    left = rows.join(small(removed), same, "left_anti")
    if repeated.isEmpty():
        return left.select("row.*")
    again = left.join(small(repeated), same, "left_semi").dropDuplicates(["own_id", "own_key"])
    return left.join(small(repeated), same, "left_anti").unionByName(again).select("row.*")
