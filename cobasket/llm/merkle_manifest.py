"""Manifest of a data set as a hash tree, with a proof for every row.

Rows of a group are the leaves of the group's tree, in the order of their keys, and the
roots of all groups are the leaves of one more tree. Runs of ``FANOUT`` neighbours are
hashed into their parent until one node is left. A row's witness is what its parent and
all further ancestors are hashed from besides: with it, the root can be computed again
from the row alone.

Trees grow in blocks of ``BLOCK`` neighbours. Nodes are appended one by one; a run that
fills up gives each witness below it the siblings it lacked, and is itself appended one
level higher. The roots of blocks are then appended in the same way, in blocks of their
own, so no task ever holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.llm.stored import small, stored

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
DIGEST = 64
RUN_BITS = 33
NODES = "tree string, place long, size long, digest string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Hash of the values, each with its length in bytes so that no two rows read alike."""

    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def levels(size: int) -> int:
    """Levels by which a block of a tree with ``size`` nodes grows."""
    return next((n for n in range(BLOCK_LEVELS) if FANOUT**n >= size), BLOCK_LEVELS)


def grow(digests: list[str], height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the nodes ``height`` levels up, and the witness of each: siblings before and after it, level by level."""
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    open_runs: list[list[tuple[str, list]]] = [[] for _ in range(height + 1)]

    def append(level: int, node: str, below: list) -> None:
        open_runs[level].append((node, below))
        if level < height and len(open_runs[level]) == FANOUT:
            complete(level)

    def complete(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        joined = "".join(node for node, _ in run)
        for i, (_, below) in enumerate(run):
            siblings = joined[: i * DIGEST], joined[(i + 1) * DIGEST :]
            for witness in below:
                witness.append(siblings)
        append(level + 1, digest(joined), [witness for _, below in run for witness in below])

    for node, witness in zip(digests, witnesses):
        append(0, node, [witness])
    for level in range(height):
        if open_runs[level]:
            complete(level)
    return open_runs[height][0][0], witnesses


def fold(node: str, before: list[str], after: list[str]) -> str:
    """The root that a node leads to with the given siblings."""
    for left, right in zip(before, after):
        node = digest(left + node + right)
    return node


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place`` from 0 in the order of their ``tree``, and the tree's ``size``.

    Rows are sorted over all partitions, so one large tree is spread over many tasks.
    """
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(in_order.withColumn("id", F.monotonically_increasing_id()), "sorted-nodes").withColumn("run", F.shiftright("id", RUN_BITS))
    runs = rows.groupBy("tree", "run").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "run", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    numbered = rows.join(small(stored(starts, "tree-runs")), ["tree", "run"])
    return numbered.select(*nodes.columns, (F.col("id") + F.col("shift")).alias("place"), "size")


def block_of(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).alias("block")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks of ``nodes``, as nodes of the next round."""

    def root(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        tree, number, size = key
        top, _ = grow([*block.sort_values("place")["digest"]], levels(size))
        return pd.DataFrame({"tree": [tree], "place": [number], "size": [-(-size // BLOCK)], "digest": [top]})

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", block_of(), "size").applyInPandas(root, NODES)


def rounds(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the roots of their blocks, round by round, until each tree has one node."""
    found, size = [nodes], nodes.agg(F.max("size")).first()[0]
    while size is not None and (size > 1 or len(found) == 1):
        found.append(stored(block_roots(found[-1]), "block-roots"))
        size = -(-size // BLOCK)
    return found


ABOVE = "before array<string>, after array<string>, subroot string"


def witnessed(nodes: DataFrame, above: DataFrame, result, schema: str) -> DataFrame:
    """``result(node, before, after, subroot)`` for every node, from its whole witness up to the root.

    ``above`` has the witness of each block's root, by ``tree`` and ``place``.
    """
    columns = [c.strip().split()[0] for c in schema.split(", ")]

    def extend(block: pd.DataFrame, higher: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame(columns=columns)
        block = block.sort_values("place")
        before, after = [*higher["before"][0]], [*higher["after"][0]]
        _, witnesses = grow([*block["digest"]], levels(block["size"].iloc[0]))
        rows = [
            result(node, [*(left for left, _ in w), *before], [*(right for _, right in w), *after], higher["subroot"][0])
            for node, w in zip(block.itertuples(), witnesses)
        ]
        return pd.DataFrame(rows, columns=columns)

    blocks = nodes.withColumn("block", block_of()).groupBy("tree", "block")
    return blocks.cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(extend, schema)


def node_witness(node, before: list[str], after: list[str], subroot: str) -> tuple:
    return node.tree, node.place, before, after, subroot


def manifest(rows: DataFrame) -> DataFrame:
    """A proof for each row of ``rows``, which has ``group``, ``key``, ``leaf`` and ``claimed``.

    ``leaf`` is the row's digest and ``claimed`` that of the copy to be checked. Returns ``key``,
    ``leaf``, the ``subroot`` of its group, the ``root``, the hash of its witness ``proof_sha256``,
    ``folded_root``, to which the claimed digest leads, and ``verified``, whether that is the root.

    Groups stand in the order of their UTF-8 bytes and a null group comes first, as does a
    null key within its group. Equal keys are ordered by their leaves, and repeated rows are leaves of their
    own. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))  # never null, and in the same order
    leaves = stored(rows.select(tree.alias("tree"), "key", F.col("leaf").alias("digest"), "claimed"), "leaves")
    group_rounds = rounds(stored(placed(leaves, ["key", "digest"]), "placed-leaves"))
    subroots = group_rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top_rounds = rounds(stored(placed(subroots, ["name"]), "placed-subroots"))
    top = top_rounds[-1].first()
    root = top["digest"] if top else None

    above = top_rounds[-1].select("tree", "place", *[F.array().cast("array<string>").alias(c) for c in ("before", "after")], F.lit("").alias("subroot"))
    for nodes in reversed(top_rounds[:-1]):
        above = stored(witnessed(nodes, above, node_witness, f"tree string, place long, {ABOVE}"), "witnesses")
    named = top_rounds[0].select("place", F.col("name").alias("group_tree"), "digest")
    above = above.join(named, "place").select(F.col("group_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"))
    for nodes in reversed(group_rounds[1:-1]):
        above = stored(witnessed(nodes, above, node_witness, f"tree string, place long, {ABOVE}"), "witnesses")

    def proof(node, before: list[str], after: list[str], subroot: str) -> tuple:
        siblings = digest("".join(left + right for left, right in zip(before, after)))
        return node.key, node.digest, subroot, siblings, fold(node.claimed, before, after)

    by_text = group_rounds[0].withColumn("key", F.col("key").cast("string"))  # pandas would round long keys beside null ones
    proofs = witnessed(by_text, above, proof, "key string, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proofs.select(F.col("key").cast(rows.schema["key"].dataType).alias("key"), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
