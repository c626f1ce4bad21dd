"""Shards of near-equal size that never split a group of equal texts.

Groups lie in the order of a hash of their text. A partition into contiguous
runs is fixed by its cut points, and the best one has the smallest possible
largest shard. That capacity is found by binary search: a capacity is feasible
if filling shards greedily in group order needs no more shards than allowed.

The search never gathers all groups. It starts from the sizes of a fixed number
of equal hash ranges and splits only the ranges in which a cut can still fall,
until each of these holds a single group.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm.stored import stored

N_SHARDS = 16
#: Hash ranges at the start, as a power of two, and how finely a range is split each time.
FIRST_BITS = 14
SPLIT_BITS = 6
HASH_BITS = 62
#: Numbering inside a shard is spread over this many groups of rows.
NUMBERING_BLOCKS = 1024


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text, plus 1 so that empty texts count too."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def group_position(text: Column) -> Column:
    """Place of the text's group in the order of groups, from 0 to 2 ** HASH_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - HASH_BITS)


class HashRange(NamedTuple):
    """Groups whose position shares all but its last ``shift`` bits."""

    first: int
    last: int
    size: int
    shift: int

    @property
    def single(self) -> bool:
        return self.first == self.last


def greedy_ends(sums: list[int], capacity: int) -> list[int]:
    """Ends of the runs made by filling each up to ``capacity``; ``sums`` are running totals.

    Each item must fit the capacity.
    """
    ends, start, filled = [], 0, 0
    while start < len(sums):
        start = bisect_right(sums, filled + capacity, lo=start)
        filled = sums[start - 1]
        ends.append(start)
    return ends


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    """Smallest capacity with which greedy filling needs at most ``n_shards`` runs."""
    sums = list(accumulate(sizes))
    low, high = max(sizes, default=0), sums[-1] if sums else 0
    while low < high:
        middle = (low + high) // 2
        if len(greedy_ends(sums, middle)) <= n_shards:
            high = middle
        else:
            low = middle + 1
    return low


def undecided(ranges: list[HashRange], low: int, high: int, n_shards: int) -> list[HashRange]:
    """Ranges of several groups inside which a cut can fall for a capacity from ``low`` to ``high``.

    The j-th cut can't lie before that of filling whole ranges up to ``low``, nor
    after that of filling up to ``high`` if such ranges could be cut anywhere.
    """
    sums = [0, *accumulate(r.size for r in ranges)]
    found: set[int] = set()
    early = late = 0
    for _ in range(n_shards - 1):
        early = sums[bisect_right(sums, early + low) - 1]
        late = min(late + high, sums[-1])
        at = bisect_right(sums, late) - 1
        if at < len(ranges) and ranges[at].single:
            late = sums[at]
        found.update(range(bisect_right(sums, early) - 1, bisect_left(sums, late)))
    return [ranges[i] for i in sorted(found) if not ranges[i].single]


def range_sizes(groups: DataFrame, split: list[HashRange] | None = None) -> list[HashRange]:
    """Sizes of equal hash ranges: the first ones, or the parts of those in ``split``."""
    by_shift: dict[int, list[int]] = {}
    for r in split or []:
        by_shift.setdefault(r.shift, []).append(r.first >> r.shift)
    if split is None:
        shift, part = F.lit(HASH_BITS - FIRST_BITS), F.shiftright("position", HASH_BITS - FIRST_BITS)
    else:
        shift, part = F.lit(None).cast("int"), F.lit(None).cast("bigint")
    for width, prefixes in by_shift.items():
        inside, finer = F.shiftright("position", width).isin(prefixes), max(width - SPLIT_BITS, 0)
        shift = F.when(inside, F.lit(finer)).otherwise(shift)
        part = F.when(inside, F.shiftright("position", finer)).otherwise(part)
    sizes = (
        groups.select("position", "size", shift.alias("shift"), part.alias("part"))
        .where("part IS NOT NULL")
        .groupBy("shift", "part")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"), F.sum("size").alias("size"))
    )
    return [HashRange(r["first"], r["last"], r["size"], r["shift"]) for r in sizes.collect()]


def shard_cuts(groups: DataFrame, n_shards: int = N_SHARDS) -> list[int]:
    """Positions at which shards 1, 2, ... begin, for the smallest possible largest shard.

    ``groups`` has ``position`` and ``size``; rows with one position stay together.
    Only sums over hash ranges reach the driver: 2 ** FIRST_BITS of them, then
    2 ** SPLIT_BITS for each range that a cut may still divide.
    """
    ranges = newest = sorted(range_sizes(groups))
    low = 1
    while ranges:
        sizes = [r.size for r in ranges]
        high = smallest_capacity(sizes, n_shards)
        # Moving the best cuts to the ends of the ranges that hold them gives a partition
        # into whole ranges, larger by one such range at most.
        low = max(low, high - max((r.size for r in newest if not r.single), default=0))
        divided = undecided(ranges, low, high, n_shards)
        if not divided:
            ends = greedy_ends(list(accumulate(sizes)), high)
            return [ranges[end].first for end in ends[:-1]]
        newest = range_sizes(groups, divided)
        ranges = sorted({*ranges} - {*divided} | {*newest})
    return []


def shard_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", n_shards: int = N_SHARDS) -> DataFrame:
    """Shard and slot of every row: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Rows with equal texts share a shard; a null text equals the empty one. Slots
    number a shard's rows from 0 without gaps. Repeated and null keys are numbered
    like others. An empty table gives no rows.
    """
    rows = stored(
        docs.select(
            F.col(key).alias("key"),
            text_size(F.col(text)).alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            group_position(F.col(text)).alias("position"),
        ),
        "shard-sizes",
    )
    shard = sum(((F.col("position") >= cut).cast("int") for cut in shard_cuts(rows, n_shards)), F.lit(0))
    block = F.pmod(F.xxhash64("key", "text_crc32"), F.lit(NUMBERING_BLOCKS)).cast("int")
    placed = rows.select("key", "size", "text_crc32", shard.alias("shard"), block.alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (  # n_shards * NUMBERING_BLOCKS rows at most
        placed.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "text_crc32", "size"))
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(starts), ["shard", "block"])
        .select(
            F.col("key").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("within") - 1).cast("bigint").alias("slot"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the ``documents`` table in ``folder``, dealt to 16 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
