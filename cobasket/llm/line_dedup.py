"""Removal of lines that repeat an earlier line, exactly or nearly.

Lines are sets of their words, and two lines match if their sets have 0.8 of their
union in common. Exact repeats are cut first. An exact set-similarity join then finds
every other line with an earlier match: the words of each line are put in order of
rarity, and two lines that match must share two neighbours among the first of these.
Lengths and positions of shared neighbours rule out most other pairs, and the rest is
compared in full.

One earlier match is enough to cut a line. Each line is therefore compared with the
earliest line of its groups at first, which settles groups of similar lines in linear time,
and only lines without a match there are compared with the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm.stored import small, stored
from cobasket.llm.words import let, words_of

PERCENT = 80
#: Words are counted by their hash in a table of fixed size. A collision makes a
#: word seem more frequent; that costs time but no match.
RARITY_BITS = 16
SCALE = 3
TOKEN_BITS = 56
#: Sets with up to this many words in all are sent to all tasks.
SMALL_WORDS = 4_000_000


def numbered_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: ``at`` (document and line number), ``line`` and its key."""
    line = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), line)
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select(F.struct("doc_id", "line_no", "text_key").alias("at"), "line", F.xxhash64("line").alias("key"))
    )


def line_words(line: Column) -> Column:
    """Words of the line; splitting at the space alone is much faster, and other white space is rare."""
    by_space = F.array_remove(F.split(line, " "), "")
    return F.when(line.rlike(r"[\x09-\x0D]"), words_of(line)).otherwise(by_space)


def rarity_table(lines: DataFrame) -> Column:
    """How frequent the words of each hash bucket are in all lines, on a logarithmic scale from 0 to 127."""
    words = lines.select(F.explode(line_words(F.col("line"))).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND((1 << RARITY_BITS) - 1).alias("bucket")).count()
    table = [0] * (1 << RARITY_BITS)
    for bucket, n in counts.collect():  # 2 ** RARITY_BITS rows at most
        table[bucket] = min(int(SCALE * math.log2(n)), 127)
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def line_set(line: Column) -> Column:
    """Hashes of the line's distinct words."""
    return F.array_distinct(F.transform(line_words(line), lambda w: F.xxhash64(w)))


def postings(lines: DataFrame, rarity: Column) -> DataFrame:
    """``token``, ``doc_id``, ``line_no``, ``key``, ``n`` and ``place``: neighbours in each line's set, of which a match must share one.

    Take sets in any fixed order of words, one of n words with x that the other lacks,
    and y the other way round. If two words in common are never neighbours in both,
    x + y words must part them, so the first that are end at place 2x + y + 2 at most.
    For sets that match, 2x + y is at most n * 2 * (100 - PERCENT) / 100. A set of one
    word has that word alone.
    """

    def by_rarity(h: Column) -> Column:
        entry = F.get(rarity, h.bitwiseAND((1 << RARITY_BITS) - 1).cast("int"))
        return F.shiftleft(entry, TOKEN_BITS).bitwiseOR(h.bitwiseAND((1 << TOKEN_BITS) - 1))

    def neighbours(words: Column) -> Column:
        n = F.size(words)
        length = F.floor(n * (2 * (100 - PERCENT)) / 100).cast("int") + 1
        both = F.transform(F.slice(words, 1, length), lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
        return F.struct(n.alias("n"), both.alias("tokens"))

    hashes = F.transform(line_words(F.col("line")), lambda w: by_rarity(F.xxhash64(w)))
    found = lines.select("at.doc_id", "at.line_no", "key", let(F.sort_array(F.array_distinct(hashes)), neighbours).alias("set"))
    return found.select("doc_id", "line_no", "key", "set.n", F.posexplode("set.tokens").alias("place", "token"))


def can_match(a: str, b: str) -> Column:
    """Whether two lines that share neighbours can be alike, by their lengths and the places of these."""
    n_a, n_b, place_a, place_b = (F.col(f"{side}.{c}") for c in ("n", "place") for side in (a, b))
    common = F.least(n_a - place_a, n_b - place_b) + F.least(place_a, place_b)
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & ((100 + PERCENT) * common >= PERCENT * (n_a + n_b))


def marks(words: Column, half: int) -> Column:
    """64 bits, each set if the set has a word whose hash points to it; ``half`` 0 and 1 split the words between them."""

    def mark(found: Column, h: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
        return F.when(F.shiftright(h, 6).bitwiseAND(1) == half, found.bitwiseOR(bit)).otherwise(found)

    return F.aggregate(words, F.lit(0).cast("long"), mark)


def marks_agree(a: str, b: str) -> Column:
    """Whether two lines can be alike by their marks: each one that differs is a word that only one of them has."""
    different = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))
    return (100 + PERCENT) * different <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def with_marks(postings: DataFrame, side: str, marked: DataFrame) -> DataFrame:
    """``postings`` with the marks of the line that ``side`` stands for, in that struct."""
    found = postings.join(small(marked), F.col(f"{side}.key") == marked["key"])
    return found.withColumn(side, F.struct(f"{side}.*", "low", "high")).drop("key", "low", "high")


def alike(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``key`` of each line whose set matches that of a line it is paired with; ``pairs`` has their keys ``a`` and ``b``."""
    pairs = stored(pairs.distinct(), "line-pairs")
    keys = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "line-keys")
    sets = stored(lines.join(small(keys), "key").select("key", line_set(F.col("line")).alias("words")), "line-sets")
    if (sets.agg(F.sum(F.size("words"))).first()[0] or 0) <= SMALL_WORDS:
        sets = F.broadcast(sets)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(side), F.col("words").alias(f"words_{side}")), side)
    common = F.size(F.array_intersect("words_a", "words_b"))
    return pairs.where((100 + PERCENT) * common >= PERCENT * (F.size("words_a") + F.size("words_b"))).select(F.col("a").alias("key")).distinct()


def near_repeats(lines: DataFrame) -> DataFrame:
    """``key`` of each line that matches an earlier one; ``lines`` are all different.

    Lines that share neighbours by chance become more frequent in a larger corpus. Their
    marks travel with them, so such pairs end where they meet and are never shuffled.
    """
    order = ["doc_id", "line_no", "key"]
    group = Window.partitionBy("token").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns = [*order, "n", "place"]
    posted = postings(lines, rarity_table(lines))
    posted = posted.select("*", F.count("token").over(group).alias("n_lines"), *[F.first(c).over(group).alias(f"first_{c}") for c in columns])
    own, first = F.struct(*columns), F.struct(*[F.col(f"first_{c}").alias(c) for c in columns])
    grouped = posted.where("n_lines > 1").select("token", "n_lines", own.alias("own"), first.alias("first"))
    # The first of each group needs no row of its own, and two lines alone only if they can match.
    useful = (F.col("own.key") != F.col("first.key")) & ((F.col("n_lines") > 2) | can_match("own", "first"))
    shared = stored(grouped.where(useful), "shared-neighbours")

    keys = stored(shared.select(F.explode(F.array("own.key", "first.key")).alias("key")).distinct(), "sharing-lines")
    words = lines.join(small(keys), "key").select("key", line_set(F.col("line")).alias("words"))
    marked = stored(words.select("key", marks(F.col("words"), 0).alias("low"), marks(F.col("words"), 1).alias("high")), "line-marks")
    later = with_marks(with_marks(shared.where(can_match("own", "first")), "own", marked), "first", marked)
    pairs = later.where(marks_agree("own", "first")).select(F.col("own.key").alias("a"), F.col("first.key").alias("b"))
    found = stored(alike(pairs, lines), "first-matches")

    others = with_marks(shared.where("n_lines > 2").select("token", "own"), "own", marked)
    rest = others.join(small(found), F.col("own.key") == F.col("key"), "left_anti")
    both = rest.join(others.withColumnRenamed("own", "other"), "token").where("other < own")
    pairs = both.where(can_match("own", "other") & marks_agree("own", "other")).select(F.col("own.key").alias("a"), F.col("other.key").alias("b"))
    return found.unionByName(alike(pairs, lines))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``removed`` for each document with such lines: the numbers of those that match an earlier one.

    Earlier means a smaller ``doc_id``, or a line further up in the same document.
    """
    lines = numbered_lines(docs)
    exact = stored(lines.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first"), "exact-repeats")
    firsts = lines.join(small(exact), "key", "left").where("first IS NULL OR at = first").drop("first")
    near = stored(near_repeats(firsts).select("key", F.lit(None).cast(exact.schema["first"].dataType).alias("first")), "near-repeats")
    verdicts = stored(exact.unionByName(near).groupBy("key").agg(F.min("first").alias("first"), (F.count("first") < F.count("*")).alias("near")), "line-verdicts")
    found = lines.select("at", "key").join(small(verdicts), "key").where("near OR at != first")
    return found.groupBy("at.doc_id", "at.text_key").agg(F.collect_set("at.line_no").alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; all other columns stay as they are.

    Lines without a word stay, and so do all documents: one whose lines all repeat has
    an empty text. A null text stays null and has no lines. Rows
    with the same ``doc_id`` and text count as one document. A null ``doc_id`` comes
    before all others.
    """
    found = stored(repeated_lines(docs), "repeated-lines")
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    joined = rows.join(small(found), F.col("row_key.doc_id").eqNullSafe(found["doc_id"]) & (F.col("row_key.text_key") == found["text_key"]), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNotNull(), kept).otherwise(F.col("row.text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in ``folder`` without lines that repeat an earlier one, and how many lines were cut.

    Lines without a word are not counted.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.col("text").alias("full_text"))

    def n_lines(text: str) -> Column:
        return F.coalesce(F.size(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))), F.lit(0))

    cut = without_repeated_lines(docs)
    return cut.select("doc_id", "text", n_lines("full_text").alias("n_lines"), (n_lines("full_text") - n_lines("text")).alias("n_removed"))
