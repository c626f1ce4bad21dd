"""Short fingerprints of documents that tell how alike two texts are.

Each window of five words is hashed once. The first bits of a hash choose one of
the fingerprint's bins, and a bin keeps its smallest hash. An empty bin copies
one that isn't. Which one depends on a hash of the two bins' numbers alone, so all
texts draw alike. Only the last 8 bits of each bin are kept; two texts agree in
those by chance once in 256 bins, for which the estimated likeness is corrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm.words import let, shingle_hashes, words_of

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8
SHIFT = 64 - BIN_BITS
KEPT = (1 << KEPT_BITS) - 1
#: The largest hash of each bin in ascending order; it stands for an empty bin.
EMPTY = [((b - BINS // 2 + 1) << SHIFT) - 1 for b in range(BINS)]
#: Documents are put in order within ranges of ids that hold about so many of them, or within this many ranges.
ROWS_PER_BLOCK = 1024
MAX_BLOCKS = 1 << 13


def fingerprint(text: Column) -> Column:
    """Fingerprint as hexadecimal text, two digits a bin.

    Texts of fewer than five words are one window. All texts without a word,
    null ones included, share one fingerprint.
    """

    digits = F.array(*[F.lit(f"{n:02x}") for n in range(KEPT + 1)])

    def of_minima(minima: Column) -> Column:
        def is_empty(x: Column) -> Column:
            return x.bitwiseAND((1 << SHIFT) - 1) == (1 << SHIFT) - 1

        def place(number: Column) -> Column:
            return F.xxhash64(number).bitwiseAND(~KEPT)

        def filled(used: Column) -> Column:
            def drawn(i: Column) -> Column:
                nearest = let(place(i), lambda c: F.array_min(F.transform(used, lambda y: y.bitwiseXOR(c))))
                return nearest.bitwiseAND(KEPT)

            return F.array_join(
                F.transform(
                    minima,
                    lambda x, i: F.get(digits, F.when(is_empty(x), drawn(i)).otherwise(x.bitwiseAND(KEPT)).cast("int")),
                ),
                "",
            )

        used = F.transform(
            F.filter(minima, lambda x: ~is_empty(x)),
            lambda x: place(F.shiftright(x, SHIFT)).bitwiseOR(x.bitwiseAND(KEPT)),
        )
        return let(used, filled)

    def of_hashes(hashes: Column) -> Column:
        ordered = F.sort_array(F.concat(hashes, F.array(*map(F.lit, EMPTY))))

        def starts_bin(s: Column) -> Column:
            return F.filter(
                s, lambda x, i: (i == 0) | (F.shiftright(F.get(s, i - 1), SHIFT) != F.shiftright(x, SHIFT))
            )

        return let(let(ordered, starts_bin), of_minima)

    hashes = let(words_of(text), lambda w: shingle_hashes(w, SHINGLE_WORDS))
    return let(hashes, lambda h: of_hashes(F.when(F.size(h) == 0, F.array(F.xxhash64(F.lit("")))).otherwise(h)))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of word windows that two texts have in common, from 0 to 1."""
    bins = [F.regexp_extract_all(f, F.lit(".."), F.lit(0)) for f in (one, other)]
    same = F.filter(F.zip_with(*bins, lambda a, b: a == b), lambda equal: equal)
    chance = 1 / (KEPT + 1)
    return F.greatest((F.size(same) / BINS - chance) / (1 - chance), F.lit(0.0))


def block_of(docs: DataFrame, key: str) -> Column:
    """Number of the range that the integer ``key`` lies in; ranges hold about as many rows each, however uneven the keys are."""
    n = min(docs.count() // ROWS_PER_BLOCK, MAX_BLOCKS - 1)
    shares = [i / (n + 1) for i in range(1, n + 1)]
    found = docs.agg(F.percentile_approx(key, shares, 4 * MAX_BLOCKS)).first()[0] if n else None
    starts = sorted({*(found or [])})
    if not starts:
        return F.when(F.col(key).isNull(), -1).otherwise(0)
    table = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))])

    def search(at: Column, step: Column) -> Column:
        return F.when(F.get(table, at + step - 1) <= F.col(key), at + step).otherwise(at)

    return F.when(F.col(key).isNull(), -1).otherwise(F.aggregate(steps, F.lit(0), search))


def with_next(docs: DataFrame, key: str, tie: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next lower key; the last row's next is the first.

    Rows are ordered within ranges of the integer key. The first row of each range
    is also sent to the range before it, so that no task sees all rows. Null keys
    come last; rows with one key are in the order of a hash of the column ``tie``.
    An empty table stays empty.
    """
    placed = docs.withColumns({"_block": block_of(docs.select(key), key), "_hash": F.xxhash64(tie)})
    firsts = placed.groupBy("_block").agg(F.max(F.struct(F.col(key).alias("k"), F.col("_hash").alias("h"))).alias("first"))
    down = Window.orderBy(F.desc("_block"))  # one row a range, at most MAX_BLOCKS + 1
    guests = firsts.select(
        F.col("first.k").alias("_k"),
        F.col("first.h").alias("_h"),
        F.coalesce(F.lag("_block").over(down), F.min("_block").over(Window.partitionBy())).alias("_guest_of"),
    )
    own = F.struct(F.lit(False).alias("guest"), F.col("_block").alias("block"))
    guest = F.struct(F.lit(True).alias("guest"), F.col("_guest_of").alias("block"))
    is_first = F.col(key).eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h"))
    sent = placed.join(F.broadcast(guests), is_first, "left").withColumn(
        "_to", F.explode(F.when(F.col("_guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest)))
    )
    order = Window.partitionBy("_to.block").orderBy("_to.guest", F.desc_nulls_last(key), F.desc("_hash"))
    return (
        sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where(~F.col("_to.guest"))
        .select(*docs.columns, *[f"next_{c}" for c in columns])
    )


def edited(text: Column, other: Column) -> Column:
    """``text`` with its second half replaced by as many characters from the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substr(text, F.lit(1), F.length(text) - half), F.substr(other, F.lit(1), half))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` in ``folder`` and of their texts after an edit.

    The edit puts the beginning of the next document in place of the second half. A null
    text counts as empty, equal texts have equal fingerprints, and no documents give no rows.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prints = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
    pairs = with_next(prints, "doc_id", "text", ["text", "fingerprint"]).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    both = pairs.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return both.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
