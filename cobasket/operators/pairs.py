"""Product-pair operators: baskets, pair expansion and exact pair counts.

Semantics.  Items are a bag of (order_id, product_id) rows; rows with a null id
are dropped.  For an order holding m rows of product x and n rows of product y
(x < y), the pair (x, y) gains m * n: repeated rows multiply, a product never
pairs with itself, and the order's rows need not be adjacent.

Plan.  Rows are first reduced to *weighted items* (order_id, product_id, m) with
a partial aggregation, so repeated rows and re-sent copies cost one row each
before any shuffle by order.  Pairs are then formed by a self-join of the
weighted items on the order id.  A single order may be very wide (in the worst
case a third of all rows), and its pairs grow with the square of its width, so
orders wider than ``bucket_rows`` distinct products are split: each product of
such an order falls into one of S = ceil(d / bucket_rows) buckets by a hash of
its id, and the join key is (order_id, bucket of the left side, bucket of the
right side).  Only bucket pairs (i, j) with i <= j are built, so every
unordered product pair of the order is formed exactly once, in a task that
handles about bucket_rows * bucket_rows candidates.  Orders within the limit
have S = 1 and are joined exactly as a plain self-join.  No group is ever
collected into a single row or task, and no pair is dropped or capped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ITEM_COLUMNS = ("order_id", "product_id")

# Distinct products of one order handled together in one join key.  An order
# with more distinct products is split into buckets of about this many.
DEFAULT_BUCKET_ROWS = 1024

# A product in this share of all item rows is frequent.
FREQUENT_SHARE = 0.001

# Pairs that one task adds up, about; each takes some 100 bytes of memory.
PAIRS_PER_TASK = 4_000_000
MOST_TASKS = 10_000
# The number of pairs is estimated from one in so many orders.
ESTIMATE_FROM = 16


def clean_items(rows: DataFrame) -> DataFrame:
    """Order items with both ids present, as (order_id bigint, product_id bigint)."""
    return rows.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
    ).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def weighted_items(items: DataFrame) -> DataFrame:
    """(order_id, product_id, m): m is the number of item rows of that product.

    Rows with a null id are dropped first.  The count runs as a partial
    aggregation before the shuffle, so repeated keys are merged map-side.
    """
    return clean_items(items).groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("m"))


def _bucketed(weighted: DataFrame, bucket_rows: int, carry: tuple[str, ...], rows: str) -> DataFrame:
    """Attach to each weighted item its order's bucket count S and its bucket b.

    Only orders wider than ``bucket_rows`` products get S > 1.  Widths are a
    two-phase count per order (partial counts before the shuffle, so a huge
    order costs one row per map task), kept only for wide orders: at most one
    row per ``bucket_rows`` distinct items.  That small table is joined to the
    items without moving them by order id; adaptive execution broadcasts it
    when its measured size allows, and otherwise splits a skewed order's rows
    over several tasks of a sort-merge join.
    """
    if bucket_rows < 1:
        raise ValueError("bucket_rows must be at least 1")
    # Every item has rows >= 1, so least(rows, 1) counts it once.  Reading the
    # row count keeps the widths' input plan identical to the one the pairs
    # read, so the shuffle of the weighted items is reused rather than run a
    # second time (a plain count(1) lets the optimizer prune the column).
    wide = (
        weighted.groupBy("order_id")
        .agg(F.sum(F.least(F.col(rows), F.lit(1))).alias("d"))
        .where(F.col("d") > bucket_rows)
        .select("order_id", F.ceil(F.col("d") / F.lit(bucket_rows)).cast("int").alias("s"))
    )
    s = F.coalesce(F.col("s"), F.lit(1))
    return weighted.join(wide, "order_id", "left").select(
        "order_id",
        "product_id",
        *carry,
        s.alias("s"),
        F.pmod(F.xxhash64("product_id"), s).cast("int").alias("b"),
    )


def weighted_pairs(
    weighted: DataFrame,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    carry: tuple[str, ...] = ("m",),
    rows: str = "m",
) -> DataFrame:
    """Each unordered pair of distinct products of an order, once per order.

    Returns (order_id, product1, product2) with product1 < product2, plus for
    each column c of ``carry`` (per-item values such as the row count m) the
    columns c1 and c2 of the two products.  Wide orders are split into buckets
    (see the module docstring), so no task forms more than about bucket_rows
    squared candidates of one order.  ``rows`` names the column holding each
    item's row count, at least 1, which sizes the buckets.
    """
    tagged = _bucketed(weighted, bucket_rows, carry, rows)
    left = tagged.select(
        "order_id",
        F.col("b").alias("lb"),
        F.explode(F.sequence(F.col("b"), F.col("s") - 1)).alias("rb"),
        F.col("product_id").alias("p1"),
        *(F.col(c).alias(f"{c}_l") for c in carry),
    )
    right = tagged.select(
        "order_id",
        F.explode(F.sequence(F.lit(0), F.col("b"))).alias("lb"),
        F.col("b").alias("rb"),
        F.col("product_id").alias("p2"),
        *(F.col(c).alias(f"{c}_r") for c in carry),
    )
    # Within one bucket keep p1 < p2; across buckets every combination is a
    # distinct product pair seen once, so order it by id.
    joined = left.join(right, ["order_id", "lb", "rb"]).where(
        (F.col("lb") < F.col("rb")) | (F.col("p1") < F.col("p2"))
    )
    low_first = F.col("p1") < F.col("p2")
    carried = []
    for c in carry:
        carried.append(F.when(low_first, F.col(f"{c}_l")).otherwise(F.col(f"{c}_r")).alias(f"{c}1"))
        carried.append(F.when(low_first, F.col(f"{c}_r")).otherwise(F.col(f"{c}_l")).alias(f"{c}2"))
    return joined.select(
        "order_id",
        F.least("p1", "p2").alias("product1"),
        F.greatest("p1", "p2").alias("product2"),
        *carried,
    )


def count_pairs(pairs: DataFrame, weight: Column | None = None) -> DataFrame:
    """Sum pair occurrences per (product1, product2) with partial aggregation.

    ``pairs`` holds one row per occurrence unless ``weight`` gives the number of
    occurrences a row stands for.
    """
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return pairs.groupBy("product1", "product2").agg(total.cast("bigint").alias("pair_count"))


def id_head(product: Column) -> Column:
    """A product id without its last 16 bits."""
    return F.shiftright(product, 16)


def id_tail(product: Column) -> Column:
    """The last 16 bits of a product id, less 2^15 to fit a smallint."""
    return (product.bitwiseAND(F.lit(0xFFFF)) - F.lit(1 << 15)).cast("smallint")


def whole_id(head: Column, tail: Column) -> Column:
    return F.shiftleft(head, 16).bitwiseOR(tail.cast("bigint") + F.lit(1 << 15))


def companion_lists(weighted: DataFrame, rows: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, carry: tuple[str, ...] = ("m",)) -> DataFrame:
    """(product_id, heads, tails) and the columns of ``carry``: each product of an order with a list of others in it.

    Each unordered pair of distinct products of an order is in one list, that of its rarer
    product, so no product gets a large share of all pairs. Companions are given by the
    ``heads`` and ``tails`` of their ids, since heads are mostly alike and so take little space
    in a shuffle. Each column c of ``carry`` has the product's value, and c_others those of the
    companions. ``weighted`` has one row per order and product, and ``rows`` the items it comes
    from, which tell wide orders and frequent products. The last column of ``carry`` is the
    row count, at least 1.
    """
    products = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # 1 / FREQUENT_SHARE rows at most. The others count as equally rare.
    frequent = products.join(F.broadcast(products.agg(F.sum("n").alias("total"))), F.col("n") >= F.col("total") * FREQUENT_SHARE).select("product_id", "n")
    # One row per ``bucket_rows`` item rows at most.
    wide = F.broadcast(rows.groupBy("order_id").count().where(F.col("count") > bucket_rows).select("order_id"))
    ranked = weighted.join(F.broadcast(frequent), "product_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    baskets = (
        ranked.join(wide, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "product_id", *carry))).alias("entries"))
        .select(*(F.col(f"entries.{c}").alias(f"{c}_all") for c in ("product_id", *carry)))
        .withColumns({"heads": F.transform("product_id_all", id_head), "tails": F.transform("product_id_all", id_tail)})
    )

    def later(column: str) -> Column:
        return F.slice(column, F.col("i") + 2, F.size(column))

    lists = (
        baskets.select("*", F.posexplode("product_id_all").alias("i", "product_id"))
        .where(F.col("i") + 1 < F.size("product_id_all"))
        .select(
            "product_id",
            *(later(c).alias(c) for c in ("heads", "tails")),
            *(F.get(f"{c}_all", F.col("i")).alias(c) for c in carry),
            *(later(f"{c}_all").alias(f"{c}_others") for c in carry),
        )
    )
    pairs = weighted_pairs(ranked.join(wide, "order_id", "left_semi"), bucket_rows, ("n", *carry), rows=carry[-1])
    first, second = (F.struct(F.col(f"product{side}").alias("product_id"), *(F.col(f"{c}{side}").alias(c) for c in carry)) for side in "12")
    first_is_rarer = F.col("n1") <= F.col("n2")
    sides = pairs.select(F.when(first_is_rarer, first).otherwise(second).alias("own"), F.when(first_is_rarer, second).otherwise(first).alias("other"))
    single = sides.select(
        "own.product_id",
        F.array(id_head(F.col("other.product_id"))).alias("heads"),
        F.array(id_tail(F.col("other.product_id"))).alias("tails"),
        *(F.col(f"own.{c}").alias(c) for c in carry),
        *(F.array(f"other.{c}").alias(f"{c}_others") for c in carry),
    )
    return lists.unionByName(single)


def tasks_for(spark: SparkSession, n_pairs: float) -> int:
    """How many partitions to add up ``n_pairs`` in, so that the memory of a task doesn't grow with them."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(math.ceil(n_pairs / PAIRS_PER_TASK), MOST_TASKS))


def estimated_pairs(rows: DataFrame) -> float:
    """About how many pairs the orders of ``rows`` have. It only serves to choose a number of partitions."""
    some = clean_items(rows).where(F.pmod(F.xxhash64("order_id"), F.lit(ESTIMATE_FROM)) == 0).distinct()
    widths = some.groupBy("order_id").agg(F.count(F.lit(1)).cast("double").alias("d"))
    return ESTIMATE_FROM * (widths.agg(F.sum(F.col("d") * (F.col("d") - 1) / 2)).first()[0] or 0)


def gathered_pairs(weighted: DataFrame, rows: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, carry: tuple[str, ...] = ("m",)) -> DataFrame:
    """(product_id, companion_id), each pair of an order once, with c1 and c2 for each column c of ``carry``.

    A pair is the same way round in all orders, and its rows are in one partition, so grouping
    by pair moves nothing. Pairs far outnumber items, so they are shuffled as lists of
    companions and only formed afterwards. See ``companion_lists`` for the arguments.
    """
    # Fixed, as partitions merged by the size of lists could hold too many pairs.
    n_partitions = tasks_for(rows.sparkSession, estimated_pairs(rows))
    return (
        companion_lists(weighted, rows, bucket_rows, carry)
        .repartition(n_partitions, "product_id")
        .select("*", F.posexplode("tails").alias("i", "tail"))
        .select(
            "product_id",
            whole_id(F.get("heads", F.col("i")), F.col("tail")).alias("companion_id"),
            *(F.col(c).alias(f"{c}1") for c in carry),
            *(F.get(f"{c}_others", F.col("i")).alias(f"{c}2") for c in carry),
        )
    )


def by_lower_id(sums: DataFrame) -> DataFrame:
    """``sums`` with product1 < product2 instead of product_id and companion_id."""
    others = [c for c in sums.columns if c not in ("product_id", "companion_id")]
    return sums.select(F.least("product_id", "companion_id").alias("product1"), F.greatest("product_id", "companion_id").alias("product2"), *others)


def _summed_pairs(items: DataFrame, bucket_rows: int) -> DataFrame:
    """(product_id, companion_id, pair_count), the pairs of one product in one partition."""
    pairs = gathered_pairs(weighted_items(items), clean_items(items), bucket_rows)
    return pairs.groupBy("product_id", "companion_id").agg(F.sum(F.col("m1") * F.col("m2")).cast("bigint").alias("pair_count"))


def pair_counts(items: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """(product1, product2, pair_count) for every pair bought in a common order.

    pair_count is the sum over orders of m1 * m2.  Unseen pairs have no row;
    there is no minimum count and no limit.
    """
    return by_lower_id(_summed_pairs(items, bucket_rows))


def pair_counts_in_one_partition(items: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``pair_counts`` gathered in one partition, for a report that must be a single file.

    Counts travel there as one list a product, in order of the companions' ids, which takes
    a fraction of the space of single rows or lines.
    """
    entries = F.sort_array(F.collect_list(F.struct("companion_id", "pair_count"))).alias("entries")
    lists = _summed_pairs(items, bucket_rows).groupBy("product_id").agg(entries).select("product_id", "entries.companion_id", "entries.pair_count")
    columns = ("companion_id", "pair_count")
    parts = {"heads": id_head, "tails": id_tail}
    packed = lists.select("product_id", *(F.transform(c, part).alias(f"{c}_{name}") for c in columns for name, part in parts.items()))
    one = packed.repartition(1).select("*", F.posexplode("companion_id_tails").alias("i", "tail"))
    return by_lower_id(one.select("product_id", *(whole_id(*(F.get(f"{c}_{name}", F.col("i")) for name in parts)).alias(c) for c in columns)))


def build_baskets(items: DataFrame) -> DataFrame:
    """(order_id, products): every item row of the order, repeats kept, ascending.

    Repeats are merged into (product, m) before the shuffle by order, and the
    array is rebuilt from them, so the collected group holds one entry per
    distinct product rather than per row.
    """
    weighted = weighted_items(items)
    grouped = weighted.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "m"))).alias("entries")
    )
    products = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["product_id"], e["m"].cast("int"))))
    return grouped.select("order_id", products.alias("products"))


def _repeat_rows(df: DataFrame, *times: str) -> DataFrame:
    """Emit each row as often as the product of its ``times`` columns, one generator for each."""
    for name in times:
        df = df.withColumn("_copy", F.explode(F.sequence(F.lit(1), name))).drop("_copy")
    return df


def canonical_pairs(items: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The bag of row pairs (product1 < product2) within each order.

    An order with m rows of x and n rows of y, x < y, gives m * n rows (x, y).
    The order id is not returned.
    """
    pairs = weighted_pairs(weighted_items(items), bucket_rows)
    return _repeat_rows(pairs, "m1", "m2").select("product1", "product2")


def expand_pairs(items: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every ordered pair of rows (i, j) within each order, i = j included.

    An order of n rows gives n * n rows.  Built from the canonical pairs in both
    orientations plus each product paired with itself m * m times, so the wide
    order handling of ``weighted_pairs`` applies here too.
    """
    weighted = weighted_items(items)
    both = F.explode(
        F.array(
            F.struct("product1", "product2"),
            F.struct(F.col("product2").alias("product1"), F.col("product1").alias("product2")),
        )
    )
    pairs = weighted_pairs(weighted, bucket_rows).select("m1", "m2", both.alias("pair")).select("pair.*", "m1", "m2")
    same = weighted.select(
        F.col("product_id").alias("product1"),
        F.col("product_id").alias("product2"),
        F.col("m").alias("m1"),
        F.col("m").alias("m2"),
    )
    return _repeat_rows(pairs.unionByName(same), "m1", "m2").select("product1", "product2")


def max_pair_count(counts: DataFrame) -> DataFrame:
    """One row: the highest pair_count, null when there is no pair."""
    return counts.agg(F.max("pair_count").cast("bigint").alias("max_count"))


def top_pairs(counts: DataFrame) -> DataFrame:
    """Every pair whose count equals the highest count, ties included.

    The maximum is a global aggregate of exactly one row, so broadcasting it is
    bounded; the semi join keeps the counts partitioned as they are.
    """
    maximum = max_pair_count(counts)
    return counts.join(F.broadcast(maximum), F.col("pair_count") == F.col("max_count"), "left_semi")
