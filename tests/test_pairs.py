"""Pair operators against a brute-force count over small hand-built rows."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cobasket.operators import items as item_ops
from cobasket.operators import pairs as pair_ops
from conftest import rows_of

ITEM_SCHEMA = "order_id bigint, product_id bigint"

# Odd rows on purpose: repeated rows, a product bought three times, null ids,
# a single-row order, an order whose rows all hold one product, ids that sort
# differently as text (9 < 10), and an order split across the list.
ODD_ROWS = [
    (1, 10), (1, 9), (1, 10), (1, 3),
    (2, 9), (2, 10),
    (3, 5),
    (4, 7), (4, 7), (4, 7),
    (5, 1), (5, 2), (5, 3),
    (None, 1), (6, None), (None, None),
    (1, 3), (2, 9), (5, 100000),
]


def brute_pairs(rows):
    """Every ordered pair of rows (i, j) of one order, i = j included."""
    by_order = {}
    for o, p in rows:
        if o is None or p is None:
            continue
        by_order.setdefault(o, []).append(p)
    for products in by_order.values():
        for a, b in itertools.product(products, repeat=2):
            yield a, b


def brute_counts(rows):
    return Counter((a, b) for a, b in brute_pairs(rows) if a < b)


def wide_rows():
    """One wide order of 40 distinct products with repeats, plus small ones."""
    rows = [(7, p) for p in range(1, 41)] + [(7, 5), (7, 5), (7, 33)]
    rows += [(8, 2), (8, 3), (9, 4)]
    return rows


@pytest.fixture()
def odd_items(spark):
    return spark.createDataFrame(ODD_ROWS, ITEM_SCHEMA)


def test_pair_counts_match_brute_force(spark, odd_items):
    got = {(a, b): c for a, b, c in rows_of(pair_ops.pair_counts(odd_items))}
    assert got == dict(brute_counts(ODD_ROWS))


def test_pair_counts_are_bag_products(spark, odd_items):
    got = {(a, b): c for a, b, c in rows_of(pair_ops.pair_counts(odd_items))}
    # Order 1 holds 2 rows of 10 and 2 rows of 3: the pair gains 2 * 2.
    assert got[(3, 10)] == 4
    # 9 comes before 10 as numbers.
    assert got[(9, 10)] == 2 + 2 * 1
    # No product pairs with itself, and a one-product order gives nothing.
    assert all(a < b for a, b in got)
    assert not any(7 in pair for pair in got)


@pytest.mark.parametrize("bucket_rows", [1, 2, 7, 1024])
def test_wide_orders_split_into_buckets_keep_every_pair(spark, bucket_rows):
    rows = wide_rows()
    items = spark.createDataFrame(rows, ITEM_SCHEMA)
    got = {(a, b): c for a, b, c in rows_of(pair_ops.pair_counts(items, bucket_rows))}
    assert got == dict(brute_counts(rows))


def test_order_width_counts_distinct_products_not_rows(spark):
    # Five products bought three times each: width 5, so 3 buckets of 2.
    rows = [(1, p) for p in range(5) for _ in range(3)] + [(2, 1), (2, 2)]
    weighted = pair_ops.weighted_items(spark.createDataFrame(rows, ITEM_SCHEMA))
    tagged = pair_ops._bucketed(weighted, 2, ("m",), "m")
    buckets = {o: s for o, s in rows_of(tagged.select("order_id", "s").distinct())}
    assert buckets == {1: 3, 2: 1}
    got = {(a, b): c for a, b, c in rows_of(pair_ops.pair_counts(spark.createDataFrame(rows, ITEM_SCHEMA), 2))}
    assert got == dict(brute_counts(rows))


@pytest.mark.parametrize("bucket_rows", [3, 1024])
def test_expand_and_canonical_pairs_match_brute_force(spark, bucket_rows):
    rows = wide_rows() + ODD_ROWS
    items = spark.createDataFrame(rows, ITEM_SCHEMA)
    expanded = Counter(rows_of(pair_ops.expand_pairs(items, bucket_rows)))
    assert expanded == Counter(brute_pairs(rows))
    canonical = Counter(rows_of(pair_ops.canonical_pairs(items, bucket_rows)))
    assert canonical == Counter((a, b) for a, b in brute_pairs(rows) if a < b)


def test_build_baskets_keeps_repeats(spark, odd_items):
    got = dict(rows_of(pair_ops.build_baskets(odd_items)))
    assert got[1] == (3, 3, 9, 10, 10)
    assert got[4] == (7, 7, 7)
    assert got[3] == (5,)
    assert 6 not in got and None not in got


def test_max_and_top_pairs_keep_ties(spark):
    rows = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (3, 4), (4, 3), (4, 4), (5, 5), (5, 6)]
    counts = pair_ops.pair_counts(spark.createDataFrame(rows, ITEM_SCHEMA))
    assert rows_of(pair_ops.max_pair_count(counts)) == [(2,)]
    assert rows_of(pair_ops.top_pairs(counts)) == [(1, 2, 2), (3, 4, 2)]


def test_max_pair_count_of_nothing_is_null(spark):
    counts = pair_ops.pair_counts(spark.createDataFrame([(1, 1)], ITEM_SCHEMA))
    assert rows_of(pair_ops.max_pair_count(counts)) == [(None,)]
    assert rows_of(pair_ops.top_pairs(counts)) == []


def test_replicated_items_grow_counts_by_square(spark, odd_items):
    base = {(a, b): c for a, b, c in rows_of(pair_ops.pair_counts(odd_items))}
    for k in (1, 2, 3):
        stacked = item_ops.replicate_items(odd_items, k)
        assert stacked.count() == k * len(ODD_ROWS)
        got = {(a, b): c for a, b, c in rows_of(pair_ops.pair_counts(stacked))}
        assert got == {pair: c * k * k for pair, c in base.items()}


def test_distribute_keeps_rows_and_colocates_orders(spark, odd_items):
    spread = item_ops.distribute(odd_items, 4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(rows_of(spread), key=repr) == sorted(rows_of(odd_items), key=repr)
    tagged = spread.select("order_id", F.spark_partition_id().alias("part"))
    per_order = tagged.groupBy("order_id").agg(F.countDistinct("part").alias("n")).collect()
    assert all(r.n == 1 for r in per_order)


def test_profile_counts_what_a_run_will_form(spark, odd_items):
    (profile,) = item_ops.profile_items(odd_items).collect()
    clean = [(o, p) for o, p in ODD_ROWS if o is not None and p is not None]
    assert profile.n_rows == len(ODD_ROWS)
    assert profile.n_orders == len({o for o, _ in clean})
    assert profile.total_pairs == sum(brute_counts(ODD_ROWS).values())


def test_distribute_uses_twice_the_cores_by_default(spark, odd_items):
    # Unset, four executors of four cores are assumed.
    want = 2 * max(4 * 4, spark.sparkContext.defaultParallelism)
    spread = item_ops.distribute(odd_items)
    assert spread.rdd.getNumPartitions() == want
    assert same_rows(spread, odd_items)
    with pytest.raises(ValueError):
        item_ops.distribute(odd_items, 0)


def same_rows(a, b) -> bool:
    return rows_of(a) == rows_of(b)
