"""Pairs shuffled as lists of companions: any ids, any widths, and no product with most of the pairs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from cobasket.operators import items, pairs


def test_counts_of_any_ids_in_narrow_and_wide_orders(spark):
    ids = [-(2**63), -65537, -1, 0, 7, 32768, 65535, 65536, 2**40 + 5, 2**63 - 1]
    rows = [(o, p) for o in range(6) for i, p in enumerate(ids) if (i * o) % 4 != 3 for _ in range(1 + (i + o) % 3)]
    rows += [(None, 7), (1, None), (9, 7)]
    want = Counter()
    for o in range(6):
        m = Counter(p for order, p in rows if order == o and p is not None)
        for a, b in combinations(sorted(m), 2):
            want[a, b] += m[a] * m[b]
    items = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    for bucket_rows in (2, 18, 1024):
        got = {(r.product1, r.product2): r.pair_count for r in pairs.pair_counts(items, bucket_rows).collect()}
        assert got == want


def test_a_product_in_all_orders_has_none_of_the_pairs(spark):
    items = spark.range(3000).select(F.col("id").alias("order_id"), F.explode(F.array(F.lit(5), F.col("id") + 10, F.col("id") + 11)).alias("product_id"))
    lists = pairs.companion_lists(pairs.weighted_items(items), items)
    assert lists.agg(F.sum(F.size("tails"))).first()[0] == 3 * 3000
    assert lists.groupBy("product_id").agg(F.sum(F.size("tails")).alias("n")).agg(F.max("n")).first()[0] <= 4


def test_more_pairs_are_added_up_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 300)
    items = spark.range(4000).select(F.col("id").alias("order_id"), F.explode(F.array(F.lit(5), F.col("id") + 10, F.col("id") + 11)).alias("product_id"))
    counts = pairs.pair_counts(items).withColumn("task", F.spark_partition_id())
    per_task = counts.groupBy("task").agg(F.sum("pair_count").alias("n"))
    assert tuple(per_task.agg(F.sum("n"), F.max("n") < 1500).first()) == (12000, True)


def test_counts_for_a_single_file_are_all_counts(spark):
    rows = [(o, p) for o in range(30) for p in (-(1 << 40), -3, 7, 7, 70_000 + o % 4, 1 << 50)] + [(99, 1)] * 70_000 + [(99, 2)] * 3
    items = spark.createDataFrame(rows, "order_id long, product_id long")
    counts = pairs.pair_counts_in_one_partition(items)
    assert counts.select(F.spark_partition_id()).distinct().count() == 1
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, pairs.pair_counts(items).collect()))


def test_more_rows_are_profiled_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 100)
    rows = spark.range(2000).select(F.col("id").alias("order_id"), F.explode(F.array(F.lit(5), F.col("id") + 10)).alias("product_id"))
    profile = items.profile_items(rows)
    assert tuple(profile.first()) == (4000, 0, 2000, 2001, 2, 0, 0, 2000)
    profile.explain()
    assert ", 80), REPARTITION_BY_NUM" in capsys.readouterr().out
