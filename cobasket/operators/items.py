"""Operators that prepare or inspect order items before a pair count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.pairs import tasks_for

DEFAULT_EXECUTOR_CORES = 4
DEFAULT_EXECUTORS = 4


def replicate_items(rows: DataFrame, k: int) -> DataFrame:
    """A bag union of k copies of ``rows``, values and ids unchanged.

    Scans the input once and repeats each row with a generator instead of a
    join, so it stays a narrow, pipelined step.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    if k == 0:
        return rows.where(F.lit(False))
    columns = rows.columns
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(k)))).select(*columns)


def default_partitions(spark: SparkSession) -> int:
    """2 * max(executor cores * executors, default parallelism); 4 for each unset."""
    conf = spark.sparkContext.getConf()
    cores = int(conf.get("spark.executor.cores", str(DEFAULT_EXECUTOR_CORES)))
    executors = int(conf.get("spark.executor.instances", str(DEFAULT_EXECUTORS)))
    return 2 * max(cores * executors, spark.sparkContext.defaultParallelism)


def distribute(rows: DataFrame, n: int | None = None, by: str | None = "order_id") -> DataFrame:
    """Hash-partition rows by ``by`` into n partitions, rows unchanged.

    All rows with one key (null included) land in one partition.  With n = 1 or
    ``by=None`` and n = 1 everything is gathered into a single partition, as for
    a one-file report.
    """
    if n is None:
        n = default_partitions(rows.sparkSession)
    if n < 1:
        raise ValueError("n must be at least 1")
    if by is None:
        return rows.repartition(n)
    return rows.repartition(n, by)


def profile_items(rows: DataFrame) -> DataFrame:
    """One row describing order items before a pair count.

    Columns: n_rows, n_null_rows, n_orders, n_products, largest_basket,
    single_row_baskets, repeated_keys, total_pairs.  total_pairs is the sum over
    orders of (n^2 - sum m^2) / 2, which equals the sum of all pair counts.

    Everything derives from one aggregation by (order_id, product_id)
    over all rows; per-order and per-product summaries are tagged rows of a
    union that a single global aggregate reads, so no join is needed.
    """
    # In as many tasks as the rows need, so that the memory of a task doesn't grow with them. A task holds them twice.
    dealt = rows.select("order_id", "product_id").repartition(tasks_for(rows.sparkSession, 2 * rows.count()), "order_id", "product_id")
    keyed = dealt.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
    is_item = F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    key_rows = keyed.select(
        F.lit("key").alias("kind"),
        F.col("m"),
        is_item.alias("is_item"),
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("bigint").alias("sq"),
    )
    items = keyed.where(is_item)
    order_rows = items.groupBy("order_id").agg(
        F.sum("m").alias("n"), F.sum(F.col("m") * F.col("m")).alias("sq")
    ).select(
        F.lit("order").alias("kind"),
        F.lit(None).cast("bigint").alias("m"),
        F.lit(True).alias("is_item"),
        "n",
        "sq",
    )
    product_rows = items.select("product_id").distinct().select(
        F.lit("product").alias("kind"),
        F.lit(None).cast("bigint").alias("m"),
        F.lit(True).alias("is_item"),
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("bigint").alias("sq"),
    )
    tagged = key_rows.unionByName(order_rows).unionByName(product_rows)
    kind = F.col("kind")

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint")

    return tagged.agg(
        total(F.when(kind == "key", F.col("m"))).alias("n_rows"),
        total(F.when((kind == "key") & ~F.col("is_item"), F.col("m"))).alias("n_null_rows"),
        total(F.when(kind == "order", F.lit(1))).alias("n_orders"),
        total(F.when(kind == "product", F.lit(1))).alias("n_products"),
        F.max(F.when(kind == "order", F.col("n"))).cast("bigint").alias("largest_basket"),
        total(F.when((kind == "order") & (F.col("n") == 1), F.lit(1))).alias("single_row_baskets"),
        total(F.when((kind == "key") & F.col("is_item") & (F.col("m") >= 2), F.lit(1))).alias("repeated_keys"),
        # n^2 - sum m^2 is twice the sum of m_i * m_j over i < j, so it is even.
        total(F.when(kind == "order", F.shiftright((F.col("n") * F.col("n") - F.col("sq")).cast("bigint"), 1))).alias("total_pairs"),
    )
