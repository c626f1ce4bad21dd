"""Jobs over a warehouse folder of Parquet tables.

Each function takes a session and the folder holding ``order_products``,
``order_lines`` and ``pair_reports`` (one Parquet dataset each) and returns a
lazy DataFrame.  Jobs that write (reports) use a new folder under the session's
``spark.checkpoint.dir`` and return the written data read back.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators import groups
from cobasket.operators import items as item_ops
from cobasket.operators import lines as line_ops
from cobasket.operators import pairs as pair_ops
from cobasket.operators import recommendations
from cobasket.operators import report_checks
from cobasket.operators import rules
from cobasket.sources import fs
from cobasket.streaming.incremental import apply_days
from cobasket.sources.reports import COUNT_COLUMNS, format_report, parse_report, read_report, read_report_lines, write_report

log = logging.getLogger(__name__)

# The weak-scaling factor of the replicated workload.
WEAK_SCALING_COPIES = 2
# Copies stacked by the replicate job.
REPLICATE_COPIES = 3
# Days applied together when the daily pair-count table is rebuilt from all history.
BACKFILL_DAYS_PER_BATCH = 7
# Lines ending in this product id, the staple bought in almost every basket.
STAPLE_LINE_PATTERN = r",27413\z"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def order_items(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "order_products")


def order_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact bought-together counts of every product pair."""
    return pair_ops.pair_counts(order_items(spark, root))


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pair_ops.build_baskets(order_items(spark, root))


def order_row_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pair_ops.expand_pairs(order_items(spark, root))


def order_canonical_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pair_ops.canonical_pairs(order_items(spark, root))


def highest_pair_count(spark: SparkSession, root: str) -> DataFrame:
    return pair_ops.max_pair_count(order_pair_counts(spark, root))


def most_bought_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pair_ops.top_pairs(order_pair_counts(spark, root))


def pair_report_text(spark: SparkSession, root: str) -> DataFrame:
    return format_report(order_pair_counts(spark, root))


def written_pair_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the pair report to a new folder and return its lines read back."""
    target = fs.scratch_folder(spark, "report")
    write_report(pair_report_text(spark, root), target)
    return read_report_lines(spark, target)


def report_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the pair report, then read it back as typed counts."""
    target = fs.scratch_folder(spark, "report")
    write_report(pair_report_text(spark, root), target)
    return read_report(spark, target)


def replicated_items(spark: SparkSession, root: str) -> DataFrame:
    return item_ops.replicate_items(order_items(spark, root), REPLICATE_COPIES)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the ten products most often bought together with it."""
    return recommendations.companions(order_pair_counts(spark, root))


# Recommendations are learned from items loaded before this UTC instant and tested on later orders.
BACKTEST_SPLIT = "2024-10-01T00:00:00Z"


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Hits of earlier recommendations in each later order.

    The overall hit rate is stored beside the orders, as a table of one row, and logged.
    """
    folder = fs.scratch_folder(spark, "recommendation-backtest")
    split_at = F.lit(BACKTEST_SPLIT).cast("timestamp")
    recommendations.hits_in_later_orders(order_items(spark, root), split_at).write.parquet(f"{folder}/orders")
    orders = spark.read.parquet(f"{folder}/orders")
    recommendations.hit_rate(orders).write.parquet(f"{folder}/hit_rate")
    overall = spark.read.parquet(f"{folder}/hit_rate").first()
    log.warning("recommendations hit %s of %s products in %s later orders, see %s/hit_rate", overall.n_hits, overall.n_products, overall.n_orders, folder)
    return orders


def customer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every customer, ten products not bought yet that go best with those bought."""
    lines = table(spark, root, "lineitem").select(F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("product_id"))
    orders = table(spark, root, "orders").select(F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer_id"))
    purchases = lines.join(orders, "order_id").select("customer_id", "product_id")
    return recommendations.customer_offers(purchases, pair_ops.pair_counts(lines))


def order_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules 'orders holding these products also hold that one', for sets of any size."""
    return rules.association_rules(order_items(spark, root))


def order_affinities(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs in more common orders than chance explains."""
    return rules.product_affinities(order_items(spark, root))


def catalogue_groups(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue in groups of products that are bought together."""
    return groups.product_groups(order_pair_counts(spark, root))


def weak_scaling_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts over the items stacked twice: every count grows fourfold."""
    return pair_ops.pair_counts(item_ops.replicate_items(order_items(spark, root), WEAK_SCALING_COPIES))


def items_by_order(spark: SparkSession, root: str) -> DataFrame:
    return item_ops.distribute(order_items(spark, root))


def items_profile(spark: SparkSession, root: str) -> DataFrame:
    return item_ops.profile_items(order_items(spark, root))


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "order_lines").select("src_file", "line_no", "value")


def staple_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that end in ',27413', with their file and line number."""
    return line_ops.find_lines(stored_lines(spark, root), STAPLE_LINE_PATTERN)


def lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    return line_ops.count_lines(stored_lines(spark, root))


def doubled_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """In each file under scaled/, the lines equal to the file's first line."""
    scaled = stored_lines(spark, root).where(F.col("src_file").startswith("scaled/"))
    return line_ops.lines_equal_to_first(scaled)


def stored_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "pair_reports").select("report_dir", "part_file", "line_no", "value")


def stored_report_counts(spark: SparkSession, root: str) -> DataFrame:
    return parse_report(stored_report_lines(spark, root)).select("report_dir", "product1", "product2", "pair_count")


def stored_report_top_pairs(spark: SparkSession, root: str) -> DataFrame:
    return report_checks.top_pair_check(stored_report_lines(spark, root))


def stored_report_health(spark: SparkSession, root: str) -> DataFrame:
    return report_checks.report_health(stored_report_lines(spark, root))


def stored_report_changes(spark: SparkSession, root: str) -> DataFrame:
    return report_checks.report_versions_diff(stored_report_lines(spark, root))


def run_differences(spark: SparkSession, root: str) -> DataFrame:
    """Pairs in which a run's report departs from what its base run leads to expect.

    Whether each compared run is confirmed is stored beside them as a table, and logged.
    """
    runs = table(spark, root, "report_runs")
    folder = fs.scratch_folder(spark, "run-differences")
    report_checks.report_compare_runs(runs, table(spark, root, "run_report_lines").select("run_id", "value")).write.parquet(f"{folder}/differences")
    differences = spark.read.parquet(f"{folder}/differences")
    report_checks.confirmed_runs(runs, differences).write.parquet(f"{folder}/confirmed")
    log.warning("which runs are confirmed is stored in %s/confirmed", folder)
    for run in spark.read.parquet(f"{folder}/confirmed").orderBy("run_id").collect():
        log.info("run %s against run %s: %s", run.run_id, run.base_run_id, "confirmed" if run.confirmed else "differs")
    return differences


def checked_input_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed items of every line under input/; a malformed line fails the read."""
    lines = stored_lines(spark, root).where(F.col("src_file").startswith("input/"))
    return line_ops.parse_items_strict(lines)


# Items loaded before this UTC instant form the first published report.
FIRST_REPORT_CUTOFF = "2024-07-01T00:00:00Z"
DELIVERED_FOLDERS = ("input/", "landing/")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of the delivered folders, with their location and text.

    Valid lines are written as typed items and malformed ones with their text,
    under the checkpoint root; the malformed ones are read back.
    """
    from cobasket.plans.job import validate_lines

    lines = stored_lines(spark, root)
    delivered = lines.where(F.col("src_file").startswith(DELIVERED_FOLDERS[0]) | F.col("src_file").startswith(DELIVERED_FOLDERS[1]))
    validated = validate_lines(spark, delivered, fs.scratch_folder(spark, "validation"))
    return validated.quarantine


def published_report_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publish two reports in turn to one path and read both versions back.

    Run 1 publishes the pair counts of items loaded before the cutoff to an
    empty location; run 2 publishes the counts of all items to the same path,
    which moves run 1's report to ``<path>-<uuid>``.  Returns (version,
    product1, product2, pair_count) with version 'archive' or 'current'.
    """
    from cobasket.sources.reports import publish_report

    location = f"{fs.scratch_folder(spark, 'publish')}/report"
    items = order_items(spark, root)
    first = items.where(F.col("loaded_at") < F.lit(FIRST_REPORT_CUTOFF).cast("timestamp"))
    if publish_report(format_report(pair_ops.pair_counts(first)), location) is not None:
        raise RuntimeError(f"{location} was expected to be empty")
    archive = publish_report(format_report(pair_ops.pair_counts(items)), location)
    if archive is None:
        raise RuntimeError("the second run archived no report")
    versions = [("archive", archive), ("current", location)]
    frames = [read_report(spark, path).select(F.lit(v).alias("version"), *COUNT_COLUMNS) for v, path in versions]
    return frames[0].unionByName(frames[1])


def daily_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Apply each UTC day's arriving items to a stored pair-count table, in day order.

    Returns the table after the last day: (product1, product2, pair_count,
    last_day).  Applying a day twice changes nothing.  The table is built from
    nothing, so this is a catch-up run over all history: it applies
    BACKFILL_DAYS_PER_BATCH consecutive days per batch, which ends in the same
    table as applying them one at a time.
    """
    store = apply_days(
        order_items(spark, root),
        fs.scratch_folder(spark, "daily-counts"),
        days_per_batch=BACKFILL_DAYS_PER_BATCH,
        end_day=datetime.date.max,  # the table is finished, its last day included
    )
    return store.counts()
