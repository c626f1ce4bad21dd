"""Checks over stored report lines: (report_dir, part_file, line_no, value).

Each report_dir is one report; its lines may be spread over several part
files.  All checks are grouped aggregations keyed by report_dir or by
(report_dir, pair), so they scale with the number of lines and never gather a
report into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.functions.grammar import report_line_fields
from cobasket.sources.reports import parse_report

# An archived report is '<job path>-<uuid>' with a 36-character UUID.
ARCHIVE_SUFFIX = r"-[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"


def top_pair_check(report_lines: DataFrame) -> DataFrame:
    """Per report, every well-formed line whose count equals the report's maximum.

    Counts compare as numbers.  The per-report maxima (one row per report) are
    joined back on report_dir and the count, an equi-join on both columns, so
    lines spread over all partitions by (report, count).
    """
    counts = parse_report(report_lines).select("report_dir", "product1", "product2", "pair_count")
    maxima = counts.groupBy("report_dir").agg(F.max("pair_count").alias("pair_count"))
    return counts.join(maxima, ["report_dir", "pair_count"], "left_semi").select(
        "report_dir", "product1", "product2", "pair_count"
    )


def report_health(report_lines: DataFrame) -> DataFrame:
    """One row per report: parts, lines, malformed lines and broken pair rules."""
    p1, p2, count = report_line_fields(F.col("value"))
    lines = report_lines.select(
        "report_dir", "part_file", p1.alias("product1"), p2.alias("product2"), count.alias("pair_count")
    )
    well = F.col("product1").isNotNull()
    # One row per (report, pair) first, so distinct pairs are a plain count.
    per_pair = lines.groupBy("report_dir", "product1", "product2").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(well).alias("n_well"),
        F.count_if(well & (F.col("product1") >= F.col("product2"))).alias("n_not_canonical"),
        F.count_if(well & (F.col("pair_count") < 1)).alias("n_nonpositive"),
        F.max("pair_count").alias("max_count"),
    )
    per_report = per_pair.groupBy("report_dir").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_well").alias("n_well"),
        F.count_if(F.col("product1").isNotNull()).alias("n_pairs"),
        F.sum("n_not_canonical").alias("n_not_canonical"),
        F.sum("n_nonpositive").alias("n_nonpositive"),
        F.max("max_count").alias("max_count"),
    )
    parts = report_lines.groupBy("report_dir").agg(F.count_distinct("part_file").alias("n_parts"))
    return per_report.join(parts, "report_dir").select(
        "report_dir",
        F.col("n_parts").cast("bigint"),
        F.col("n_lines").cast("bigint"),
        (F.col("n_lines") - F.col("n_well")).cast("bigint").alias("n_bad"),
        F.col("n_pairs").cast("bigint"),
        (F.col("n_well") - F.col("n_pairs")).cast("bigint").alias("n_repeated"),
        F.col("n_not_canonical").cast("bigint"),
        F.col("n_nonpositive").cast("bigint"),
        F.col("max_count").cast("bigint"),
    )


def report_versions_diff(report_lines: DataFrame) -> DataFrame:
    """Pairs that differ between each archived report and its job's current one.

    A report_dir ending in '-<uuid>' is an archive of the path without that
    suffix.  One row per pair present in only one of the two, or in both with
    different counts; equal versions give no row.  An archive without a
    current report is compared with an empty one.

    The current report's pairs are joined to every archive of the same job on
    (job, pair), an equi-join that spreads by pair.  If a current report holds
    a pair more than once, its largest count is used.
    """
    counts = parse_report(report_lines).select("report_dir", "product1", "product2", "pair_count")
    is_archive = F.col("report_dir").rlike(ARCHIVE_SUFFIX)
    job = F.regexp_replace("report_dir", ARCHIVE_SUFFIX, "")
    archives = counts.where(is_archive).groupBy(
        F.col("report_dir").alias("archive_dir"), job.alias("job"), "product1", "product2"
    ).agg(F.max("pair_count").alias("archive_count"))
    # An archived report can itself be the current one of its own archives.
    currents = counts.groupBy(
        F.col("report_dir").alias("job"), "product1", "product2"
    ).agg(F.max("pair_count").alias("current_count"))
    archive_dirs = (
        report_lines.where(F.col("report_dir").rlike(ARCHIVE_SUFFIX))
        .select(F.col("report_dir").alias("archive_dir"), job.alias("job"))
        .distinct()
    )
    # Pairs of the current report that an archive lacks: every current pair,
    # fanned out to the archives of its job by an equi-join on the job path.
    current_per_archive = currents.join(archive_dirs, "job")
    merged = archives.join(current_per_archive, ["archive_dir", "job", "product1", "product2"], "full_outer")
    return merged.where(
        F.col("archive_count").isNull()
        | F.col("current_count").isNull()
        | (F.col("archive_count") != F.col("current_count"))
    ).select(
        "archive_dir",
        "product1",
        "product2",
        F.col("archive_count").cast("bigint"),
        F.col("current_count").cast("bigint"),
    )


def report_compare_runs(runs: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Pairs whose count in a run's report isn't what the run it is based on leads to expect.

    ``runs`` has ``run_id``, ``base_run_id`` and ``input_copies``; ``report_lines`` has
    ``run_id`` and ``value``.  An input stacked k times holds every order's rows k
    times, so each pair count grows k * k fold.  One row for each pair that only one
    of the two reports has, or whose count differs; a run that agrees gives none.
    """
    counts = parse_report(report_lines).groupBy("run_id", "product1", "product2").agg(F.sum("pair_count").alias("n"))
    compared = runs.where("run_id IS NOT NULL AND base_run_id IS NOT NULL").distinct()
    keys = ["run_id", "product1", "product2"]
    expected = (
        counts.withColumnsRenamed({"run_id": "base_run_id", "n": "base_count"})
        .join(compared, "base_run_id")
        .select(*keys, "base_count", (F.col("base_count") * F.col("input_copies") * F.col("input_copies")).alias("expected_count"))
    )
    found = counts.join(compared.select("run_id").distinct(), "run_id", "left_semi").withColumnRenamed("n", "run_count")
    return expected.join(found, keys, "full_outer").where("NOT expected_count <=> run_count")


def confirmed_runs(runs: DataFrame, differences: DataFrame) -> DataFrame:
    """For each compared run whether its report has no pair in ``differences``."""
    differing = differences.select("run_id").distinct().withColumn("differs", F.lit(True))
    compared = runs.where("run_id IS NOT NULL AND base_run_id IS NOT NULL").select("run_id", "base_run_id").distinct()
    return compared.join(differing, "run_id", "left").select("run_id", "base_run_id", F.col("differs").isNull().alias("confirmed"))
