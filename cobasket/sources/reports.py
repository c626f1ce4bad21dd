"""Pair-count reports: text lines ``product1,product2,count`` in a folder.

A report is a folder of headerless part files plus a ``_SUCCESS`` marker.  It
is written with Spark's text writer in ``errorifexists`` mode, so an existing
folder is refused, and read back with the text reader.  Publishing keeps the
previous report at ``<path>-<uuid>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.grammar import REPORT_LINE, report_line_numbers
from cobasket.sources import fs

COUNT_COLUMNS = ("product1", "product2", "pair_count")


def format_report(counts: DataFrame) -> DataFrame:
    """Render counts as ``value`` lines: three base-10 integers joined by ','."""
    return counts.select(
        F.concat_ws(",", *(F.col(c).cast("bigint").cast("string") for c in COUNT_COLUMNS)).alias("value")
    )


def write_report(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write report lines to a new folder; fail if ``path`` already exists.

    With ``single_file`` the lines are gathered into one partition by a
    shuffle, so the counts above it still run in parallel and only the write
    itself is a single task.  The committer writes ``_SUCCESS`` after all parts.
    """
    if single_file:
        report = report.repartition(1)
    report.write.mode("errorifexists").text(path)


def read_report_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of all part files of one or more report folders, as ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def parse_report(lines: DataFrame) -> DataFrame:
    """Typed (product1, product2, pair_count) of every well-formed report line.

    Other columns of ``lines`` are kept; lines that are not exactly three 64-bit
    integers joined by single commas give no row.
    """
    keep = [c for c in lines.columns if c != "value"]
    # A generator, so that the filter on the numbers doesn't take each line apart again.
    return (
        lines.where(F.col("value").rlike(REPORT_LINE))
        .select(*keep, F.inline(report_line_numbers(F.col("value"), COUNT_COLUMNS)))
        .dropna(subset=list(COUNT_COLUMNS))
    )


def read_report(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read report folders back into typed pair counts."""
    return parse_report(read_report_lines(spark, path))


def publish_report(report: DataFrame, path: str, single_file: bool = False) -> str | None:
    """Publish report lines at ``path``, keeping any previous report.

    The new report is first written completely to a staging folder beside
    ``path``.  Only then is an existing report at ``path`` renamed to
    ``path-<uuid>`` (a random version-4 UUID), and the staged report renamed to
    ``path``.  If a step fails, the old report is at ``path`` again, the staging
    folder is gone, and the job stops with an error.  Returns the archive path, or
    None when there was no previous report.
    """
    spark = report.sparkSession
    staging = f"{path}._staging-{uuid.uuid4()}"
    archive = None
    try:
        write_report(report, staging, single_file=single_file)
        if fs.exists(spark, path):
            if not fs.rename(spark, path, target := f"{path}-{uuid.uuid4()}"):
                raise RuntimeError(f"could not archive the report at {path}; nothing was published")
            archive = target
        if not fs.rename(spark, staging, path):
            raise RuntimeError(f"could not move the staged report {staging} to {path}")
    except BaseException:
        if archive:
            fs.rename(spark, archive, path)
        if fs.exists(spark, staging):
            fs.delete_own(spark, staging)
        raise
    return archive
