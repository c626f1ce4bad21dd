"""The pair-report jobs: order-item text files in, a pair-count report out.

``run_pair_report`` is the strict job: one malformed line fails the run and
nothing is published.  ``run_validated_report`` sets malformed lines aside in a
quarantine with their location and counts pairs from the valid lines.  Both
write the report to a staging folder beside the target and rename it into
place only after the whole report is written, so a failed run leaves no output
folder.  ``main`` is the command line::

    spark-submit pair_report.py <input folder> <output folder>
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.lines import parse_items_strict, parse_lines
from cobasket.operators.pairs import DEFAULT_BUCKET_ROWS, pair_counts_in_one_partition
from cobasket.sources import fs
from cobasket.sources.reports import format_report, write_report
from cobasket.sources.text import files_with_bom, number_lines, sized_lines, tagged_scan

USAGE = "usage: job <input folder> <output folder>"


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if fs.exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def _publish_folder(spark: SparkSession, write, output_dir: str) -> None:
    """Run ``write(staging)`` and rename the folder it returns, made inside ``staging``, to ``output_dir``."""
    staging = f"{output_dir.rstrip('/')}._staging-{uuid.uuid4()}"
    try:
        report = write(staging)
        _refuse_existing(spark, output_dir)
        if not fs.rename(spark, report, output_dir):
            raise RuntimeError(f"could not move {report} to {output_dir}")
    finally:
        if fs.exists(spark, staging):
            fs.delete_own(spark, staging)


def _write_counts(items: DataFrame, staging: str, bucket_rows: int) -> str:
    report = f"{staging}/report"
    write_report(format_report(pair_counts_in_one_partition(items, bucket_rows)), report)
    return report


def run_pair_report(
    spark: SparkSession, input_dir: str, output_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> None:
    """Count product pairs of the order-item lines under ``input_dir``.

    Every line must be ``orderId,productId[,ignored...]`` with 32-bit signed
    decimal ids; a malformed line (or a file starting with a byte-order mark)
    fails the run with an error naming it, and no output folder is left.  The
    report is one headerless part file plus ``_SUCCESS``.

    The text is read once: typed items are staged beside the report, with the size
    of each line, from which byte-order marks are found.
    """
    _refuse_existing(spark, output_dir)

    def write(staging: str) -> str:
        items = parse_items_strict(sized_lines(spark, input_dir), location=F.col("file_path"))
        items.write.parquet(f"{staging}/items")
        staged = spark.read.schema(items.schema).parquet(f"{staging}/items")
        marked = files_with_bom(staged).first()
        if marked:
            raise ValueError(f"malformed order-item line at {marked.file_path}:1: starts with a byte-order mark")
        return _write_counts(staged, staging, bucket_rows)

    _publish_folder(spark, write, output_dir)


@dataclass
class ValidatedLines:
    """What a validation wrote: all lines, typed or malformed, and how many there are of each."""

    lines: DataFrame
    n_valid: int
    n_malformed: int

    @property
    def items(self) -> DataFrame:
        """(src_file, line_no, order_id, product_id) of the valid lines."""
        return self.lines.where("valid").select("src_file", "line_no", "order_id", "product_id")

    @property
    def quarantine(self) -> DataFrame:
        """(src_file, line_no, value) of the malformed lines, text as stored."""
        return self.lines.where("NOT valid").select("src_file", "line_no", "value")


def validate_lines(spark: SparkSession, lines: DataFrame, work_dir: str) -> ValidatedLines:
    """Parse numbered lines (src_file, line_no, value) and write them out by validity.

    One pass writes ``work_dir/lines/valid=true`` with typed ids and without text, and
    ``work_dir/lines/valid=false`` with the text of malformed lines. The counts go to
    ``work_dir/summary``. Later steps read what was written, so a lost executor
    recomputes from stored data.
    """
    parsed = parse_lines(lines)
    stored_columns = parsed.withColumn("value", F.when(~F.col("valid"), F.col("value")))
    stored_columns.write.partitionBy("valid").parquet(f"{work_dir}/lines")
    written = spark.read.schema(stored_columns.schema).parquet(f"{work_dir}/lines")
    counts = {r["valid"]: r["count"] for r in written.groupBy("valid").count().collect()}
    n_valid, n_malformed = counts.get(True, 0), counts.get(False, 0)
    summary = spark.createDataFrame([(n_valid, n_malformed)], "n_valid long, n_malformed long")
    summary.write.mode("errorifexists").json(f"{work_dir}/summary")
    return ValidatedLines(written, n_valid, n_malformed)


def run_validated_report(
    spark: SparkSession,
    root: str,
    folders: list[str],
    output_dir: str,
    work_dir: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> ValidatedLines:
    """Validate every line of ``folders`` (relative to ``root``) and count pairs.

    The lines are validated by ``validate_lines`` into ``work_dir``; the pair
    counts of the valid items are published at ``output_dir`` as
    ``run_pair_report`` does.  The run succeeds however many lines are
    malformed.
    """
    _refuse_existing(spark, output_dir)
    paths = [f"{root.rstrip('/')}/{folder.strip('/')}" for folder in folders]
    tagged = tagged_scan(spark, paths)
    validated = validate_lines(spark, number_lines(spark, root, tagged), work_dir)
    _publish_folder(spark, lambda staging: _write_counts(validated.items, staging, bucket_rows), output_dir)
    return validated


def main(argv: list[str] | None = None) -> int:
    """Command line: exactly an input and an output folder; stops the session."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("cobasket-pair-report").getOrCreate()
    try:
        run_pair_report(spark, args[0], args[1])
    finally:
        spark.stop()
    return 0
