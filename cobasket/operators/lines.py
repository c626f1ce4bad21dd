"""Operators over numbered text lines: (src_file, line_no, value).

These frames come from ``cobasket.sources.text.scan_lines`` (files on
storage) or from a table that already holds lines.  Parsing follows the
order-item grammar of ``cobasket.functions.grammar``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.functions.grammar import order_line_fields


def _malformed_message(location: F.Column) -> F.Column:
    return F.concat(F.lit("malformed order-item line at "), location, F.lit(": "), F.col("value"))


def parse_items_strict(lines: DataFrame, location: F.Column | None = None) -> DataFrame:
    """Replace ``value`` by typed (order_id, product_id); any malformed line fails.

    The check sits in both id expressions, so whichever column a later step
    reads, every line is validated; the error names the line's location and
    text.  ``location`` defaults to ``src_file:line_no``.
    """
    if location is None:
        location = F.concat_ws(":", F.col("src_file"), F.col("line_no").cast("string"))
    order_id, product_id = order_line_fields(F.col("value"))
    valid = order_id.isNotNull() & product_id.isNotNull()
    fail = F.raise_error(_malformed_message(location))
    keep = [c for c in lines.columns if c != "value"]
    return lines.select(
        *keep,
        F.when(valid, order_id).otherwise(fail).cast("bigint").alias("order_id"),
        F.when(valid, product_id).otherwise(fail).cast("bigint").alias("product_id"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``order_id``, ``product_id`` and ``valid``; both ids are null unless the line is valid."""
    order_id, product_id = order_line_fields(F.col("value"))
    tagged = lines.withColumns({"order_id": order_id, "product_id": product_id})
    valid = F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    typed = {c: F.when(valid, F.col(c)).cast("bigint") for c in ("order_id", "product_id")}
    return tagged.withColumns(typed | {"valid": valid})


def find_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines whose text contains a match of the Java regular expression ``pattern``."""
    return lines.where(F.col("value").rlike(pattern))


def count_lines(lines: DataFrame) -> DataFrame:
    """(src_file, n_lines): the number of lines of each file."""
    return lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_lines"))


def lines_equal_to_first(lines: DataFrame) -> DataFrame:
    """(src_file, line_no) of every line equal to its file's first line.

    The first lines (one per file) are joined back on (src_file, value), an
    equi-join on the text as well as the file, so a large file spreads over
    many tasks by its text instead of landing in one.
    """
    first = lines.where(F.col("line_no") == 1).select("src_file", "value")
    return lines.join(first, ["src_file", "value"], "left_semi").select("src_file", "line_no")
