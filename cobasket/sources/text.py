"""Text files on storage as numbered lines: (src_file, line_no, value).

Lines end at '\\n' only, so carriage returns stay part of the text, and no
line is trimmed or decoded differently.  Hidden files (names starting with '_'
or '.') are skipped, as by every Spark file source.

Line numbers without a global sort.  Each row is tagged on the scan with
``monotonically_increasing_id()``, whose value is the scan partition index and
the row's position within it; a file split always lies whole inside one scan
partition, so the rows of one split carry consecutive ids.  One small table with
a row per split (its row count and first id) gives, through a running sum over
the splits of each file, the number of lines before the split.  The line number
is then ``lines before the split + (id - first id of the split) + 1``.  The ids
depend only on the file listing and split layout, so a recomputed task after an
executor loss numbers its rows identically.

Spark lays out a scan by the parallelism of the moment, so two scans of the same
files may split them differently. The tagged rows are therefore written once to the
shared checkpoint folder, and both the split table and the numbered lines come from
what was written.

Byte-order marks.  Hadoop's line reader drops a UTF-8 byte-order mark at the
start of a file.  The text must be returned as stored, so the mark is put back in
front of line 1 where a file has more bytes than its lines and line ends account
for.  The sizes of compressed files don't tell; there a mark stays dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.sources import fs

BOM = "\ufeff"
# File names that Hadoop's line reader decompresses.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

# Offsets of up to this many file splits, a few hundred MB, are sent to all tasks. Splits
# of the usual 128 MB reach this number at 250 TB of text.
BROADCAST_SPLITS = 2_000_000

_URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_part(uri: F.Column) -> F.Column:
    return F.regexp_replace(uri, _URI_PREFIX, "")


def _decoded(uri: F.Column) -> F.Column:
    """The file's name as stored; a plus sign in it stays one."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _raw_lines(spark: SparkSession, root: str | list[str]) -> DataFrame:
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)


def tagged_scan(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Raw lines with the file split they come from and an id taken on the scan, written once."""
    tagged = _raw_lines(spark, root).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    folder = fs.scratch_folder(spark, "tagged-lines")
    tagged.write.parquet(folder)
    return spark.read.schema(tagged.schema).parquet(folder)


def _has_bom(n_bytes: F.Column) -> F.Column:
    """Whether the file's lines, with one line end each, lack the three bytes of a mark."""
    return (F.col("file_size") - n_bytes >= 2) & ~F.col("file_path").rlike(COMPRESSED)


def sized_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines without numbering: (file_path, file_size, n_bytes, value), where n_bytes counts one line end.

    One scan and no join. A byte-order mark at the start of a file is not part of its
    first line here; ``files_with_bom`` finds such files from the sizes.
    """
    return _raw_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        (F.octet_length("value") + 1).alias("n_bytes"),
        "value",
    )


def files_with_bom(lines: DataFrame) -> DataFrame:
    """``file_path`` of the uncompressed files that start with a byte-order mark, by the sizes of all their lines."""
    sizes = lines.groupBy("file_path", "file_size").agg(F.sum("n_bytes").alias("n_bytes"))
    return sizes.where(_has_bom(F.col("n_bytes"))).select("file_path")


def split_offsets(tagged: DataFrame) -> DataFrame:
    """One row per file split: lines before it, its first row id, BOM flag."""
    stats = tagged.groupBy("file_path", "file_size", "block_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("row_id").alias("first_id"),
        F.sum(F.octet_length("value") + 1).alias("n_bytes"),
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    n_bytes = F.sum("n_bytes").over(Window.partitionBy("file_path"))
    return stats.select(
        "file_path",
        "block_start",
        "first_id",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
        _has_bom(n_bytes).alias("has_bom"),
    )


def number_lines(spark: SparkSession, root: str, tagged: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """(src_file, line_no, value) for ``rows``, a filtered subset of ``tagged``.

    ``rows`` defaults to all of ``tagged``.  src_file is relative to ``root``.
    """
    if rows is None:
        rows = tagged
    root_path = fs.qualified(spark, root)
    prefix_len = F.length(_path_part(F.lit(root_path.rstrip("/") + "/")))
    offsets = fs.stored(split_offsets(tagged), "split-offsets")
    if offsets.count() <= BROADCAST_SPLITS:  # else text is shuffled to meet its split
        offsets = F.broadcast(offsets)
    joined = rows.join(offsets, ["file_path", "block_start"])
    line_no = F.col("lines_before") + (F.col("row_id") - F.col("first_id")) + 1
    value = F.when(F.col("has_bom") & (line_no == 1), F.concat(F.lit(BOM), F.col("value"))).otherwise(F.col("value"))
    return joined.select(
        _path_part(_decoded(F.col("file_path"))).substr(prefix_len + 1, F.lit(1 << 30)).alias("src_file"),
        line_no.cast("bigint").alias("line_no"),
        value.alias("value"),
    )


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, with its file and 1-based position."""
    tagged = tagged_scan(spark, root)
    return number_lines(spark, root, tagged)
