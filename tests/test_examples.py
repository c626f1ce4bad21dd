"""Small worked examples: a golden basket set, repeats, boundaries and files."""

from __future__ import annotations

import gzip
import os

import pytest

from cobasket.operators import items as item_ops
from cobasket.operators import pairs as pair_ops
from cobasket.operators.lines import find_lines
from cobasket.plans import job
from cobasket.sources.reports import read_report, read_report_lines
from cobasket.sources.text import scan_lines
from conftest import rows_of as bag_of


def rows_of(df) -> list[tuple]:
    """Rows in numeric order, nulls last."""
    return sorted(bag_of(df), key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))

ITEM_SCHEMA = "order_id bigint, product_id bigint"

# Three orders: {12, 14}, {8, 12, 14}, {8, 12, 14, 16}.
GOLDEN_ROWS = [(1, 12), (1, 14), (2, 8), (2, 12), (2, 14), (3, 8), (3, 12), (3, 14), (3, 16)]
GOLDEN_COUNTS = [(8, 12, 2), (8, 14, 2), (8, 16, 1), (12, 14, 3), (12, 16, 1), (14, 16, 1)]


def items(spark, rows):
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def counts_of(spark, rows, bucket_rows=pair_ops.DEFAULT_BUCKET_ROWS):
    return rows_of(pair_ops.pair_counts(items(spark, rows), bucket_rows))


def test_golden_counts_and_top_pair(spark):
    assert counts_of(spark, GOLDEN_ROWS) == GOLDEN_COUNTS
    counts = pair_ops.pair_counts(items(spark, GOLDEN_ROWS))
    assert rows_of(pair_ops.top_pairs(counts)) == [(12, 14, 3)]


@pytest.mark.parametrize("k", [2, 3])
def test_golden_input_stacked_k_times_grows_by_k_squared(spark, k):
    stacked = item_ops.replicate_items(items(spark, GOLDEN_ROWS), k)
    got = rows_of(pair_ops.pair_counts(stacked))
    assert got == [(a, b, c * k * k) for a, b, c in GOLDEN_COUNTS]


def test_repeats_multiply_and_ids_order_numerically(spark):
    rows = [
        (1, 5), (1, 5), (1, 7), (1, 7), (1, 7),
        (2, 5), (2, 7),
        (3, 9),
        (4, 4), (4, 4),
        (5, 10), (6, 1), (5, 9), (5, -3),
    ]
    assert counts_of(spark, rows) == [(-3, 9, 1), (-3, 10, 1), (5, 7, 7), (9, 10, 1)]


def test_empty_input_has_no_pairs_and_a_null_maximum(spark):
    counts = pair_ops.pair_counts(items(spark, []))
    assert rows_of(counts) == []
    assert rows_of(pair_ops.top_pairs(counts)) == []
    assert rows_of(pair_ops.max_pair_count(counts)) == [(None,)]


def test_rows_with_null_ids_are_dropped(spark):
    rows = [(None, 1), (None, 2), (1, None), (1, 3), (1, 4)]
    assert counts_of(spark, rows) == [(3, 4, 1)]


def test_top_pairs_compare_counts_not_digits(spark):
    tie = pair_ops.pair_counts(items(spark, [(1, 2), (1, 3), (2, 4), (2, 5)]))
    assert rows_of(pair_ops.top_pairs(tie)) == [(2, 3, 1), (4, 5, 1)]
    digits = pair_ops.pair_counts(items(spark, [(1, 3), (1, 4), (2, 3), (2, 4), (3, 20), (3, 21)]))
    assert rows_of(pair_ops.top_pairs(digits)) == [(3, 4, 2)]


@pytest.mark.parametrize("bucket_rows", [100, 1024])
def test_a_wide_basket_gives_every_pair_once(spark, bucket_rows):
    counts = pair_ops.pair_counts(items(spark, [(1, p) for p in range(1000)]), bucket_rows)
    summary = counts.agg({"pair_count": "sum", "*": "count"}).first()
    assert summary["count(1)"] == 499_500
    assert summary["sum(pair_count)"] == 499_500
    assert counts.where("product1 >= product2").count() == 0


def test_job_reads_a_folder_with_compressed_and_hidden_files(spark, work_dir):
    root = f"{work_dir}/in"
    os.makedirs(root)
    with open(f"{root}/a.csv", "w") as f:
        f.write("1,12\n2,8\n")
    with gzip.open(f"{root}/b.gz", "wb") as f:
        f.write(b"1,14\n2,9")
    # Files Spark skips as hidden; their text is made up and would not parse.
    for hidden in ("_x", ".y"):
        with open(f"{root}/{hidden}", "w") as f:
            f.write("not,an,order\n")
    out = f"{work_dir}/out"
    job.run_pair_report(spark, root, out)
    assert rows_of(read_report(spark, out)) == [(8, 9, 1), (12, 14, 1)]


def test_job_on_golden_input_writes_six_lines_in_one_part(spark, work_dir):
    root = f"{work_dir}/in"
    os.makedirs(root)
    with open(f"{root}/sample.txt", "w") as f:
        f.write("".join(f"{o},{p}\n" for o, p in GOLDEN_ROWS))
    out = f"{work_dir}/out"
    job.run_pair_report(spark, root, out)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1 and os.path.exists(f"{out}/_SUCCESS")
    assert len(rows_of(read_report_lines(spark, out))) == 6
    assert rows_of(read_report(spark, out)) == GOLDEN_COUNTS


def test_job_on_an_empty_file_writes_an_empty_report(spark, work_dir):
    root = f"{work_dir}/in"
    os.makedirs(root)
    open(f"{root}/empty.csv", "w").close()
    out = f"{work_dir}/out"
    job.run_pair_report(spark, root, out)
    assert os.path.exists(f"{out}/_SUCCESS")
    assert rows_of(read_report_lines(spark, out)) == []


def test_doubled_file_shows_its_first_line_twice(spark, work_dir):
    root = f"{work_dir}/in"
    os.makedirs(root)
    block = "".join(f"{o},{p}\n" for o, p in GOLDEN_ROWS)
    with open(f"{root}/doubled.csv", "w") as f:
        f.write(block + block)
    lines = scan_lines(spark, root)
    assert lines.count() == 18
    assert rows_of(find_lines(lines, r"^1,12").select("line_no")) == [(1,), (10,)]
