"""Text sources, the order-line grammar, the jobs and the report sinks."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from cobasket.operators.lines import parse_items_strict, parse_lines
from cobasket.operators.pairs import pair_counts
from cobasket.plans import job
from cobasket.sources.reports import format_report, parse_report, publish_report, read_report, read_report_lines, write_report
from cobasket.sources.text import scan_lines
from conftest import rows_of

# Lines made up for this test; some are deliberately malformed.
VALID_LINES = {
    "1,12": (1, 12),
    "+1,-012": (1, -12),
    "1,12,x,y": (1, 12),
    "1,12,": (1, 12),
    "2147483647,-2147483648": (2147483647, -2147483648),
    "1,١٢": (1, 12),
}
MALFORMED_LINES = [
    "1, 12",
    "1,12 ",
    '"1","12"',
    "1,",
    ",12",
    "",
    "1",
    "1,1.0",
    "order_id,product_id",
    "1,2147483648",
    "1,12\r",
]


def write_file(path: str, text: str, bom: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8"))


def brute_lines(root: str) -> list[tuple]:
    out = []
    for dirpath, _, names in os.walk(root):
        for name in names:
            if name.startswith((".", "_")):
                continue
            path = os.path.join(dirpath, name)
            text = open(path, "rb").read().decode("utf-8")
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            rel = os.path.relpath(path, root)
            out += [(rel, i + 1, v) for i, v in enumerate(lines)]
    return sorted(out, key=repr)


def order_text(orders: range, products: range, sep: str = "\n") -> str:
    return "".join(f"{o},{p}{sep}" for o in orders for p in products)


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_scan_numbers_lines_across_splits(spark, work_dir, small_splits):
    root = f"{work_dir}/in"
    write_file(f"{root}/a/one.csv", order_text(range(1, 40), range(1, 30)))
    write_file(f"{root}/a/two.csv", order_text(range(40, 60), range(1, 20), sep="\r\n"), bom=True)
    write_file(f"{root}/b/three.csv", "7,8\n\n9,10")
    write_file(f"{root}/_SUCCESS", "")
    got = rows_of(scan_lines(spark, root))
    want = brute_lines(root)
    assert got == want
    assert ("a/two.csv", 1, "﻿40,1\r") in got


def test_grammar_accepts_only_two_int32_fields(spark):
    lines = list(VALID_LINES) + MALFORMED_LINES
    frame = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_no bigint, value string")
    rows = parse_lines(frame).collect()
    assert {r.value: (r.order_id, r.product_id) for r in rows if r.valid} == VALID_LINES
    assert sorted(r.value for r in rows if not r.valid) == sorted(MALFORMED_LINES)
    assert all(r.order_id is None and r.product_id is None for r in rows if not r.valid)


@pytest.mark.parametrize("bad", MALFORMED_LINES)
def test_strict_parse_fails_on_a_malformed_line(spark, bad):
    frame = spark.createDataFrame([("f", 1, "1,2"), ("f", 2, bad)], "src_file string, line_no bigint, value string")
    with pytest.raises(Exception, match="malformed order-item line at f:2"):
        parse_items_strict(frame).collect()


def test_job_writes_one_part_file_of_exact_counts(spark, work_dir):
    root = f"{work_dir}/in"
    write_file(f"{root}/x.csv", "1,10\n1,9\n2,9\n")
    write_file(f"{root}/y.csv", "2,10\n1,10,extra\n3,5\n")
    out = f"{work_dir}/out"
    job.run_pair_report(spark, root, out)
    names = sorted(os.listdir(out))
    assert "_SUCCESS" in names
    assert len([n for n in names if n.startswith("part-")]) == 1
    assert rows_of(read_report(spark, out)) == [(9, 10, 3)]
    with pytest.raises(Exception):
        job.run_pair_report(spark, root, out)


def test_job_fails_on_malformed_input_and_publishes_nothing(spark, work_dir):
    root = f"{work_dir}/in"
    write_file(f"{root}/x.csv", "1,10\n1,9\n")
    write_file(f"{root}/y.csv", "2,10\n2, 9\n")
    out = f"{work_dir}/out"
    with pytest.raises(Exception, match="malformed"):
        job.run_pair_report(spark, root, out)
    assert not os.path.exists(out)


def test_job_refuses_a_file_starting_with_a_byte_order_mark(spark, work_dir):
    root = f"{work_dir}/in"
    write_file(f"{root}/x.csv", "1,10\n1,9\n", bom=True)
    with pytest.raises(Exception, match="byte-order mark"):
        job.run_pair_report(spark, root, f"{work_dir}/out")


def test_validated_job_sets_malformed_lines_aside(spark, work_dir):
    root = f"{work_dir}/in"
    write_file(f"{root}/landing/x.csv", "order_id,product_id\n1,10\n1,9\n1,9.0\n")
    write_file(f"{root}/landing/y.csv", "2,10\n\n2,9\n")
    out = f"{work_dir}/out"
    validated = job.run_validated_report(spark, root, ["landing"], out, f"{work_dir}/work")
    assert (validated.n_valid, validated.n_malformed) == (4, 3)
    quarantine = rows_of(validated.quarantine)
    assert quarantine == sorted(
        [("landing/x.csv", 1, "order_id,product_id"), ("landing/x.csv", 4, "1,9.0"), ("landing/y.csv", 2, "")],
        key=repr,
    )
    assert rows_of(read_report(spark, out)) == [(9, 10, 2)]


def test_report_round_trip_and_refusal(spark, work_dir):
    items = spark.createDataFrame([(1, 3), (1, 5), (1, 5), (2, 3), (2, 5)], "order_id bigint, product_id bigint")
    counts = pair_counts(items)
    path = f"{work_dir}/report"
    write_report(format_report(counts), path)
    assert rows_of(read_report_lines(spark, path)) == [("3,5,3",)]
    assert rows_of(read_report(spark, path)) == rows_of(counts)
    with pytest.raises(Exception):
        write_report(format_report(counts), path)


def test_publish_keeps_the_previous_report(spark, work_dir):
    path = f"{work_dir}/runs/job/output"
    first = spark.createDataFrame([("1,2,1",)], "value string")
    second = spark.createDataFrame([("1,2,4",), ("2,3,1",)], "value string")
    assert publish_report(first, path) is None
    archive = publish_report(second, path, single_file=True)
    assert archive is not None and archive.startswith(f"{path}-")
    assert Counter(rows_of(read_report_lines(spark, archive))) == Counter([("1,2,1",)])
    assert Counter(rows_of(read_report_lines(spark, path))) == Counter([("1,2,4",), ("2,3,1",)])
    assert len([n for n in os.listdir(path) if n.startswith("part-")]) == 1


def test_report_lines_are_taken_apart_once(spark, capsys):
    # Made up; only the first two are report lines.
    lines = ["1,2,3", "+4,-5,9223372036854775807", "1,2,9223372036854775808", "1,2", "1,2,3,4", "1,2,3\r", " 1,2,3", "1,,3", "", None]
    parsed = parse_report(spark.createDataFrame([(line, "a") for line in lines], "value string, report_dir string"))
    assert parsed.columns == ["report_dir", "product1", "product2", "pair_count"]
    assert rows_of(parsed) == [("a", 1, 2, 3), ("a", 4, -5, 9223372036854775807)]
    parsed.explain()
    assert capsys.readouterr().out.count("split(") == 1
