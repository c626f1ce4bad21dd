"""Faults in the middle of a run, odd file names, and the documented command line."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from cobasket.operators.report_checks import confirmed_runs, report_compare_runs, report_versions_diff
from cobasket.sources import fs, reports
from cobasket.sources.text import number_lines, scan_lines, tagged_scan

TOP = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_all_lines_return_when_parallelism_changes(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"{i},{i}\n" for i in range(200_000)))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    tagged = tagged_scan(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.minPartitionNum", "64")
    try:
        lines = number_lines(spark, str(tmp_path), tagged)
        assert lines.where("value = concat(line_no - 1, ',', line_no - 1)").count() == 200_000
    finally:
        if before is None:
            spark.conf.unset("spark.sql.files.minPartitionNum")


def test_names_and_marks_are_kept(spark, tmp_path):
    root = tmp_path / "my dir"
    (root / "sub").mkdir(parents=True)
    (root / "sub" / "a b+c%20.csv").write_bytes(b"1,2\n3,4")
    (root / "mark.csv").write_bytes(b"\xef\xbb\xbf1,2\n")
    (root / "mark-open.csv").write_bytes(b"\xef\xbb\xbf1,2\n3,4")
    got = {(r.src_file, r.line_no, r.value) for r in scan_lines(spark, str(root)).collect()}
    assert got == {
        ("sub/a b+c%20.csv", 1, "1,2"),
        ("sub/a b+c%20.csv", 2, "3,4"),
        ("mark.csv", 1, "﻿1,2"),
        ("mark-open.csv", 1, "﻿1,2"),
        ("mark-open.csv", 2, "3,4"),
    }


@pytest.mark.parametrize("failing", [1, 2])
def test_failed_rename_keeps_the_old_report(spark, tmp_path, monkeypatch, failing):
    path = str(tmp_path / "report")
    reports.publish_report(spark.createDataFrame([("1,2,3",)], "value string"), path)
    calls, rename = [], fs.rename

    def once_refused(session, source, target):
        calls.append(source)
        return False if len(calls) == failing else rename(session, source, target)

    monkeypatch.setattr(fs, "rename", once_refused)
    with pytest.raises(RuntimeError):
        reports.publish_report(spark.createDataFrame([("4,5,6",)], "value string"), path)
    assert [r.value for r in reports.read_report_lines(spark, path).collect()] == ["1,2,3"]
    assert os.listdir(tmp_path) == ["report"]


def test_command_line(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}

    def run(*args: str) -> int:
        command = [sys.executable, os.path.join(TOP, "pair_report.py"), *args]
        return subprocess.run(command, cwd=tmp_path, env=env, capture_output=True, timeout=120).returncode

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("1,5\n1,7\n")
    assert run("in", "out") == 0
    assert sorted(n[:10] for n in os.listdir(tmp_path / "out") if n[0] != ".") == ["_SUCCESS", "part-00000"]
    (tmp_path / "in" / "b.csv").write_text("order_id,product_id\n")
    assert run("in", "out2") != 0
    assert not (tmp_path / "out2").exists()
    assert run("in") != 0


def test_compared_runs(spark):
    runs = spark.createDataFrame([(1, None, 1), (2, 1, 2), (3, 1, 1)], "run_id long, base_run_id long, input_copies long")
    lines = [(1, "1,2,3"), (1, "1,3,1"), (1, "2,3,5"), (2, "1,2,12"), (2, "1,3,5"), (2, "4,5,1"), (2, "2,3"), *[(3, v) for v in ("1,3,1", "1,2,3", "2,3,5")]]
    found = report_compare_runs(runs, spark.createDataFrame(lines, "run_id long, value string"))
    assert {tuple(r) for r in found.collect()} == {(2, 1, 3, 1, 4, 5), (2, 4, 5, None, None, 1), (2, 2, 3, 5, 20, None)}
    assert {tuple(r) for r in confirmed_runs(runs, found).collect()} == {(2, 1, False), (3, 1, True)}


def test_a_small_file_appears_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "entry.json")
    with monkeypatch.context() as broken:
        broken.setattr(fs, "rename", lambda *_: False)
        with pytest.raises(FileExistsError):
            fs.write_new_text(spark, path, "text")
    assert not os.path.exists(path)
    fs.write_new_text(spark, path, "text")
    with pytest.raises(FileExistsError):
        fs.write_new_text(spark, path, "other")
    assert fs.read_text(spark, path) == "text" and [n for n in os.listdir(tmp_path) if n[0] != "."] == ["entry.json"]


def test_an_archived_report_is_current_for_its_own_archives(spark):
    suffix = "-00000000-0000-0000-0000-00000000000"
    dirs = {"out": "1,2,3", f"out{suffix}1": "1,2,2", f"out{suffix}1{suffix}2": "1,2,1"}
    lines = spark.createDataFrame([(d, "part-00000", 1, v) for d, v in dirs.items()], "report_dir string, part_file string, line_no long, value string")
    got = {r.archive_dir: (r.archive_count, r.current_count) for r in report_versions_diff(lines).collect()}
    assert got == {f"out{suffix}1": (2, 3), f"out{suffix}1{suffix}2": (1, 2)}
