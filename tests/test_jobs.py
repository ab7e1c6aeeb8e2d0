"""The whole jobs write every output, keep cells exactly, and refuse to overwrite a run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from arkivist.operators.reconcile import CELLS


def test_summary_report_holds_the_checked_sections_in_order(spark):
    from compare import data_dir

    from arkivist.plans import archive, report

    root = data_dir("odd")
    lines = [r["line"] for r in report.summary_report(spark, root).orderBy("seq").collect()]
    counters = [r["line"] for r in archive.report_counter_lines(spark, root).orderBy("line_no").collect()]
    assert lines[:len(counters)] == counters
    codes = archive.outcome_code_counts(spark, root)
    for outcome, header in [("converted", report.CONVERTED_HEADER), ("unconverted", report.UNCONVERTED_HEADER)]:
        expected = [r["line"] for r in codes.filter(F.col("outcome") == outcome).orderBy("order").collect()]
        start = lines.index(header) + 2
        assert lines[start:start + len(expected)] == expected, outcome
    new = [r["line"] for r in archive.new_code_lines(spark, root).orderBy("order").collect()]
    if new:
        start = lines.index(report.NEW_CODES_HEADER) + 2
        assert lines[start:start + len(new)] == new
    assert lines.index(report.ORPHAN_HEADER) < lines.index(report.CONVERTED_HEADER) < lines.index(
        report.UNCONVERTED_HEADER)


def test_file_with_two_report_rows_counts_once(spark):
    """A file reported twice with different formats gives one work item per match position."""
    from arkivist.operators import targets

    facts = spark.createDataFrame(
        [("a/x.doc", 1, "fmt/40", "libreoffice", "a/x.pdf"), ("a/x.doc", 1, "fmt/39", "libreoffice", "a/x.pdf"),
         ("a/x.doc", 2, "x-fmt/430", "email", "a/x.txt"), ("a/y.txt", 1, "fmt/1", "skip", None)],
        "path STRING, pos INT, code STRING, action STRING, new_path STRING")
    assert sorted(map(tuple, targets.work_list(facts).collect())) == [
        ("a/x.doc", 1, "fmt/39", "libreoffice", "a/x.pdf"), ("a/x.doc", 2, "x-fmt/430", "email", "a/x.txt")]
