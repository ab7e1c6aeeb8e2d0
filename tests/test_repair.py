"""Loose path matching, type checks, work lists and the policy file against plain Python."""

from __future__ import annotations

import json
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from arkivist.functions.dates import log_time
from arkivist.operators.repair import probable_files
from arkivist.operators.targets import split_work
from arkivist.operators.validate import column_breaks, fits
from arkivist.plans import archive, files, report
from arkivist.sources.reports import read_policy_json

from compare import data_dir


def plain_forms(path: str) -> list[str]:
    kept = []
    for segment in path.split("/"):
        if segment == ".." and not kept:
            return []
        if segment == "..":
            kept.pop()
        elif segment != ".":
            kept.append(segment)
    forms = ["/".join(kept) if {".", ".."} & set(path.split("/")) else path]
    forms.append(unicodedata.normalize("NFC", forms[-1]))
    forms.append(forms[-1].lower())
    forms.append("/".join(s.strip(" ") for s in forms[-1].split("/")))
    folder, slash, name = forms[-1].rpartition("/")
    return [*forms, folder + slash + re.sub(r"(?s)^(.+)\.[^.]*$", r"\1", name)]


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_probable_files_match_a_plain_comparison(spark, source):
    if source == "odd":
        found = archive.missing_reference_repair(spark, data_dir("odd")).drop("row_seq").distinct()
        listed = [r[0] for r in spark.read.parquet(data_dir("odd") + "/doc_listing.parquet").select("path").collect()]
    else:
        listed = ["a/b.doc", "A/É.txt", "a/c .pdf", "x/y.pdf", "x/Y.PDF", "../a/b.doc", "n/m.jpg", "..", ""]
        missing = ["a/./b.doc", "a/q/../b.doc", "a/é.txt", "a/c.pdf", " a / c .pdf", "X/y.pdf", "x/y.gif", "../a/b.doc",
                   "a/../../b.doc", "n/M.png", "nothing", "a/..", ".", "a/b.doc/", "..."]
        found = probable_files(spark.createDataFrame([(m,) for m in missing * 2], "path STRING"),
                               spark.createDataFrame([(p,) for p in listed], "path STRING"))
    rounds = [defaultdict(list) for _ in range(5)]
    for path in listed:
        for held, form in zip(rounds, plain_forms(path)):
            held[form].append(path)
    rows = found.collect()
    assert rows and (source == "odd" or len(rows) == len(missing))
    for row in rows:
        forms = plain_forms(row["path"])
        hit = next(((i, held[form]) for i, (held, form) in enumerate(zip(rounds, forms), 1) if form in held), (None, []))
        assert tuple(row) == (row["path"], not forms, hit[0], len(hit[1]), hit[1][0] if len(hit[1]) == 1 else None)


def test_cells_fit_their_declared_types(spark):
    cases = {"VARCHAR(3)": (["", "abc", "æøå"], ["abcd"]), "INTEGER": (["1", "-2147483648", "+0002147483647"], ["", "2147483648", "1.0", " 1", "1\n"]),
             "BIGINT": (["9223372036854775807", "-" + "0" * 50 + "7"], ["9223372036854775808", "1" * 60]),
             "DECIMAL(4,2)": (["12.34", "-0012.3400", "1"], ["123", "1.234", ".5", "5.", ""]),
             "DATE": (["2024-02-29", "0001-01-01"], ["2023-02-29", "0000-01-01", "2024-2-9", "2024-02-29 "]),
             "TIMESTAMP": (["2024-02-29T23:59:59.123Z", "2024-02-29T00:00:00"], ["2024-02-29", "2024-02-29T24:00:00", "2024-02-30T00:00:00"]),
             "CLOB": (["anything"], [])}
    for kind, (good, bad) in cases.items():
        rows = spark.createDataFrame([(v,) for v in good + bad], "c1 STRING").select("c1", fits(F.col("c1"), kind).alias("ok")).collect()
        assert {r["c1"] for r in rows if r["ok"]} == set(good), kind
    rows = spark.createDataFrame([("1",), ("x",), (None,)], "c1 STRING")
    definitions = [{"name": "A", "type": "INTEGER", "nullable": "false"}, {"name": "B", "type": "DATE", "nullable": "true"}]
    assert [tuple(r) for r in column_breaks(rows, definitions, ["c1", None]).collect()] == [(1, "A", "INTEGER", 2, 1, 1), (2, "B", "DATE", 0, 0, 0)]


@pytest.mark.parametrize("workers", [1, 3, 50])
def test_work_is_split_evenly_and_the_same_way_in_any_order(spark, workers):
    listing = spark.createDataFrame([(f"f{i}", (i * i * 7919) % 1000) for i in range(40)], "path STRING, length BIGINT")
    split = split_work(listing.repartition(5), workers).collect()
    assert sorted(split) == sorted(split_work(listing.repartition(2, "length"), workers).collect())
    number, size = Counter(r["worker"] for r in split), Counter()
    for r in split:
        size[r["worker"]] += r["length"]
    everyone = range(1, workers + 1)
    assert len({r["path"] for r in split}) == 40 and set(number) <= set(everyone)
    assert max(number[w] for w in everyone) - min(number[w] for w in everyone) <= 1
    assert max(size[w] for w in everyone) - min(size[w] for w in everyone) <= max(r["length"] for r in split)


def test_policy_file_keeps_odd_names_and_gets_new_codes_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/policy.json", "w", encoding="utf-8") as f:
        f.write('{"a\\"}{": {"Name": "first", "convert": "skip", "more": {"deep": [1]}},\n'
                ' "a\\"}{": {"convert": "email", "Name": " æ \\\\ {x}\\n"}, "b": {"Name": "B", "convert": "libreoffice"}}')
    assert [tuple(r) for r in read_policy_json(spark, f"{folder}/policy.json").collect()] == [
        (0, 'a"}{', "first", "skip"), (1, 'a"}{', " æ \\ {x}\n", "email"), (2, "b", "B", "libreoffice")]
    reports = spark.createDataFrame(
        [("f1", [("b", "x"), ("new", "Z")]), ("f2", [("new", "Y"), (None, "n")]), ("f2", [("new", None)]), ("f3", [("plain", None)])],
        "filename STRING, matches ARRAY<STRUCT<id: STRING, format: STRING>>")
    new = "IKKE REGISTERT TIDLIGERE - "
    expected = [('a"}{', " æ \\ {x}\n", "email", "policy", 0), ("b", "B", "libreoffice", "policy", 1),
                ("new", f"{new}Y", "skip", "new", 2), ("plain", new, "skip", "new", 1)]
    assert sorted(map(tuple, files.refresh_policy(reports, f"{folder}/policy.json", f"{folder}/next.json").collect())) == expected
    with open(f"{folder}/next.json", encoding="utf-8") as f:
        written = json.load(f, object_pairs_hook=list)
    assert sorted((code, dict(entry)["Name"]) for code, entry in written) == [(e[0], e[1]) for e in expected]
    again = files.refresh_policy(reports, f"{folder}/next.json", f"{folder}/last.json")
    assert again.filter("origin = 'new'").count() == 0


def test_copy_plan_lists_sources_that_vanished(spark):
    from arkivist.operators import targets

    routed = spark.createDataFrame([("a/x.pdf", 1, "c", "skip"), ("b.doc", 1, "d", "skip"), ("b.doc", 2, "e", "email")],
                                   "filename STRING, pos INT, code STRING, action STRING")
    listing = spark.createDataFrame([("a/x.pdf",)], "path STRING")
    plan = targets.copy_plan(targets.mirrored_targets(routed), listing)
    assert sorted(map(tuple, plan.collect())) == [("a/x.pdf", "out/a/x.pdf", True), ("b.doc", "out/b.doc", False)]


def test_log_time_does_not_depend_on_the_session_zone(spark):
    times = spark.sql("SELECT timestamp_seconds(1711846800 + 1800 * id) AS t FROM range(4)")  # clocks change in Oslo
    texts = set()
    for zone in ("UTC", "America/New_York", "Europe/Oslo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        texts.add(tuple(r[0] for r in times.select(log_time(F.col("t"), "Europe/Oslo")).collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert texts == {("2024-03-31 03:00:00", "2024-03-31 03:30:00", "2024-03-31 04:00:00", "2024-03-31 04:30:00")}


def test_run_log_is_text_and_refuses_a_second_start(spark, small_dir):
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    lines = report.run_log_lines(spark, small_dir, log=log)
    texts = [r[0] for r in spark.read.text(log).collect()]
    assert len(texts) == lines.count() + 1 and sum("Starting run" in t for t in texts) == 1
    with pytest.raises(Exception, match="(?i)exist"):
        report.run_log_lines(spark, small_dir, log=log)
