"""Readers and writers: exact round trips on small hand-made inputs with odd rows."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import functions as F
from arkivist.operators.policy import last_wins
from arkivist.sinks.writers import TextLog, write_table_xml
from arkivist.sources import reports

CELLS = "c1 STRING, c2 STRING, c3 STRING"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_table_xml_is_not_indented(spark):
    out = fresh() + "/t"
    write_table_xml(spark.createDataFrame([("1", None, " x ")], CELLS).coalesce(1), out, ["c1", "c2", "c3"])
    assert "<row><c1>1</c1><c3> x </c3></row>" in "".join(spark.read.text(out, wholetext=True).first())


def test_ident_csv_and_json_readers(spark):
    d = fresh()
    with open(f"{d}/r.csv", "w", encoding="utf-8") as f:
        f.write("filename,filesize,modified,errors,namespace,id,format,version,mime,basis,warning\n")
        f.write('a/x.doc,12,,,pronom,fmt/40,"Word, 97",,,,\n')
        f.write("a/x.doc,12,,,pronom,x-fmt/1,Other,,,,\n")
        f.write("b/y.pdf,notanumber,,,pronom,UNKNOWN,,,,,\n")
    rows = sorted(tuple(r) for r in reports.read_ident_csv(spark, f"{d}/r.csv").collect())
    assert rows == [("a/x.doc", 12, "fmt/40", "Word, 97"), ("a/x.doc", 12, "x-fmt/1", "Other"),
                    ("b/y.pdf", None, "UNKNOWN", None)]
    with open(f"{d}/r.json", "w", encoding="utf-8") as f:
        f.write('{"files": [{"filename": "a", "filesize": 3, "matches": [{"id": "fmt/1"}, {"id": "fmt/2"}]},'
                ' {"filename": "b", "filesize": 0, "matches": []}]}')
    got = sorted(tuple(r) for r in reports.read_ident_json(spark, f"{d}/r.json", lines=False).collect())
    assert got == [("a", 3, 1, "fmt/1", None), ("a", 3, 2, "fmt/2", None)]


def test_policy_json_later_entry_wins(spark):
    d = fresh()
    with open(f"{d}/p.json", "w", encoding="utf-8") as f:
        f.write('{"fmt/95": {"Name": "First  ", "convert": "skip"},\n'
                ' "fmt/40": {"Name": "Word", "convert": "libreoffice"},\n'
                ' "fmt/95": {"Name": "Second", "convert": "skip"}}')
    policy = reports.read_policy_json(spark, f"{d}/p.json")
    assert policy.count() == 3
    assert sorted(tuple(r) for r in last_wins(policy).collect()) == [
        ("fmt/40", "Word", "libreoffice"), ("fmt/95", "Second", "skip")]


def test_worklist_reader_keeps_commas_and_drops_empty_lines(spark):
    out = fresh()
    with open(f"{out}/list.txt", "w", encoding="utf-8") as f:
        f.write("2010/a, b.doc\n\n2011/æ.docx\n")
    assert sorted(r["path"] for r in reports.read_worklist(spark, out).collect()) == ["2010/a, b.doc", "2011/æ.docx"]


def test_text_log_refuses_to_restart(spark):
    path = fresh() + "/log"
    log = TextLog(path)
    log.start(spark.range(1).select(F.lit("start").alias("line")))
    log.append(spark.createDataFrame([(2, "b"), (1, "a")], "seq LONG, line STRING"))
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ["a", "b", "start"]
    try:
        TextLog(path).start(spark.range(1).select(F.lit("again").alias("line")))
        raised = False
    except Exception:
        raised = True
    assert raised


def test_ident_csv_keeps_quotes_backslashes_and_spaces(spark):
    from arkivist.config import new_work_folder
    from arkivist.sources import reports

    names = [' a "b", c.doc ', "back\\slash\\", '"', "plain.doc", "æ,ø"]
    rows = spark.createDataFrame([(n, "7", "fmt/1", "") for n in names], "filename STRING, filesize STRING, id STRING, format STRING")
    folder = new_work_folder(spark, "csv")
    rows.select(*[c if c in rows.columns else F.lit(None).cast("string").alias(c) for c in reports.IDENT_CSV_COLUMNS]
                ).write.option("header", "true").options(**reports.CSV_OPTIONS).csv(folder)
    found = reports.read_ident_csv(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted((n, 7, "fmt/1", "") for n in names)
