"""Path, text and date expressions on hand-made odd values."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import functions as F

from arkivist.functions import paths as P
from arkivist.functions.dates import iso_date


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_reference_path_cells(spark):
    rows = [("/2011/04", "DOK", "003", "pdf"), (None, "A", "1", None), ("", "A", "1", ""),
            ("saker/2009/", " x ", "07", "DOC"), ("/a//b", "æøå&", "", "txt")]
    df = spark.createDataFrame(rows, "c26 STRING, c27 STRING, c28 STRING, c29 STRING")
    got = [(r[0], r[1]) for r in df.select(P.raw_reference_path(), P.reference_path()).collect()]
    assert got == [("/2011/04/DOK003.pdf", "2011/04/DOK003.pdf"), ("/A1.", "A1."), ("/A1.", "A1."),
                   ("saker/2009// x 07.DOC", "saker/2009/ x 07.DOC"), ("/a//b/æøå&.txt", "a/b/æøå&.txt")]


def test_stem_rule(spark):
    for name, stem in [("a.doc", "a"), ("a.b.doc", "a.b"), (".doc", ".doc"), ("x.", "x"),
                       ("noext", "noext"), ("..x", "."), ("a..doc", "a.")]:
        assert one(spark, P.stem(F.col("v")), name) == stem
    # Agrees with the path library wherever the library drops a suffix.
    for name in ["a.doc", "a.b.doc", ".doc", "noext", "..x", "a..doc", "my file.final.PDF"]:
        assert one(spark, P.stem(F.col("v")), name) == PurePosixPath(name).stem


def test_derived_and_dir_names(spark):
    assert one(spark, P.derived_name("v", ".pdf"), "2010/03/a.b.doc") == "2010/03/a.b.pdf"
    assert one(spark, P.derived_name("v", ".txt"), "root.msg") == "root.txt"
    assert one(spark, P.dir_name("v"), "top.doc") == ""
    assert one(spark, P.base_name("v"), "a/b/c%20d.doc") == "c%20d.doc"
    assert one(spark, P.mirrored_path("out", "v", F.lit("x.pdf")), "a.doc") == "out/x.pdf"
    assert one(spark, P.is_hidden("v"), "2013/.~lock.x#") is True
    assert one(spark, P.is_hidden("v"), "_tmp/x.pdf") is False


def test_iso_dates(spark):
    cases = {
        "Tue, 03 Mar 2015 10:22:01 +0100": "2015-03-03T10:22:01+01:00",
        "8 Aug 2008 07:32:36 -0500": "2008-08-08T07:32:36-05:00",
        "2015-03-03 10:22:01": "2015-03-03T10:22:01+00:00",
        "31 Feb 2015 10:22:01 +0100": None,
        "2015-13-03 10:22:01": None,
        "3 Foo 2015 10:22:01 +0100": None,
        "yesterday": None,
        None: None,
    }
    for text, iso in cases.items():
        assert one(spark, iso_date(F.col("v")), text) == iso, text
