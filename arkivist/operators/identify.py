"""Format identification reports: flatten to match rows, pick first matches, validate against the listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.functions.paths import is_hidden


def report_rows(reports: DataFrame, pass_name: str = "input") -> DataFrame:
    """Report rows of one pass, identical rows counted once."""
    return reports.filter(F.col("pass") == F.lit(pass_name)).distinct()


def matches(reports: DataFrame, pass_name: str = "input") -> DataFrame:
    """One row per (distinct report row, match): filename, filesize, pos from 1, code, format.

    A file with an empty match list gives no row.
    """
    return (report_rows(reports, pass_name)
            .select("filename", "filesize", F.posexplode("matches").alias("pos0", "m"))
            .select("filename", "filesize", (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.col("m.id").alias("code"), F.col("m.format").alias("format")))


def first_matches(reports: DataFrame, pass_name: str = "input") -> DataFrame:
    """One row per filename: the first match of its report row (smallest first id, then format)."""
    heads = (report_rows(reports, pass_name)
             .filter(F.size("matches") > 0)
             .select("filename", F.try_element_at("matches", F.lit(1)).alias("m")))
    return (heads.groupBy("filename")
            .agg(F.min(F.struct(F.col("m.id").alias("code"), F.col("m.format").alias("format"))).alias("h"))
            .select("filename", "h.code", "h.format"))


def identified_files(reports: DataFrame, pass_name: str) -> DataFrame:
    """One row per filename with a match: code and format of its first match, and its size.

    Of several report rows the smallest by code, format and size counts, nulls first.
    """
    first = F.try_element_at("matches", F.lit(1))
    found = F.min(F.struct(first["id"].alias("code"), first["format"].alias("format"), "filesize"))
    return (reports.filter((F.col("pass") == pass_name) & (F.size("matches") > 0))
            .groupBy("filename").agg(found.alias("f")).select("filename", "f.*"))


def output_files(reports: DataFrame) -> DataFrame:
    """Per converted output name found by the second identification: its first code and size.

    When several distinct report rows share a name, the one with the smallest first id wins.
    """
    rows = report_rows(reports, "output").select(
        "filename", F.try_element_at("matches", F.lit(1))["id"].alias("code"), "filesize",
        F.transform("matches", lambda m: m["id"]).alias("codes"))
    return (rows.groupBy("filename")
            .agg(F.min(F.struct("code", "filesize", "codes")).alias("o"))
            .select("filename", F.col("o.code").alias("out_code"), F.col("o.filesize").alias("out_size"),
                    F.col("o.codes").alias("out_codes")))


def listing_mismatch(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Report rows (pass input) against the listing: not_listed, not_identified, size problems."""
    rep = report_rows(reports, "input").select(F.col("filename").alias("path"),
                                               F.col("filesize").alias("report_size")).distinct()
    files = listing.select("path", F.col("length").alias("listed_size"))
    listed, reported = F.col("listed_size").isNotNull(), F.col("report_size").isNotNull()
    kind = (F.when(~listed, F.lit("not_listed"))
            .when(~reported, F.when(~is_hidden("path"), F.lit("not_identified")))
            .when(F.col("listed_size") != F.col("report_size"), F.lit("size")))
    return (rep.join(files, "path", "full_outer")
            .select(kind.alias("kind"), "path", "report_size", "listed_size")
            .filter(F.col("kind").isNotNull()))
