"""Two-way reconciliation of document rows and the files of the document store.

Rows point at files through four path cells. A row whose file is absent is a
missing reference; a listed file no row points at is an orphan. Work that does not
need row identity runs on the distinct paths (``path_status``), which is unique per
path and so free of the skew of shared files; row-level results use
``spread_join`` so a file shared by many rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.functions import paths as P
from arkivist.functions.text import NON_ASCII_PATTERN, nfc
from arkivist.operators.skew import bounded_rank, spread_join

CELLS = [f"c{i}" for i in range(1, 30)]


def document_rows(archive_rows: DataFrame, folder: str, keep_cells: bool = False) -> DataFrame:
    """Rows of one archive table with their raw and normalised file path.

    The folder filter is a literal, so it is pushed down to the scan.
    """
    raw = P.raw_reference_path("c26", "c27", "c28", "c29")
    cols = [F.col("row_seq"), raw.alias("raw_path"), P.normalize_path(raw).alias("path")]
    if keep_cells:
        cols += [F.col(c) for c in CELLS]
    return archive_rows.filter(F.col("folder") == F.lit(folder)).select(*cols)


def all_reference_paths(archive_rows: DataFrame, *extra: str) -> DataFrame:
    """raw_path and path of every archive row, all tables, with ``extra`` columns."""
    raw = P.raw_reference_path("c26", "c27", "c28", "c29")
    return archive_rows.select("row_seq", *extra, raw.alias("raw_path"), P.normalize_path(raw).alias("path"))


def path_status(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per path that a row names or the listing holds.

    Columns: path, n_rows (null when no row names it), first_seq (lowest row_seq
    naming it), listed (the listing holds it), length, hidden (a segment starts
    with '.').
    """
    named = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.min("row_seq").alias("first_seq"))
    files = listing.select("path", "length", F.lit(True).alias("listed"))
    return (named.join(files, "path", "full_outer")
            .select("path", "n_rows", "first_seq",
                    F.coalesce("listed", F.lit(False)).alias("listed"), "length",
                    P.is_hidden("path").alias("hidden")))


def rows_with_listing(rows: DataFrame, listing: DataFrame, how: str,
                      hot: DataFrame | None) -> DataFrame:
    """Rows joined to the listing on path (``how``: inner, left, left_anti ...), skew-spread."""
    return spread_join(rows, listing.select("path", "length"), "path", how, hot, salt_from=["row_seq"])


def missing_files(rows: DataFrame, listing: DataFrame, hot=None) -> DataFrame:
    """One row per document row whose path is not a listed file (repeats kept)."""
    return rows_with_listing(rows.select("row_seq", "path"), listing, "left_anti", hot)


def present_rows(rows: DataFrame, listing: DataFrame, hot=None) -> DataFrame:
    """One row per document row whose path is a listed file, with that file's length."""
    return rows_with_listing(rows.select("row_seq", "path"), listing, "inner", hot)


def orphan_files(status: DataFrame) -> DataFrame:
    """Listed files no row refers to; hidden entries are left out, '_' names kept."""
    return (status.filter(F.col("listed") & F.col("n_rows").isNull() & ~F.col("hidden"))
            .select("path", "length"))


def reconcile_counts(status: DataFrame) -> DataFrame:
    """Headline counts of the two-way check, in one aggregation over ``path_status``."""
    named = F.col("n_rows").isNotNull()
    listed = F.col("listed")
    return status.agg(
        F.count(F.when(listed, 1)).alias("total_files"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(listed, F.col("n_rows"))), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.when(~listed, F.col("n_rows"))), F.lit(0)).alias("missing"),
        F.count(F.when(named & ~listed, 1)).alias("distinct_missing"),
        F.count(F.when(listed & ~named & ~F.col("hidden"), 1)).alias("orphans"),
        F.count(F.when(listed & named, 1)).alias("referenced_files"),
    ).select(*[F.col(c).cast("long") for c in
               ["total_files", "rows", "present", "missing", "distinct_missing", "orphans",
                "referenced_files"]])


def repeat_references(present: DataFrame, status: DataFrame, hot=None) -> DataFrame:
    """Present rows whose path an earlier row already names: first_seq and rank (>= 2)."""
    first = status.filter(F.col("n_rows") >= 2).select("path", "first_seq")
    shared = spread_join(present.select("row_seq", "path"), first, "path", "inner", hot, salt_from=["row_seq"])
    return bounded_rank(shared, "path", "row_seq", "rank").filter(F.col("rank") >= 2).select(
        "row_seq", "path", "first_seq", "rank")


def _with_nfc_key(df: DataFrame, column: str) -> DataFrame:
    """Add ``__nfc``: the NFC form of ``column``; only non-ASCII values go through Python."""
    wide = F.col(column).rlike(NON_ASCII_PATTERN)
    return (df.filter(~wide).withColumn("__nfc", F.col(column))
            .unionByName(df.filter(wide).withColumn("__nfc", nfc(F.col(column)))))


def unicode_near_misses(missing: DataFrame, listing: DataFrame, hot=None) -> DataFrame:
    """Missing rows whose path matches listed paths once both are in NFC, one row per pair."""
    missing_paths = missing.select("path").distinct()
    keyed_missing = _with_nfc_key(missing_paths, "path")
    keyed_listing = _with_nfc_key(listing.select(F.col("path").alias("listed_path")), "listed_path")
    pairs = (keyed_missing.join(keyed_listing, "__nfc")
             .filter(F.col("path") != F.col("listed_path"))
             .select("path", "listed_path"))
    return spread_join(missing.select("row_seq", "path"), pairs, "path", "inner", hot,
                       salt_from=["row_seq"]).select("row_seq", "path", "listed_path")


def visible_listing(listing: DataFrame) -> DataFrame:
    """Listing without hidden entries (a segment starting with '.'); '_' names kept."""
    return listing.filter(~P.is_hidden("path"))


def subfolder_scope(listing: DataFrame) -> DataFrame:
    """Files inside a first-level subfolder, with that folder; files at the root left out."""
    return (listing.filter(F.instr("path", "/") > 0)
            .select("path", F.substring_index("path", "/", 1).alias("folder")))


def folder_volume(status: DataFrame) -> DataFrame:
    """Per first-level folder of the visible listing: files, bytes, referenced, orphans."""
    visible = status.filter(F.col("listed") & ~F.col("hidden"))
    orphan = F.col("n_rows").isNull()
    return (visible.groupBy(P.first_folder("path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                 F.count(F.when(~orphan, 1)).alias("referenced"),
                 F.count(F.when(orphan, 1)).alias("orphans"),
                 F.coalesce(F.sum(F.when(orphan, F.col("length"))), F.lit(0)).alias("orphan_bytes"))
            .select("folder", *[F.col(c).cast("long") for c in
                                ["files", "bytes", "referenced", "orphans", "orphan_bytes"]]))


def missing_by_folder(missing: DataFrame, listing: DataFrame) -> DataFrame:
    """Missing rows grouped by the folder part of their path, with the listed files there."""
    by_dir = (missing.groupBy(P.dir_name("path").alias("dir"))
              .agg(F.count(F.lit(1)).alias("missing_rows"),
                   F.countDistinct("path").alias("missing_paths")))
    listed = listing.groupBy(P.dir_name("path").alias("dir")).agg(F.count(F.lit(1)).alias("listed"))
    return (by_dir.join(listed, "dir", "left")
            .select("dir", "missing_rows", "missing_paths",
                    F.coalesce("listed", F.lit(0)).cast("long").alias("listed")))


def charset_problems(listing: DataFrame) -> DataFrame:
    """Listed names that are not valid UTF-8 or hold a character above U+007F."""
    from arkivist.functions.text import ascii_form

    invalid = ~F.is_valid_utf8("path")
    flagged = listing.filter(invalid | F.col("path").rlike(NON_ASCII_PATTERN))
    return flagged.select(
        "path",
        F.when(invalid, F.lit("invalid")).otherwise(F.lit("non_ascii")).alias("kind"),
        ascii_form(F.make_valid_utf8("path")).alias("ascii_form"))

