"""Questions on the document store's listing, the identification report and the format policy.

Each function takes ``(spark, root)`` where ``root`` holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arkivist.config import DOCUMENT_TABLE, new_work_folder
from arkivist.operators import identify, policy as pol, reconcile as rc, targets as tg
from arkivist.plans.archive import ArchiveRun
from arkivist.sinks.files import Document, write_documents, write_policy_json
from arkivist.sinks.writers import written
from arkivist.sources.reports import read_policy_json
from arkivist.sources.tables import Tables


def visible_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """The listing as the job sees it: hidden entries out, '_' names kept."""
    return rc.visible_listing(Tables(spark, root).doc_listing).select("path", "length", "mtime")


def subfolder_scope(spark: SparkSession, root: str) -> DataFrame:
    """Files inside a first-level subfolder, with the folder's name."""
    return rc.subfolder_scope(Tables(spark, root).doc_listing)


def charset_problems(spark: SparkSession, root: str) -> DataFrame:
    """Listed names with invalid UTF-8 or non-ASCII characters, with an escaped form."""
    return rc.charset_problems(Tables(spark, root).doc_listing)


def output_name(spark: SparkSession, root: str) -> DataFrame:
    """Per listed file: folder, stem and the PDF / text names written beside it."""
    return tg.output_names(Tables(spark, root).doc_listing)


def identification_matches(spark: SparkSession, root: str, pass_name: str = "input") -> DataFrame:
    """Report flattened to one row per file and match, repeated report rows once."""
    return identify.matches(Tables(spark, root).ident_reports, pass_name)


def first_match_only(spark: SparkSession, root: str) -> DataFrame:
    """First match of each identified file."""
    return identify.first_matches(Tables(spark, root).ident_reports, "input")


def report_listing_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Report rows against the listing: not listed, not identified, sizes that disagree."""
    t = Tables(spark, root)
    return written(identify.listing_mismatch(t.ident_reports, t.doc_listing), "listing-mismatch")


def policy_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """One policy entry per code, the later definition winning."""
    return pol.last_wins(Tables(spark, root).format_policy)


def _routed(t: Tables) -> DataFrame:
    return pol.route(identify.matches(t.ident_reports, "input"), t.format_policy)


def policy_route(spark: SparkSession, root: str) -> DataFrame:
    """Every identified match with its policy name, action and whether the code is new."""
    return _routed(Tables(spark, root)).select("filename", "pos", "code", "name", "action", "is_new")


def policy_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per action: policy codes, codes met, matches and unknown codes."""
    t = Tables(spark, root)
    return pol.coverage(t.format_policy, _routed(t))


def policy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes defined more than once in the policy, each definition, the winner, and the
    identified matches the code covers."""
    t = Tables(spark, root)
    return pol.conflicts(t.format_policy, identify.matches(t.ident_reports, "input"))


def files_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Identified files of the scanned subfolders per code and action, plus a total row."""
    t = Tables(spark, root)
    scope = rc.subfolder_scope(t.doc_listing).select(F.col("path").alias("filename"))
    routed = _routed(t).join(scope, "filename", "left_semi")
    files = routed.select("code", "filename", "filesize").distinct()
    per_code = (files.groupBy("code").agg(F.countDistinct("filename").alias("n_files"),
                                         F.sum("filesize").cast("long").alias("bytes"))
                .join(routed.groupBy("code").agg(F.min("action").alias("action")), "code"))
    total = routed.agg(F.count(F.lit(1)).alias("n_files"), F.sum("filesize").cast("long").alias("bytes"))
    return (per_code.select("code", "action", "n_files", "bytes")
            .unionByName(total.select(F.lit(None).cast("string").alias("code"),
                                      F.lit(None).cast("string").alias("action"), "n_files", "bytes")))


def mirrored_target(spark: SparkSession, root: str, out_root: str = "out") -> DataFrame:
    """Target of every listed identified file in a mirrored output tree."""
    t = Tables(spark, root)
    listed = t.doc_listing.select(F.col("path").alias("filename"))
    return tg.mirrored_targets(_routed(t).join(listed, "filename", "left_semi"), out_root).drop("code")


def copy_plan(spark: SparkSession, root: str, out_root: str = "out") -> DataFrame:
    """Identified files needing no conversion, their mirrored target, and whether the source still exists."""
    t = Tables(spark, root)
    return written(tg.copy_plan(tg.mirrored_targets(_routed(t), out_root), t.doc_listing), "copy-plan")


def output_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Converted names claimed by several sources or equal to an existing file."""
    t = Tables(spark, root)
    return tg.collisions(_routed(t), t.doc_listing)


def worklist_export(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Work list for the external converters: present file matches that need conversion."""
    return written(tg.work_list(ArchiveRun(spark, root, table_name).facts()), "worklist")


def worker_split(spark: SparkSession, root: str, workers: int = 16, out_dir: str | None = None) -> DataFrame:
    """Divide the visible files among conversion workers and write one work list each, one path a line.

    The lists go to ``out_dir`` or to a new folder under the shared checkpoint folder, as ``worker-<n>.csv``.
    """
    out = out_dir or new_work_folder(spark, "worker-lists")
    split = written(tg.split_work(rc.visible_listing(Tables(spark, root).doc_listing), workers), "worker-split")
    quoted = F.concat(F.lit('"'), F.replace("path", F.lit('"'), F.lit('""')), F.lit('"'))
    write_documents(split.select((F.col("worker") - 1).alias("document"), "path", quoted.alias("line")),
                    [Document(f"{out}/worker-{n}.csv") for n in range(1, workers + 1)], "path")
    return split


def refresh_policy(reports: DataFrame, policy_file: str, new_file: str) -> DataFrame:
    """Add the codes that ``reports`` meets for the first time to a policy file, and write it as ``new_file``."""
    policy = written(pol.with_new_codes(read_policy_json(reports.sparkSession, policy_file), reports), "policy")
    write_policy_json(policy, new_file)
    return policy
