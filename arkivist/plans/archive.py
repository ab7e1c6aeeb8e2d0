"""The primary migration job's questions, each as a function of ``(spark, root)``.

``root`` is a folder holding the job's tables as ``<name>.parquet``. ``ArchiveRun``
builds the shared intermediate DataFrames once per call (document rows, per-path
status, per-file match facts, the hot-path list) so each question only adds its own
last steps.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arkivist.config import DOCUMENT_TABLE, checkpoint_root
from arkivist.operators import catalog as cat
from arkivist.operators import outcomes as oc
from arkivist.operators import reconcile as rc
from arkivist.operators import targets as tg
from arkivist.operators.repair import probable_files
from arkivist.operators.skew import HOT_MIN_ROWS, find_hot_keys, spread_join
from arkivist.operators.validate import column_breaks
from arkivist.sinks.writers import written
from arkivist.sources.tables import Tables


class ArchiveRun:
    """Shared inputs and intermediates of one run over one data folder."""

    def __init__(self, spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE,
                 hot_min_rows: int = HOT_MIN_ROWS, materialize: bool = False, matches: str = "all"):
        """``materialize``: checkpoint the per-path status and match facts once (to the
        session's checkpoint folder), for runs that derive many outputs from them.
        ``matches``: 'all' (every identified match of a file) or 'first'."""
        self.spark = spark
        self.t = Tables(spark, root)
        self.table_name = table_name
        self.hot_min_rows = hot_min_rows
        self.materialize = materialize
        self.matches = matches
        if materialize:
            checkpoint_root(spark)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def table(self) -> cat.DocumentTable | None:
        return cat.find_document_table(self.t.archive_catalog, self.table_name)

    @property
    def folder(self) -> str | None:
        return self.table.folder if self.table else None

    def rows(self, keep_cells: bool = False) -> DataFrame:
        """Document rows (row_seq, raw_path, path[, cells]); empty when the table is unknown."""
        archive_rows = self.t.archive_rows
        if self.folder is None:
            return rc.document_rows(archive_rows, "", keep_cells).limit(0)
        return rc.document_rows(archive_rows, self.folder, keep_cells)

    @cached_property
    def _hot_keys(self) -> DataFrame:
        return find_hot_keys(self.rows(), "path", min_rows=self.hot_min_rows)

    def hot(self) -> DataFrame:
        """Paths named by so many rows that row-level shuffle joins must spread them
        (found on first use; joins that broadcast their lookup side never ask)."""
        return self._hot_keys

    @property
    def listing(self) -> DataFrame:
        return self.t.doc_listing

    @cached_property
    def _status(self) -> DataFrame:
        return self._keep(rc.path_status(self.rows(), self.listing))

    def status(self) -> DataFrame:
        return self._status

    def present(self) -> DataFrame:
        return rc.present_rows(self.rows(), self.listing, self.hot)

    def missing(self) -> DataFrame:
        return rc.missing_files(self.rows(), self.listing, self.hot)

    def orphans(self) -> DataFrame:
        return rc.orphan_files(self.status())

    def present_paths(self) -> DataFrame:
        return self.status().filter(F.col("listed") & F.col("n_rows").isNotNull()).select("path")

    @cached_property
    def _facts(self) -> DataFrame:
        t = self.t
        return self._keep(oc.match_facts(self.present_paths(), t.ident_reports, t.format_policy,
                                         t.dispatches, t.completions, t.messages,
                                         matches=self.matches))

    def facts(self) -> DataFrame:
        return self._facts

    def weighted(self) -> DataFrame:
        return oc.weighted_facts(self.facts(), self.status())

    def outcomes(self) -> DataFrame:
        return oc.match_outcomes(self.present(), self.facts(), self.hot)

    def references(self, keep_cells: bool = False) -> DataFrame:
        extra = tuple(rc.CELLS) if keep_cells else ()
        refs = oc.file_references(self.status(), self.facts())
        return oc.row_references(self.rows(keep_cells), refs, self.hot, extra)


# Questions on reconciliation -------------------------------------------------------------


def missing_files(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Document rows whose file is not in the listing, one line per row, as a written table."""
    return written(ArchiveRun(spark, root, table_name).missing().select("row_seq", "path"), "missing")


def present_rows(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Document rows whose file is listed, with its length."""
    return ArchiveRun(spark, root, table_name).present().select("row_seq", "path", "length")


def orphan_files(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Listed files (hidden entries aside) that no document row refers to, as a written table."""
    return written(ArchiveRun(spark, root, table_name).orphans(), "orphans")


def reconcile_counts(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Headline counts of the row/file check."""
    return rc.reconcile_counts(ArchiveRun(spark, root, table_name).status())


def repeat_references(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Present rows pointing at a file an earlier row already points at."""
    run = ArchiveRun(spark, root, table_name)
    return rc.repeat_references(run.present(), run.status(), run.hot)


def unicode_near_misses(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Missing rows that match a listed file once both are in Unicode NFC."""
    run = ArchiveRun(spark, root, table_name)
    return rc.unicode_near_misses(run.missing(), run.listing, run.hot)


def folder_volume(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Per first-level folder: files, bytes, referenced and orphaned files."""
    return rc.folder_volume(ArchiveRun(spark, root, table_name).status())


def missing_by_folder(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Missing references grouped by their folder, with the files listed there."""
    run = ArchiveRun(spark, root, table_name)
    return rc.missing_by_folder(run.missing(), run.listing)


def reference_path(spark: SparkSession, root: str) -> DataFrame:
    """raw_path and path of every archive row, built from its four path cells."""
    return rc.all_reference_paths(Tables(spark, root).archive_rows)


# Questions on outcomes -------------------------------------------------------------------


def match_outcomes(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Outcome of every match of every present document row, as a written table."""
    return written(ArchiveRun(spark, root, table_name).outcomes().select(
        "row_seq", "path", "pos", "code", "action", "outcome", "timed_out", "is_new", "no_output"), "outcomes")


def outcome_counts(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """The report's counters."""
    run = ArchiveRun(spark, root, table_name)
    return oc.outcome_counts(run.weighted(), run.orphans()).select("counter", "n")


def report_counter_lines(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """The report's opening lines, '<counter>: <n>' in fixed order."""
    run = ArchiveRun(spark, root, table_name)
    counts = oc.outcome_counts(run.weighted(), run.orphans())
    return counts.select(F.col("line_no").cast("int").alias("line_no"),
                         F.concat(F.col("counter"), F.lit(": "), F.col("n").cast("string")).alias("line"))


def outcome_code_counts(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Count per outcome and code with display name, first-seen order and report line."""
    return oc.outcome_code_counts(ArchiveRun(spark, root, table_name).weighted())


def new_codes(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Codes unknown to the policy, with first file and true counts."""
    return oc.new_codes(ArchiveRun(spark, root, table_name).weighted()).drop("__first")


def new_code_lines(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Report lines of the new-code section, in first-seen order."""
    from pyspark.sql import Window

    codes = oc.new_codes(ArchiveRun(spark, root, table_name).weighted())
    order = Window.orderBy(F.col("__first.first_seq"), F.col("__first.pos"), "code")
    return codes.select(
        "code", F.row_number().over(order).cast("long").alias("order"),
        F.concat(F.col("code"), F.lit(": "), F.col("report_count").cast("string"),
                 F.lit(" forekomster")).alias("line"))


def file_outcome_counts(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """One outcome per present file."""
    return oc.file_outcomes(ArchiveRun(spark, root, table_name).weighted())


def folder_outcomes(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Per first-level folder: present files, rows, and files per outcome."""
    run = ArchiveRun(spark, root, table_name)
    return oc.folder_outcomes(run.status(), run.weighted())


def output_identification(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Expected outputs of converted matches: found or not, and their format and size."""
    run = ArchiveRun(spark, root, table_name)
    return oc.output_identification(run.facts(), run.t.ident_reports)


def stray_outputs(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Converted outputs in the store that no document row will reference."""
    run = ArchiveRun(spark, root, table_name)
    return oc.stray_outputs(oc.file_references(run.status(), run.facts()), run.facts(), run.t.ident_reports)


def storage_change_by_code(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Bytes before and after conversion per source code."""
    run = ArchiveRun(spark, root, table_name)
    return oc.storage_change(run.facts(), run.listing, run.t.ident_reports)


def collision_rows(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Document rows whose converted name collides with another source's or an existing file."""
    run = ArchiveRun(spark, root, table_name)
    return tg.colliding_rows(run.present(), run.facts(), run.listing, run.hot)


def timed_out_conversions(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Files whose office conversion did not finish in time, as a written table."""
    run = ArchiveRun(spark, root, table_name)
    return written(oc.timed_out_files(run.facts(), run.t.dispatches, run.t.completions), "timed-out")


def email_render_failures(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """E-mail matches that could not be rendered, with the reason."""
    run = ArchiveRun(spark, root, table_name)
    return oc.email_failures(run.facts(), run.t.messages)


def file_references(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Per document row: path, present, the new reference value, dup_ref and the new column's name."""
    run = ArchiveRun(spark, root, table_name)
    new_column = run.table.new_column if run.table else None
    return run.references().select("row_seq", "path", "present", "file_reference", "dup_ref",
                                   F.lit(new_column).cast("string").alias("new_column"))


def missing_reference_repair(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """For each document row whose file is missing, the listed file that it probably means."""
    run = ArchiveRun(spark, root, table_name)
    missing = run.missing().select("row_seq", "path")
    return spread_join(missing, probable_files(missing, run.listing), "path", "left", run.hot, salt_from=["row_seq"]).select(
        "row_seq", "path", "outside", "match_round", "n_candidates", "proposal")


def attachment_loss(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """E-mails with attachments whose file the migration replaces by a text that only names them."""
    run = ArchiveRun(spark, root, table_name)
    replaced = oc.file_references(run.status(), run.facts()).filter(F.col("file_reference") != F.col("path"))
    mails = run.t.messages.filter(F.size("attachments") > 0)
    return (mails.join(replaced.select("path", F.col("file_reference").alias("new_reference")), "path")
            .join(run.status().select("path", "n_rows"), "path")
            .select("path", "new_reference", F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.transform("attachments", lambda a: a["longFilename"]).alias("attachments")))


def archive_column_check(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """Per column of the migrated document table: cells that break the declared type, length or not-null rule."""
    run = ArchiveRun(spark, root, table_name)
    entry = cat.append_column(run.t.archive_catalog, run.folder).filter(F.col("table_pos") == run.table.table_pos).first()
    columns = entry["columns"]["column"]
    cells = [f"c{i}" if i <= len(rc.CELLS) else None for i in range(1, len(columns))]
    return column_breaks(run.references(keep_cells=True), columns, [*cells, "file_reference"])
