"""The run's report and run log.

The report's counters and per-code lines are small aggregates. The path lists
(missing references, orphans, time-outs) grow with the archive, so they are written
as tables of their own and the text report keeps only their headers and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arkivist.config import DOCUMENT_TABLE, new_work_folder
from arkivist.functions.dates import log_time
from arkivist.functions.text import python_list_text
from arkivist.operators import identify
from arkivist.operators import outcomes as oc
from arkivist.operators import reconcile as rc
from arkivist.operators.skew import running_sum, spread_join
from arkivist.plans.archive import ArchiveRun
from arkivist.sinks.writers import TextLog, written

MISSING_HEADER = "Filreferanser som manglet filer:"
ORPHAN_HEADER = "Filer som manglet referanse fra databasen:"
TIMEDOUT_HEADER = "Filer som timet ut i konverteringsprosessen:"
NEW_CODES_HEADER = "Nye pronomkoder som ikke har vært i bruk før:"
CONVERTED_HEADER = "Konverterte pronomkoder:"
UNCONVERTED_HEADER = "Ikke-konverterte pronomkoder:"


def path_sections(run: ArchiveRun) -> dict[str, DataFrame]:
    """The missing, orphan and timed-out paths, each as rows (section, seq, path, header)."""

    def listed(section: str, header: str, paths: DataFrame, seq: F.Column) -> DataFrame:
        return paths.select(F.lit(section).alias("section"), seq.cast("long").alias("seq"), "path", F.lit(header).alias("header"))

    timed = (run.facts().filter(F.col("timed_out")).select("path").distinct()
             .join(run.status().select("path", "first_seq"), "path"))
    return {"missing": listed("missing", MISSING_HEADER, run.missing(), F.col("row_seq")),
            "orphan": listed("orphan", ORPHAN_HEADER, run.orphans(), F.lit(None)),
            "timedout": listed("timedout", TIMEDOUT_HEADER, timed, F.col("first_seq"))}


def report_path_sections(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """The report's path lists, each under its header and written as a table of its own; return them in one table."""
    missing, orphans, timed = (written(paths, f"{name}-paths") for name, paths in
                               path_sections(ArchiveRun(spark, root, table_name)).items())
    return missing.unionByName(orphans).unionByName(timed)


def report_lines(run: ArchiveRun) -> DataFrame:
    """The text report as (seq, line), sections in fixed order.

    Path lists appear as their header and a count; the paths themselves are in
    their own tables.
    """
    spark = run.spark
    weighted = run.weighted()
    counters = oc.outcome_counts(weighted, run.orphans())
    counts = {r["counter"]: r["n"] for r in counters.collect()}
    n_missing = rc.reconcile_counts(run.status()).first()["missing"]

    def block(section: int, lines: list[str]) -> DataFrame:
        return spark.createDataFrame([(section, i, t) for i, t in enumerate(lines)],
                                     "section INT, pos LONG, line STRING")

    parts = [counters.select(F.lit(0).alias("section"), F.col("line_no").cast("long").alias("pos"),
                             F.concat("counter", F.lit(": "), F.col("n").cast("string")).alias("line"))]
    if n_missing:
        parts.append(block(1, ["", MISSING_HEADER, "", f"({n_missing} rader, se tabellen missing)"]))
    parts.append(block(2, ["", ORPHAN_HEADER, "", f"({counts['filecheck']} filer, se tabellen orphans)"]))
    if counts["timedout"]:
        parts.append(block(3, ["", "", TIMEDOUT_HEADER, f"({counts['timedout']} treff, se tabellen timed_out)"]))
    code_lines = oc.outcome_code_counts(weighted)
    if counts["new unconverted"]:
        parts.append(block(4, ["", NEW_CODES_HEADER, ""]))
        new = oc.new_codes(weighted)
        parts.append(new.select(F.lit(5).alias("section"),
                                F.row_number().over(Window.orderBy("__first", "code")).cast("long").alias("pos"),
                                F.concat("code", F.lit(": "), F.col("report_count").cast("string"),
                                         F.lit(" forekomster")).alias("line")))
    parts.append(block(6, ["", CONVERTED_HEADER, ""]))
    parts.append(code_lines.filter(F.col("outcome") == "converted")
                 .select(F.lit(7).alias("section"), F.col("order").alias("pos"), "line"))
    parts.append(block(8, ["", "", UNCONVERTED_HEADER, ""]))
    parts.append(code_lines.filter(F.col("outcome") == "unconverted")
                 .select(F.lit(9).alias("section"), F.col("order").alias("pos"), "line"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    # The report is a few hundred lines at most (one per code), so one ordered numbering is cheap.
    return report.select(F.row_number().over(Window.orderBy("section", "pos")).cast("long").alias("seq"), "line")


def summary_report(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """The run's text report as ordered lines."""
    return report_lines(ArchiveRun(spark, root, table_name, materialize=True))


def log_lines(run: ArchiveRun) -> DataFrame:
    """One run-log line per document row handled, in row order (seq = row_seq).

    Missing rows: 'Could not find <path> (missing reference)'. Present rows with a
    reference: '<n>/<total>\\t<path>\\t (<codes>)', with ' to <output codes>' when the
    reference is a converted file; n is the running number of outcome rows.
    """
    facts = run.facts()
    per_file = (facts.groupBy("path")
                .agg(F.count(F.lit(1)).alias("k"),
                     F.sort_array(F.collect_list(F.struct("pos", "code"))).alias("__codes")))
    refs = oc.file_references(run.status(), facts)
    outs = identify.output_files(run.t.ident_reports).select(F.col("filename").alias("__output"),
                                                             "out_codes")
    per_path = (refs.join(per_file, "path", "left")
                # Paths without a reference look up a name no output has, and so don't meet in one task.
                .withColumn("__output", F.coalesce("file_reference", F.concat(F.lit("\0"), "path")))
                .join(outs, "__output", "left")
                .select("path", "present", "file_reference", "ref_converted", "k",
                        F.transform("__codes", lambda x: x["code"]).alias("codes"), "out_codes"))
    rows = spread_join(run.rows().select("row_seq", "path"), per_path, "path", "left", run.hot,
                       salt_from=["row_seq"])
    counted = running_sum(rows.withColumn("k", F.coalesce("k", F.lit(0)).cast("long")), "row_seq", "k", "n",
                          bounds_from=run.rows().select("row_seq"))
    total = run.listing.count()
    codes = python_list_text(F.coalesce("codes", F.array().cast("array<string>")))
    detail = F.when(F.col("ref_converted"),
                    F.concat(codes, F.lit(" to "), python_list_text(F.coalesce(
                        "out_codes", F.array().cast("array<string>"))))).otherwise(codes)
    msg = (F.when(~F.col("present"), F.concat(F.lit("Could not find "), F.col("path"), F.lit(" (missing reference)")))
           .when(F.col("file_reference").isNotNull(),
                 F.concat(F.col("n").cast("string"), F.lit(f"/{total}\t"), F.col("path"), F.lit("\t ("),
                          detail, F.lit(")"))))
    return (counted.select(F.col("row_seq").alias("seq"), log_time().alias("ts"), msg.alias("msg"))
            .filter(F.col("msg").isNotNull()))


def write_log(log: TextLog, lines: DataFrame) -> None:
    """Append (seq, ts, msg) lines as text, tab-separated and in order."""
    log.append(lines.select("seq", F.concat_ws("\t", "ts", "msg").alias("line")))


def run_log_lines(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE, log: str | None = None) -> DataFrame:
    """Write the run log as text to the folder ``log`` and return its lines.

    The log must not exist yet. Without a path it goes to a new folder under the shared checkpoint folder.
    """
    text = TextLog(log or new_work_folder(spark, "run-log-text"))
    text.start(spark.range(1).select(F.concat(log_time(), F.lit("\tStarting run")).alias("line")))
    lines = written(log_lines(ArchiveRun(spark, root, table_name)), "run-log")
    write_log(text, lines)
    return lines
