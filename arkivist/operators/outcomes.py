"""Conversion outcomes of every identified match of every present document.

The facts of a match depend only on its file, so they are computed once per
distinct present path (``match_facts``), where keys are unique and joins carry no
skew. Counts that the report wants per row are weighted by the number of rows
naming the file, so the row-level table is only built when rows are the output.

Outcome rules per match:

- skip: unconverted;
- libreoffice: converted, unless no completion of the file came within the time
  limit after one of its dispatches: then unconverted and timed out;
- email: converted when the message was parsed and its date can be read, else
  unconverted.

A converted match with no output found by the second identification is flagged
``no_output``; its row then gets no file reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.config import OFFICE_TIME_LIMIT_S
from arkivist.functions import paths as P
from arkivist.functions.dates import iso_date
from arkivist.functions.text import pad_to
from arkivist.operators import identify, policy as pol
from arkivist.operators.skew import next_at_or_after, spread_join

CONVERTING = ("libreoffice", "email")


def finished_within(dispatches: DataFrame, completions: DataFrame, limit_s: int,
                    src_col: str = "src") -> DataFrame:
    """Distinct sources with a completion t1 in [t0, t0 + limit] of one of their dispatches."""
    firsts = next_at_or_after(dispatches.select("src", "t0"), completions.select("src", "t1"),
                              "src", "t0", "t1", "__first")
    deadline = F.col("t0") + F.expr(f"INTERVAL {int(limit_s)} SECONDS")
    return firsts.filter(F.col("__first") <= deadline).select(F.col("src").alias(src_col)).distinct()


def readable_messages(messages: DataFrame) -> DataFrame:
    """Paths of parsed messages whose date has an ISO form (those render)."""
    return messages.filter(iso_date(F.col("date")).isNotNull()).select("path")


def match_facts(present_paths: DataFrame, reports: DataFrame, policy: DataFrame,
                dispatches: DataFrame, completions: DataFrame, messages: DataFrame,
                limit_s: int = OFFICE_TIME_LIMIT_S, matches: str = "all") -> DataFrame:
    """One row per (present path, match): code, name, action, is_new, outcome, timed_out,
    new_path (derived output name of a conversion), no_output.

    ``present_paths`` must be unique on ``path``. ``matches``: 'all' handles every
    match of a file; 'first' only its first one (as a single-match worker does).
    """
    if matches not in ("all", "first"):
        raise ValueError(f"matches must be 'all' or 'first', not {matches!r}")
    matched = (identify.matches(reports, "input")
               .withColumnRenamed("filename", "path")
               .join(present_paths.select("path"), "path", "left_semi"))
    if matches == "first":
        matched = matched.filter(F.col("pos") == 1)
    routed = pol.route(matched, policy)
    office_ok = finished_within(dispatches, completions, limit_s, "path").withColumn("__done", F.lit(True))
    mail_ok = readable_messages(messages).withColumn("__readable", F.lit(True))
    outputs = (identify.report_rows(reports, "output").select(F.col("filename").alias("new_path"))
               .distinct().withColumn("__found", F.lit(True)))

    action = F.col("action")
    timed_out = (action == "libreoffice") & F.col("__done").isNull()
    converted = (((action == "libreoffice") & F.col("__done").isNotNull())
                 | ((action == "email") & F.col("__readable").isNotNull()))
    with_flags = (routed.join(office_ok, "path", "left").join(mail_ok, "path", "left")
                  .withColumn("new_path", F.when(action.isin(*CONVERTING),
                                                 P.derived_name("path", P.action_suffix(action))))
                  # Matches without a derived name look up their own path under a prefix no name has,
                  # so they spread over all tasks instead of meeting under null.
                  .withColumn("__output", F.coalesce("new_path", F.concat(F.lit("\0"), "path")))
                  .join(outputs.withColumnRenamed("new_path", "__output"), "__output", "left"))
    return with_flags.select(
        "path", "filesize", "pos", "code", "format", "name", "action", "is_new",
        F.when(converted, F.lit("converted")).otherwise(F.lit("unconverted")).alias("outcome"),
        timed_out.alias("timed_out"),
        "new_path",
        (converted & F.col("__found").isNull()).alias("no_output"))


def match_outcomes(present: DataFrame, facts: DataFrame, hot=None) -> DataFrame:
    """One row per present row and match of its file (a shared file appears for each row)."""
    return spread_join(present.select("row_seq", "path"), facts, "path", "inner", hot,
                       salt_from=["row_seq"])


def weighted_facts(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Match facts with the number of rows naming the file (n_rows) and the first such row."""
    return facts.join(status.select("path", "n_rows", "first_seq"), "path")


def outcome_counts(weighted: DataFrame, orphans: DataFrame) -> DataFrame:
    """Report counters: converted, unconverted, new unconverted, timedout, filecheck."""
    agg = weighted.agg(
        F.coalesce(F.sum(F.when(F.col("outcome") == "converted", F.col("n_rows"))), F.lit(0)).alias("converted"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "unconverted", F.col("n_rows"))), F.lit(0)).alias("unconverted"),
        F.countDistinct(F.when(F.col("is_new"), F.col("code"))).alias("new unconverted"),
        F.coalesce(F.sum(F.when(F.col("timed_out"), F.col("n_rows"))), F.lit(0)).alias("timedout"))
    filecheck = orphans.agg(F.count(F.lit(1)).alias("filecheck"))

    def stack(df, names, first_no):
        rows = F.explode(F.array(*[
            F.struct(F.lit(first_no + i).alias("line_no"), F.lit(n).alias("counter"),
                     F.col(f"`{n}`").cast("long").alias("n")) for i, n in enumerate(names)]))
        return df.select(rows.alias("c")).select("c.line_no", "c.counter", "c.n")

    return (stack(agg, ["converted", "unconverted", "new unconverted", "timedout"], 1)
            .unionByName(stack(filecheck, ["filecheck"], 5)))


def outcome_code_counts(weighted: DataFrame) -> DataFrame:
    """Per (outcome, code): rows, display name, first row, first-seen order and the report line."""
    from pyspark.sql import Window

    per = (weighted.groupBy("outcome", "code")
           .agg(F.sum("n_rows").cast("long").alias("n"), F.min("name").alias("name"),
                F.min("first_seq").alias("first_seq")))
    order = Window.partitionBy("outcome").orderBy("first_seq", "code")
    line = F.concat(pad_to(F.col("code"), 10), F.lit("\t"), F.col("n").cast("string"), F.lit("\t"), F.col("name"))
    return per.select("outcome", "code", "n", "name", "first_seq",
                      F.row_number().over(order).cast("long").alias("order"), line.alias("line"))


def new_codes(weighted: DataFrame) -> DataFrame:
    """Codes the policy does not know: first file, matches (rows), distinct files, report count 1."""
    return (weighted.filter(F.col("is_new"))
            .groupBy("code")
            .agg(F.min_by("path", F.struct("first_seq", "pos")).alias("first_file"),
                 F.min(F.struct("first_seq", "pos")).alias("__first"),
                 F.sum("n_rows").cast("long").alias("n_matches"),
                 F.countDistinct("path").alias("n_files"))
            .select("code", "first_file", "n_matches", "n_files",
                    F.lit(1).cast("long").alias("report_count"), "__first"))


def file_outcomes(weighted: DataFrame) -> DataFrame:
    """One outcome per present file: converted if any match converted, else timed_out, else unconverted."""
    return (weighted.groupBy("path")
            .agg(F.first("n_rows").cast("long").alias("n_rows"),
                 F.countDistinct("pos").alias("n_matches"),
                 F.max((F.col("outcome") == "converted").cast("int")).alias("__c"),
                 F.max(F.col("timed_out").cast("int")).alias("__t"))
            .select("path", "n_rows", "n_matches",
                    F.when(F.col("__c") == 1, F.lit("converted"))
                    .when(F.col("__t") == 1, F.lit("timed_out"))
                    .otherwise(F.lit("unconverted")).alias("file_outcome")))


def folder_outcomes(status: DataFrame, weighted: DataFrame) -> DataFrame:
    """Per first-level folder of the present files: files, rows naming them, and files per
    outcome (converted, timed_out, unconverted; unidentified when the report has no match).

    Both sides are one row per path, so the join carries no skew.
    """
    present = status.filter(F.col("listed") & F.col("n_rows").isNotNull()).select("path", "n_rows")
    outcome = F.coalesce(F.col("file_outcome"), F.lit("unidentified"))
    return (present.join(file_outcomes(weighted).select("path", "file_outcome"), "path", "left")
            .groupBy(P.first_folder("path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("n_rows").cast("long").alias("n_rows"),
                 *[F.count(F.when(outcome == o, 1)).alias(o)
                   for o in ("converted", "timed_out", "unconverted", "unidentified")]))


def output_identification(facts: DataFrame, reports: DataFrame) -> DataFrame:
    """Per derived name of a converted match: whether the output exists, its code and size."""
    wanted = facts.filter(F.col("outcome") == "converted").select("new_path").distinct()
    found = (identify.output_files(reports).withColumnRenamed("filename", "new_path")
             .withColumn("__found", F.lit(True)))
    return (wanted.join(found, "new_path", "left")
            .select("new_path", F.col("__found").isNotNull().alias("exists"), "out_code", "out_size"))


def stray_outputs(refs: DataFrame, facts: DataFrame, reports: DataFrame) -> DataFrame:
    """Files of the second identification that no document row's new reference names,
    with their code and size: 'superseded' when this run derived the name from a present
    file (another match's output became the reference, or the row lost its reference),
    'unknown' when no present file derives it. They are clean-up candidates before the
    store is packaged. All joins are on unique names.
    """
    outs = identify.output_files(reports).select(F.col("filename").alias("path"), "out_code", "out_size")
    used = (refs.filter(F.col("file_reference").isNotNull())
            .select(F.col("file_reference").alias("path")).distinct())
    derived = (facts.filter(F.col("new_path").isNotNull()).select(F.col("new_path").alias("path")).distinct()
               .withColumn("__derived", F.lit(True)))
    reason = F.when(F.col("__derived").isNotNull(), F.lit("superseded")).otherwise(F.lit("unknown"))
    return (outs.join(used, "path", "left_anti").join(derived, "path", "left")
            .select("path", "out_code", "out_size", reason.alias("reason")))


def timed_out_files(facts: DataFrame, dispatches: DataFrame, completions: DataFrame) -> DataFrame:
    """Files with a timed-out office match: earliest dispatch and latest completion of each."""
    paths = facts.filter(F.col("timed_out")).select("path").distinct()
    first_dispatch = dispatches.groupBy(F.col("src").alias("path")).agg(F.min("t0").alias("dispatched"))
    last_done = completions.groupBy(F.col("src").alias("path")).agg(F.max("t1").alias("last_t1"))
    return (paths.join(first_dispatch, "path", "left").join(last_done, "path", "left")
            .select("path", "dispatched", "last_t1"))


def file_references(status: DataFrame, facts: DataFrame) -> DataFrame:
    """Per path named by rows: the value of the new reference column and whether it converted.

    Absent file: null. Otherwise the derived name of the file's last converted match
    (highest pos, then greatest code) when its output exists, null when that output is missing, and the
    path itself when nothing converted.
    """
    last = (facts.filter((F.col("outcome") == "converted") & F.col("action").isin(*CONVERTING))
            .groupBy("path")
            .agg(F.max_by(F.struct("new_path", "no_output"), F.struct("pos", "code")).alias("last")))
    named = status.filter(F.col("n_rows").isNotNull()).select("path", "listed", "first_seq")
    ref = (F.when(~F.col("listed"), F.lit(None).cast("string"))
           .when(F.col("last").isNotNull(),
                 F.when(F.col("last.no_output"), F.lit(None).cast("string")).otherwise(F.col("last.new_path")))
           .otherwise(F.col("path")))
    return (named.join(last, "path", "left")
            .select("path", F.col("listed").alias("present"), "first_seq", ref.alias("file_reference"),
                    (F.col("listed") & F.col("last").isNotNull()).alias("any_converted"),
                    (F.col("listed") & F.col("last").isNotNull() & ~F.col("last.no_output"))
                    .alias("ref_converted")))


def row_references(rows: DataFrame, refs: DataFrame, hot=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every document row with present, file_reference and dup_ref (a later row of a converted file)."""
    joined = spread_join(rows.select("row_seq", "path", *extra), refs, "path", "left", hot,
                         salt_from=["row_seq"])
    return joined.select(
        "row_seq", "path", *extra, "present", "file_reference",
        (F.col("any_converted") & (F.col("row_seq") > F.col("first_seq"))).alias("dup_ref"))


def storage_change(facts: DataFrame, listing: DataFrame, reports: DataFrame) -> DataFrame:
    """Per source code: converted files with an output, their bytes before and after."""
    done = (facts.filter((F.col("outcome") == "converted") & ~F.col("no_output"))
            .select("path", "code", "new_path").distinct())
    outs = identify.output_files(reports).select(F.col("filename").alias("new_path"), "out_size")
    sizes = listing.select("path", "length")
    return (done.join(sizes, "path", "left").join(outs, "new_path", "left")
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("in_bytes"),
                 F.coalesce(F.sum("out_size"), F.lit(0)).cast("long").alias("out_bytes")))


def store_manifest(status: DataFrame, facts: DataFrame, reports: DataFrame) -> DataFrame:
    """The document store after the migration: path, origin, length and the rows naming each file.

    A file whose rows got another reference is gone unless a conversion made one of that name.
    Every join is on names that are unique on both sides.
    """
    refs = file_references(status, facts).join(status.select("path", "n_rows"), "path")
    sizes = (reports.filter(F.col("pass") == "output").groupBy(F.col("filename").alias("path"))
             .agg(F.min("filesize").alias("out_size")))
    made = (facts.filter((F.col("outcome") == "converted") & ~F.col("no_output"))
            .select(F.col("new_path").alias("path")).distinct().join(sizes, "path").withColumn("made", F.lit(True)))
    gone = refs.filter(F.col("file_reference") != F.col("path")).select("path", F.lit(True).alias("gone"))
    named = refs.groupBy(F.col("file_reference").alias("path")).agg(F.sum("n_rows").alias("n_rows"))
    origin = F.when(F.col("made").isNull(), "original").when(F.col("listed"), "overwritten").otherwise("converted")
    return (status.filter("listed").select("path", "listed", "length")
            .join(made, "path", "full_outer").join(gone, "path", "left")
            .filter(F.col("gone").isNull() | F.col("made").isNotNull())
            .join(named.filter(F.col("path").isNotNull()), "path", "left")
            .select("path", origin.alias("origin"),
                    F.when(F.col("made").isNull(), F.col("length")).otherwise(F.col("out_size")).alias("length"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def email_failures(facts: DataFrame, messages: DataFrame) -> DataFrame:
    """E-mail matches that did not render: 'no_message' or 'bad_date'."""
    failed = (facts.filter((F.col("action") == "email") & (F.col("outcome") == "unconverted"))
              .select("path").distinct())
    known = messages.select("path", F.lit(True).alias("__known"))
    return (failed.join(known, "path", "left")
            .select("path", F.when(F.col("__known").isNull(), F.lit("no_message"))
                    .otherwise(F.lit("bad_date")).alias("reason")))
