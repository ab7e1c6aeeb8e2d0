"""The conversion pool: pair dispatches with completions under a time limit, sweep, summarise.

Each dispatch is judged alone: done when a completion of the same source arrives
within [t0, t0 + limit], timed out otherwise; a repeated notice changes nothing.
The earliest completion at or after each dispatch comes from a forward as-of
lookup per source (``skew.next_at_or_after``), so a source dispatched and
completed many times is never paired all against all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.config import LOG_TIME_ZONE, POOL_TIME_LIMIT_S
from arkivist.functions.dates import log_time
from arkivist.functions.paths import derived_name
from arkivist.operators import identify
from arkivist.operators.skew import bounded_rank, find_hot_keys, next_at_or_after, spread_join


def pair_dispatches(dispatches: DataFrame, completions: DataFrame,
                    limit_s: int = POOL_TIME_LIMIT_S) -> DataFrame:
    """Per dispatch: done_at (earliest completion within the limit), late (a completion came
    only after the limit) and status 'done' / 'timed_out'."""
    deadline = F.col("t0") + F.expr(f"INTERVAL {int(limit_s)} SECONDS")
    firsts = next_at_or_after(dispatches.select("dispatch_id", "src", "dst", "code", "slot", "t0"),
                              completions.select("src", "t1"), "src", "t0", "t1", "__first")
    done_at = F.when(F.col("__first") <= deadline, F.col("__first"))
    return firsts.select(
        "dispatch_id", "src", "dst", "code", "slot", "t0", done_at.alias("done_at"),
        F.when(done_at.isNotNull(), F.lit("done")).otherwise(F.lit("timed_out")).alias("status"),
        F.coalesce(F.col("__first") > deadline, F.lit(False)).alias("late"))


# Attempts of one source are ranked inside blocks of this many microseconds of dispatch time.
ATTEMPT_BLOCK_US = 60_000_000


def retries(paired: DataFrame) -> DataFrame:
    """Every dispatch of a source dispatched more than once: its attempt number (by t0,
    then dispatch_id), the source's number of attempts, its own status and done_at, and
    the previous attempt's status and the seconds since it was dispatched.

    Attempts are ranked in time blocks per source and the previous attempt is found by
    a join on (src, attempt), which is unique; the per-source count is joined with
    busy sources spread over salt buckets, so a source with very many attempts never
    lands in one task.
    """
    ranked = bounded_rank(paired.withColumn("__us", F.unix_micros("t0")), "src", "__us", "attempt",
                          width=ATTEMPT_BLOCK_US, ties=("dispatch_id",))
    counts = (paired.groupBy("src").agg(F.count(F.lit(1)).alias("n_attempts"))
              .filter(F.col("n_attempts") >= 2))
    retried = spread_join(ranked, counts, "src", "inner", lambda: find_hot_keys(paired, "src"),
                          salt_from=["dispatch_id"])
    previous = ranked.select("src", (F.col("attempt") + 1).alias("attempt"), F.col("t0").alias("__prev_t0"),
                             F.col("status").alias("prev_status"))
    gap = (F.unix_micros("t0") - F.unix_micros("__prev_t0")) / F.lit(1_000_000.0)
    return (retried.join(previous, ["src", "attempt"], "left")
            .select("src", F.col("n_attempts").cast("long").alias("n_attempts"), "attempt", "dispatch_id",
                    "t0", "status", "done_at", "prev_status", gap.alias("gap_s")))


def with_output_found(paired: DataFrame, reports: DataFrame) -> DataFrame:
    """Add output_found: the second identification has a file named like the dispatch's dst."""
    outs = (identify.report_rows(reports, "output").select(F.col("filename").alias("dst")).distinct()
            .withColumn("__found", F.lit(True)))
    return paired.join(outs, "dst", "left").withColumn(
        "output_found", F.col("__found").isNotNull()).drop("__found")


def missing_outputs(dispatches: DataFrame, reports: DataFrame) -> DataFrame:
    """Final sweep: distinct dst no output report row has, with its number of dispatches."""
    outs = identify.report_rows(reports, "output").select(F.col("filename").alias("dst"))
    return (dispatches.groupBy("dst").agg(F.count(F.lit(1)).alias("n_dispatches"))
            .join(outs, "dst", "left_anti"))


def durations_by_code(paired: DataFrame) -> DataFrame:
    """Per code: dispatched, done, timed out; seconds to completion (max and mean) of done ones."""
    secs = (F.unix_micros("done_at") - F.unix_micros("t0")) / F.lit(1_000_000.0)
    return (paired.groupBy("code")
            .agg(F.count(F.lit(1)).alias("dispatched"),
                 F.count("done_at").alias("done"),
                 F.count(F.when(F.col("done_at").isNull(), 1)).alias("timed_out"),
                 F.max(secs).alias("max_s"), F.avg(secs).alias("mean_s")))


def slot_use(paired: DataFrame) -> DataFrame:
    """Per pool slot: dispatches, done, timed out, seconds spent on the done ones, and the
    first and last dispatch time (an idle or failing slot shows up here)."""
    busy_us = F.unix_micros("done_at") - F.unix_micros("t0")
    return (paired.groupBy("slot")
            .agg(F.count(F.lit(1)).alias("dispatched"), F.count("done_at").alias("done"),
                 F.count(F.when(F.col("done_at").isNull(), 1)).alias("timed_out"),
                 (F.coalesce(F.sum(busy_us), F.lit(0)) / F.lit(1_000_000.0)).alias("done_busy_s"),
                 F.min("t0").alias("first_t0"), F.max("t0").alias("last_t0")))


def handling_log(routed: DataFrame, paired: DataFrame, readable: DataFrame, zone: str = LOG_TIME_ZONE) -> DataFrame:
    """One log line per file the pool handled: old, new, process, ts (time of logging in ``zone``).

    Copied files and e-mails come from the routed matches inside subfolders, office files from the
    dispatches that finished. ``readable`` has the path of every message that renders, once.
    """
    rendered = (F.col("action") == "email") & F.col("__readable").isNotNull()
    handled = (routed.filter(F.col("filename").contains("/") & F.col("action").isin("skip", "email"))
               .join(readable.select(F.col("path").alias("filename"), F.lit(True).alias("__readable")), "filename", "left")
               .select(F.col("filename").alias("old"),
                       F.when(rendered, derived_name("filename", ".txt")).otherwise(F.col("filename")).alias("new"),
                       F.when(rendered, "converted").otherwise("unconverted").alias("process")))
    office = paired.filter(F.col("status") == "done").select(
        F.col("src").alias("old"), F.col("dst").alias("new"), F.lit("converted").alias("process"))
    return handled.unionByName(office).withColumn("ts", log_time(zone=zone))


def conversion_log(paired: DataFrame, zone: str = LOG_TIME_ZONE) -> DataFrame:
    """One log line per done dispatch: old, new, process, ts (completion time in ``zone``)."""
    return (paired.filter(F.col("done_at").isNotNull())
            .select("dispatch_id", F.col("src").alias("old"), F.col("dst").alias("new"),
                    F.lit("libreoffice").alias("process"),
                    log_time(F.col("done_at"), zone).alias("ts")))
