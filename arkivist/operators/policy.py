"""The format policy: one action per format code, and routing of identified matches by it.

The policy is a small dimension (about a hundred codes), so Spark broadcasts it by its own
size limit and the identified matches are not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.config import NEW_CODE_NAME, UNKNOWN_ACTION, UNKNOWN_NAME

ACTIONS = ("skip", "libreoffice", "email")


def last_wins(policy: DataFrame) -> DataFrame:
    """One row per code: name and action of its entry with the highest entry_pos."""
    return (policy.groupBy("code")
            .agg(F.max_by(F.struct("name", "convert"), "entry_pos").alias("e"))
            .select("code", F.col("e.name").alias("name"), F.col("e.convert").alias("action")))


def route(matches: DataFrame, policy: DataFrame, code_col: str = "code") -> DataFrame:
    """Add name, action and is_new to each match; unknown codes get 'unknown...' and skip."""
    resolved = last_wins(policy).withColumn("__known", F.lit(True))
    joined = matches.join(resolved.withColumnRenamed("code", code_col), code_col, "left")
    return (joined
            .withColumn("name", F.coalesce("name", F.lit(UNKNOWN_NAME)))
            .withColumn("action", F.coalesce("action", F.lit(UNKNOWN_ACTION)))
            .withColumn("is_new", F.col("__known").isNull())
            .drop("__known"))


def with_new_codes(policy: DataFrame, reports: DataFrame) -> DataFrame:
    """The policy with each code once, and every code of ``reports`` that it lacks.

    Columns: code, name, action, origin ('policy' or 'new') and n_files, the identified files with the code. A
    new code is skipped and named after its format, the smallest name if it has several.
    """
    met = (reports.select("filename", F.explode("matches").alias("m")).filter("m.id IS NOT NULL")
           .groupBy(F.col("m.id").alias("code")).agg(F.countDistinct("filename").alias("n_files"), F.min("m.format").alias("format")))
    known = last_wins(policy).withColumn("origin", F.lit("policy"))
    return known.join(met, "code", "full").select(
        "code", F.when(F.col("origin").isNull(), F.concat(F.lit(NEW_CODE_NAME), F.coalesce("format", F.lit("")))).otherwise(F.col("name")).alias("name"),
        F.coalesce("action", F.lit(UNKNOWN_ACTION)).alias("action"), F.coalesce("origin", F.lit("new")).alias("origin"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"))


def conflicts(policy: DataFrame, matches: DataFrame) -> DataFrame:
    """Codes the policy defines more than once: every definition, whether it is the one
    kept (the last), whether the definitions disagree, and how many identified matches
    carry the code (so the reach of a silent override is visible)."""
    per_code = (policy.groupBy("code")
                .agg(F.count(F.lit(1)).alias("n_entries"), F.max("entry_pos").alias("__last"),
                     F.countDistinct(F.struct("name", "convert")).alias("__variants"))
                .filter(F.col("n_entries") >= 2))
    met = matches.groupBy("code").agg(F.count(F.lit(1)).alias("n_matches"))
    return (policy.join(per_code, "code").join(met, "code", "left")
            .select("code", "entry_pos", "name", F.col("convert").alias("action"),
                    (F.col("entry_pos") == F.col("__last")).alias("wins"),
                    F.col("n_entries").cast("long").alias("n_entries"),
                    (F.col("__variants") > 1).alias("differs"),
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches")))


def coverage(policy: DataFrame, routed: DataFrame) -> DataFrame:
    """Per action: policy codes, codes met among the routed matches, matches, unknown codes."""
    codes = last_wins(policy).groupBy("action").agg(F.countDistinct("code").alias("policy_codes"))
    met = (routed.groupBy("action")
           .agg(F.countDistinct("code").alias("codes_met"),
                F.count(F.lit(1)).alias("matches"),
                F.countDistinct(F.when(F.col("is_new"), F.col("code"))).alias("unknown_codes")))
    actions = routed.sparkSession.createDataFrame([(a,) for a in ACTIONS], "action STRING")
    return (actions.join(codes, "action", "left").join(met, "action", "left")
            .select("action",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                      ["policy_codes", "codes_met", "matches", "unknown_codes"]]))
