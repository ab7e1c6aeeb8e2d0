"""Names of converted files and the plans built from them: work list, copy plan, collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arkivist.functions import paths as P
from arkivist.operators.outcomes import CONVERTING
from arkivist.operators.skew import spread_join
from arkivist.sinks.writers import written


def output_names(listing: DataFrame) -> DataFrame:
    """Per listed path: dir, stem and the names of a PDF or text output written beside it."""
    base = P.base_name("path")
    return listing.select("path", P.dir_name("path").alias("dir"), P.stem(base).alias("stem"),
                          P.derived_name("path", ".pdf").alias("pdf_name"),
                          P.derived_name("path", ".txt").alias("txt_name"))


def mirrored_targets(routed: DataFrame, root: str = "out") -> DataFrame:
    """Target of each routed match in a mirrored tree under ``root``.

    Conversions get the stem plus '.pdf' / '.txt'; skipped files keep their name.
    """
    name = F.when(F.col("action").isin(*CONVERTING),
                  F.concat(P.stem(P.base_name("filename")), P.action_suffix("action"))
                  ).otherwise(P.base_name("filename"))
    return routed.select("filename", "pos", "code", "action", P.mirrored_path(root, "filename", name).alias("target"))


def copy_plan(targets: DataFrame, listing: DataFrame) -> DataFrame:
    """Files with a skip match: source, mirrored target, and whether the source is still listed."""
    skips = (targets.filter(F.col("action") == "skip")
             .groupBy(F.col("filename").alias("src")).agg(F.min("target").alias("target")))
    listed = listing.select(F.col("path").alias("src"), F.lit(True).alias("__listed"))
    return (skips.join(listed, "src", "left")
            .select("src", "target", F.col("__listed").isNotNull().alias("source_exists")))


def work_list(facts: DataFrame) -> DataFrame:
    """One item per present file and match position that needs office or e-mail conversion.

    A file with two differing report rows can have two codes at one position; the smallest code
    that needs conversion is taken.
    """
    item = F.min(F.struct("code", "action", "new_path"))
    return (facts.filter(F.col("action").isin(*CONVERTING)).groupBy(F.col("path").alias("src"), "pos")
            .agg(item.alias("i")).select("src", "pos", "i.code", "i.action", F.col("i.new_path").alias("dst")))


def collisions(routed: DataFrame, listing: DataFrame) -> DataFrame:
    """Derived names claimed by two or more sources or equal to an existing file."""
    claims = (routed.filter(F.col("action").isin(*CONVERTING))
              .select(F.col("filename").alias("src"),
                      P.derived_name("filename", P.action_suffix("action")).alias("target"))
              .distinct())
    per_target = claims.groupBy("target").agg(F.count(F.lit(1)).alias("n_sources"))
    listed = listing.select(F.col("path").alias("target"), F.lit(True).alias("__listed"))
    return (per_target.join(listed, "target", "left")
            .select("target", "n_sources", F.col("__listed").isNotNull().alias("exists"))
            .filter((F.col("n_sources") >= 2) | F.col("exists")))


def colliding_rows(present: DataFrame, facts: DataFrame, listing: DataFrame, hot=None) -> DataFrame:
    """Document rows whose file's converted name is claimed by another present source, or
    is already a listed file: writing it would overwrite, so the row's new reference would
    be ambiguous. One row per row and colliding name, with the number of sources claiming
    it and whether it exists.

    Names are checked per distinct file; only the colliding files are joined back to the
    rows, with heavily shared files spread over salt buckets.
    """
    claims = (facts.filter(F.col("action").isin(*CONVERTING))
              .select("path", F.col("new_path").alias("target")).distinct())
    listed = listing.select(F.col("path").alias("target"), F.lit(True).alias("__listed"))
    bad = (claims.groupBy("target").agg(F.count(F.lit(1)).alias("n_sources"))
           .join(listed, "target", "left")
           .select("target", "n_sources", F.col("__listed").isNotNull().alias("exists"))
           .filter((F.col("n_sources") >= 2) | F.col("exists")))
    per_file = claims.join(bad, "target").select("path", "target", "n_sources", "exists")
    return spread_join(present.select("row_seq", "path"), per_file, "path", "inner", hot,
                       salt_from=["row_seq"]).select("row_seq", "path", "target", "n_sources", "exists")


def split_work(files: DataFrame, workers: int) -> DataFrame:
    """Deal files ``(path, length)`` out to workers 1 to ``workers``, even in number and in bytes.

    The files are dealt in turn from the longest to the shortest. So numbers differ by one at most, and bytes by no more than
    the longest file has. Each file's place in that order comes from its place in a sorted, stored table.
    """
    order = [F.desc("length"), "path"]
    placed = written(files.select("path", "length").orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "by-length")
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.col("earlier") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("part", part).join(earlier, "part").select(
        "path", (place % workers + 1).cast("int").alias("worker"), "length")
