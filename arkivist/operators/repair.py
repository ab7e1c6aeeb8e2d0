"""Find the file that a missing reference probably means, by ever looser comparison of paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arkivist.functions.paths import derived_name
from arkivist.functions.text import NON_ASCII_PATTERN, nfc


def resolved(path: Column) -> Column:
    """The path without its ``.`` segments and with each ``..`` taken together with the segment before it.

    Null if a ``..`` has no segment left before it: the path leaves the store.
    """
    up, kept = F.lit(".."), F.lit(".")
    start = F.array().cast("array<string>")

    def step(segments: Column, segment: Column) -> Column:
        return (F.when((segment == up) & (F.size(segments) == 0), F.lit(None).cast("array<string>"))
                .when(segment == up, F.slice(segments, F.lit(1), F.size(segments) - 1))
                .when(segment == kept, segments).otherwise(F.concat(segments, F.array(segment))))

    folded = F.array_join(F.aggregate(F.split(path, "/"), start, lambda s, x: F.when(s.isNotNull(), step(s, x))), "/")
    return F.when(path.rlike(r"(^|/)\.\.?(/|\z)"), folded).otherwise(path)


def _forms(paths: DataFrame) -> DataFrame:
    """Each path in the form that each round compares: ``(path, round, form)``; none for a path that leaves the store."""
    forms = paths.withColumn("f1", resolved(F.col("path"))).filter("f1 IS NOT NULL")
    plain = forms.filter(~F.col("f1").rlike(NON_ASCII_PATTERN)).withColumn("f2", F.col("f1"))
    forms = plain.unionByName(forms.filter(F.col("f1").rlike(NON_ASCII_PATTERN)).withColumn("f2", nfc("f1")))
    forms = forms.withColumn("f3", F.lower("f2"))
    forms = forms.withColumn("f4", F.regexp_replace(F.regexp_replace("f3", r"\x20+(/|\z)", "$1"), r"(^|/)\x20+", "$1"))
    forms = forms.withColumn("f5", derived_name("f4", F.lit("")))
    return forms.select("path", F.posexplode(F.array(*(f"f{i}" for i in range(1, 6)))).alias("round", "form")).withColumn(
        "round", F.col("round") + 1)


def probable_files(missing: DataFrame, listing: DataFrame) -> DataFrame:
    """For each distinct path of ``missing``: ``(path, outside, match_round, n_candidates, proposal)``.

    Both sides are compared with ``.`` and ``..`` resolved (round 1), then also in Unicode NFC (2), in lower case (3),
    without spaces around segments (4) and without the suffix (5). The first round with an equal listed path
    counts; if it finds just one, that is the proposal. ``outside`` marks paths that leave the store; they match nothing.

    Listed files are counted per form before they are joined, so a form that many files share is one row.
    """
    paths = missing.select("path").distinct()
    listed = _forms(listing.select("path")).groupBy("round", "form").agg(
        F.count("*").alias("n"), F.min("path").alias("one"))
    found = _forms(paths).join(listed, ["round", "form"]).groupBy("path").agg(
        F.min(F.struct("round", "n", "one")).alias("first"))
    return paths.join(found, "path", "left").select(
        "path", resolved(F.col("path")).isNull().alias("outside"), F.col("first.round").cast("int").alias("match_round"),
        F.coalesce("first.n", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("first.n") == 1, F.col("first.one")).alias("proposal"))
