"""Mixing sources to target weights by repeating whole documents.

Words are summed per source, each source gets a target, and target over size is the rate at
which its documents repeat: every document appears floor(rate) times, and once more with the
rate's fraction as its probability, decided by a seeded hash of its id. Each source tries a few seeds
and keeps the one whose copies come nearest to its target, so that a few long documents do not carry a
small source far from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arkivist.llm.common import stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
SEEDS_TRIED = 32
_WORD = r"[^\x20\x09-\x0D]+"
_PREFIX = "_mix_"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def _with_sums_before(rows: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_before`` for each column: its sum over all earlier rows of a global order without ties.

    Rows are cut into ranges of the order. Each range sums up its own rows and adds the sums of the ranges before it, so
    only one row per range ever meets in one task.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("range").agg(*[F.sum(c).alias(c) for c in columns]).select(
        "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_offset") for c in columns])
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(offsets, "range").select(*rows.columns, *[
        (F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"{c}_offset")).alias(f"{c}_before") for c in columns])


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from a table ``(source, source_size)`` of distinct sources.

    Sources in ascending order, null last, weigh ``weights`` in turn and share ``share`` times all
    sizes. No target passes ``most`` times its source's size; the excess goes to the others by
    weight. So every target is min(cap, level * weight) for one common level: with the sources
    ordered by cap over weight, the capped ones come first, and the level follows from running sums.
    There may be as many sources as documents.
    """
    if share > most:
        raise ValueError("share must not exceed most: no repetition could fill the mix")
    by_name = F.col("source").asc_nulls_last()
    turn = F.col("one_before") % len(weights)
    weighed = _with_sums_before(sizes.withColumn("one", F.lit(1)), [by_name], ["one"]).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(most)).alias("cap"))
    by_ratio = [(F.col("cap") / F.col("weight")).asc(), by_name]
    summed = stored(_with_sums_before(weighed.withColumn("one", F.lit(1)), by_ratio, ["one", "cap", "weight"]), "sums")
    whole = summed.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    # The level if exactly the sources before this one were capped; the first one that holds is right.
    level = (F.lit((whole["size"] or 0) * share) - F.col("cap_before")) / (F.lit(whole["weight"] or 0.0) - F.col("weight_before"))
    holds = summed.withColumn("level", level).where(F.col("level") * F.col("weight") <= F.col("cap"))
    found = holds.agg(F.min_by("level", "one_before")).first()[0]
    # Without a level every source is capped.
    return summed.select("source", "source_size", F.least("cap", F.lit(found).cast("double") * F.col("weight")).alias("target"))


def _draw(seed: Column, id_col: str) -> Column:
    """A number from 0 to 1 that depends on the seed and the id only."""
    return F.pmod(F.xxhash64(seed, F.col(id_col)), F.lit(1 << 52)) / float(1 << 52)


def _source_rates(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """Size, target, rate and seed of each source, from ``(id, source, size)`` of every document."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    rates = stored(source_targets(totals, weights, share, most).withColumn("rate", F.least(F.lit(most), rate)), "targets")
    part = F.col("rate") - F.floor("rate")
    rows = sizes.join(rates.select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of")))
    # The words each seed's extra copies would add, and how far that is from the fraction of the source.
    tried = rows.groupBy("of").agg(*[
        F.abs(F.sum(F.when(_draw(F.lit(seed + i), "id") < part, F.col("size")).otherwise(0)) - F.max(part) * F.sum("size"))
        .alias(f"off{i}") for i in range(SEEDS_TRIED)])
    nearest = F.array_min(F.array(*[F.struct(F.col(f"off{i}").alias("off"), F.lit(seed + i).alias("seed")) for i in range(SEEDS_TRIED)]))
    chosen = tried.select("of", nearest["seed"].alias("seed"))
    return rates.join(chosen, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS,
                seed: int = 11) -> DataFrame:
    """``docs`` with how often the mix takes each row.

    Adds ``_mix_size`` (words), ``_mix_source_size``, ``_mix_target`` (its source's) and
    ``_mix_copies``; the input's columns stay as they are. Null and empty texts have size 0; a null
    source is a source of its own. Rows with the same id are repeated alike, and so are all rows
    without one. The table of sources is stored before it is joined, so Spark broadcasts it only if it is small.
    """
    sized = docs.withColumn(f"{_PREFIX}size", word_count(F.col(text_col)))
    sizes = stored(sized.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                F.col(f"{_PREFIX}size").alias("size")), "sizes")
    rates = stored(_source_rates(sizes, weights, share, most, seed), "rates")
    rates = rates.select(*[F.col(c).alias(f"{_PREFIX}{c}") for c in ("source", "source_size", "target", "rate", "seed")])
    joined = sized.join(rates, sized[source_col].eqNullSafe(rates[f"{_PREFIX}source"]))
    rate = F.col(f"{_PREFIX}rate")
    copies = F.floor(rate) + (_draw(F.col(f"{_PREFIX}seed"), id_col) < rate - F.floor(rate)).cast("bigint")
    return joined.withColumn(f"{_PREFIX}copies", copies).drop(*[f"{_PREFIX}{c}" for c in ("source", "rate", "seed")])


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row as often as ``repetitions`` says, with the columns of ``docs``."""
    taken = repetitions(docs, **options)
    copies = F.array_repeat(F.lit(True), F.col(f"{_PREFIX}copies").cast("int"))
    return taken.withColumn(f"{_PREFIX}copy", F.explode(copies)).select(*docs.columns)
