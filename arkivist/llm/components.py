"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked node, as ``(node, component)``.

    ``edges`` has two columns of ids, in any order; loops, repeats and rows with a null are
    ignored, and nodes without a link do not appear in the result. The method alternates
    large-star and small-star steps (each node hands its larger, then its smaller,
    neighbours to the smallest one), which needs O(log^2 n) rounds on any graph. Each
    step is a join on stored tables, so Spark can split the rows of a hub node.
    """
    first, second = edges.columns
    edges = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = _signature(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("m"))
                        .select("a", F.least("a", "m").alias("m")), "lowest")
        large = stored(both.join(lowest, "a").where("b > a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-star")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("m")), "lowest")
        edges = stored(large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "small-star")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
