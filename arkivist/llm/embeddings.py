"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; the axis it then lies closest to, with its
sign, is its hash. Each table joins a few such hashes to a bucket number. Vectors also enter the buckets of
their second-closest axes, so close pairs rarely miss each other. The number of hashes grows with the number of
vectors and keeps buckets at one size; tables are added until nearly all of a set of random pairs at the
similarity limit share a bucket. Pairs in a bucket are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import stored
from arkivist.llm.components import connected_components
from arkivist.llm.vectors import is_finite, lengths, matrices

MIN_COSINE = 0.9
# Share of pairs at the limit that must meet in some bucket.
RECALL = 0.999
BUCKET_VECTORS = 256
# Larger buckets are compared in blocks of about this many vectors.
BLOCK_VECTORS = 1024
_PROBES = 2
_PAIRS = 1 << 16


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        step *= 2
    return x


@dataclass(frozen=True)
class Hashing:
    """Random rotations of all tables, and how many axes each hash of a table looks at."""

    signs: np.ndarray  # tables x hashes x 3 x width
    axes: tuple[int, ...]

    @staticmethod
    def plan(length: int, count: int, limit: float, seed: int = 5) -> Hashing:
        """Hashes for ``count`` vectors and tables for pairs with a cosine of ``limit``."""
        width = 1 << max(1, (length - 1).bit_length())
        axes, expected = [], float(count)
        while not axes or expected > BUCKET_VECTORS:  # a vector enters 2 of a hash's 2 * n buckets
            wanted = 1 << int(np.ceil(np.log2(max(2.0, expected / BUCKET_VECTORS))))
            axes.append(min(width, wanted))
            expected /= axes[-1]
        random = np.random.default_rng(seed)
        one, other = random.normal(size=(2, 4000, length))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        if length > 1:
            other -= (one * other).sum(axis=1, keepdims=True) * one
            other /= np.linalg.norm(other, axis=1, keepdims=True)
        other = limit * one + np.sqrt(1 - limit ** 2) * other
        signs, apart = [], np.ones(len(one), bool)
        while not signs or apart.mean() > 1 - RECALL:
            signs.append(random.choice([-1.0, 1.0], size=(len(axes), 3, width)))
            table = Hashing(np.array(signs[-1:]), tuple(axes))
            apart &= ~(table.buckets(one)[:, :, None] == table.buckets(other)[:, None]).any(axis=(1, 2))
        return Hashing(np.array(signs), tuple(axes))

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Bucket numbers of each row in all tables."""
        x = np.pad(x, ((0, 0), (0, self.signs.shape[-1] - x.shape[1])))
        tables = []
        for number, table in enumerate(self.signs):
            choices = []
            for signs, axes in zip(table, self.axes):
                turned = x
                for diagonal in signs:
                    turned = _hadamard(turned * diagonal)
                turned = turned[:, :axes]
                closest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :_PROBES]
                choices.append(2 * closest + (np.take_along_axis(turned, closest, axis=1) < 0))
            for picks in product(range(_PROBES), repeat=len(choices)):
                bucket = np.full(len(x), number, np.int64)
                for hash_, axes, pick in zip(choices, self.axes, picks):
                    bucket = bucket * 2 * axes + hash_[:, pick]
                tables.append(bucket * len(self.signs) + number)
        return np.stack(tables, axis=1)


def _roots(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest number reachable from each of ``count`` numbers over the given pairs."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, one, root[other])
        np.minimum.at(new, other, root[one])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(rows: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Links inside a bucket, or between two blocks of one: per vector its new links and a smaller linked id.

    A pair that shares several buckets is counted in the first of them.
    """
    rows = rows.sort_values("id", ignore_index=True)
    ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
    buckets = np.frombuffer(b"".join(rows["buckets"]), np.int64).reshape(len(rows), -1)
    here, across = rows["bucket"].iloc[0], rows["one"].iloc[0] != rows["two"].iloc[0]
    links, ends = np.zeros(len(rows), np.int64), []
    for start in range(0, len(rows), BLOCK_VECTORS):
        one, other = np.nonzero(vectors[start:start + BLOCK_VECTORS] @ vectors.T >= limit)
        one += start
        real = (one < other) & ((block[one] != block[other]) | (not across))
        one, other = one[real], other[real]
        ends.append((one, other))
        for at in range(0, len(one), _PAIRS):
            a, b = one[at:at + _PAIRS], other[at:at + _PAIRS]
            first = np.full(len(a), np.iinfo(np.int64).max)
            for column in buckets.T:
                shared = (buckets[b] == column[a][:, None]).any(axis=1)
                first = np.where(shared, np.minimum(first, column[a]), first)
            a, b = a[first == here], b[first == here]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
    root = ids[_roots(len(rows), *map(np.concatenate, zip(*ends)))]
    told = (links > 0) | (root != ids)
    return pd.DataFrame({"id": ids[told], "links": links[told], "root": root[told]})


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    limit: float = MIN_COSINE) -> DataFrame:
    """``(id, n_links, component)`` of every vector.

    ``n_links`` counts the other vectors with a cosine of at least ``limit``; ``component`` is the
    smallest id reachable over such links, the own one included. Equal vectors are compared once and counted
    as often as they occur. Vectors that are null, zero or hold null or non-finite components link with nothing,
    nor do vectors of different lengths or rows without an id. Repeated rows count as copies of each other.
    """
    table = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    distinct = stored(table.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                      "distinct-vectors")
    plans = {length: Hashing.plan(length, count, limit) for length, count in lengths(distinct, "vector").items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, matrix in matrices(batch, "vector"):
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                buckets = plans[matrix.shape[1]].buckets(matrix)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), pa.array([matrix.shape[1]] * len(matrix), pa.int32()),
                     pa.array([row.tobytes() for row in matrix]), pa.array([row.tobytes() for row in buckets]),
                     pa.array([np.unique(row).tolist() for row in buckets], pa.list_(pa.int64()))],
                    ["id", "copies", "length", "vector", "buckets", "entered"])

    id_type = table.schema["id"].dataType.simpleString()
    placed = stored(distinct.mapInArrow(place, f"id {id_type}, copies bigint, length int, vector binary, buckets binary, "
                                               "entered array<bigint>"), "placed")
    entered = placed.select("id", "copies", "length", "vector", "buckets", F.explode("entered").alias("bucket"))
    large = stored(entered.groupBy("length", "bucket").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_VECTORS)
                   .select("length", "bucket", F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks")), "large-buckets")
    # A row of a large bucket goes to its block's meeting with each block, its own included.
    blocks = F.coalesce("blocks", F.lit(1))
    split = entered.join(large, ["length", "bucket"], "left").withColumn(
        "block", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    compared = split.select("id", "copies", "vector", "buckets", "length", "bucket", "block",
                            F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    found = stored(compared.groupBy("length", "bucket", "one", "two").applyInPandas(
        lambda rows: _compare(rows, limit), f"id {id_type}, links bigint, root {id_type}"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root"))
    told = distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    matched = table.withColumn("same", F.when(usable, F.col("vector"))).join(told, "same", "left")
    return matched.select("id", F.coalesce("links", F.lit(0)).alias("n_links"),
                          F.coalesce("component", "id").alias("component"))
