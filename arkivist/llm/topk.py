"""Exact top-k search by inner product, with whole blocks of vectors skipped by their bounds.

Vectors are put in an order in which similar ones are close, and cut by range into blocks. Each block carries the
largest and smallest value of every dimension. Summed over a query's dimensions these give the most that any vector
of the block can score.

A query's k-th best score within its own block is a threshold that costs no shuffle. The small table of bounds is
compared with it first, and a block's vectors are sent only to queries that they can still improve. There a query
visits blocks from the highest bound down and stops when no bound reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arkivist.llm.common import stored
from arkivist.llm.vectors import is_finite, matrices

SCALE = 256
BLOCK_VECTORS = 1024
# Blocks searched in one group, and for how many blocks' worth of queries.
SLICE_BLOCKS = 8
BOUNDS_BLOCKS = 4096
ORDER_BITS = 16
# Integers up to this size have exact sums of products as doubles (in up to 2^13 dimensions).
_EXACT = 1 << 20
_NO_SCORE = -(1 << 62)


def _largest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min())) if values.size else 0


def _pack(values: np.ndarray) -> bytes:
    """Integers as bytes, as narrow as they allow."""
    kind = next(k for k in ("<i2", "<i4", "<i8") if _largest(values) <= np.iinfo(k).max)
    return values.astype(kind).tobytes()


def _unpack(data: bytes, rows: int, length: int) -> np.ndarray:
    width = len(data) // (rows * length) if length else 8
    return np.frombuffer(data, f"<i{width}").reshape(rows, length).astype(np.int64)


def _exact(*values: np.ndarray) -> list[np.ndarray]:
    """The matrices as doubles, which multiply faster, if their products stay exact."""
    return [v.astype(np.float64) for v in values] if max(map(_largest, values)) <= _EXACT else list(values)


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The most that each query can score in each block."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def _with_order(vectors: DataFrame) -> DataFrame:
    """Adds ``length`` and ``place``: on which sides of some fixed random planes a vector lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, matrix in matrices(batch, "vector"):
                planes = np.random.default_rng(0).normal(size=(matrix.shape[1], ORDER_BITS))
                place = (matrix @ planes > 0) @ (1 << np.arange(ORDER_BITS))
                length = np.full(len(matrix), matrix.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(length, pa.int32()), pa.array(place, pa.int32())],
                                                 [*part.schema.names, "length", "place"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{fields}, length int, place int")


def _least(values: np.ndarray, asked: np.ndarray, k: int) -> np.ndarray:
    """For each row in ``asked`` its k-th best score among the other rows."""
    if len(values) <= k:
        return np.full(len(asked), _NO_SCORE)
    (values,) = _exact(values)
    scores = values[asked] @ values.T
    scores[np.arange(len(asked)), asked] = _NO_SCORE
    return np.partition(scores, -k, axis=1)[:, -k].astype(np.int64)


def vector_blocks(vectors: DataFrame, k: int, rows: int = BLOCK_VECTORS) -> DataFrame:
    """Blocks of quantised vectors, each with its bounds and its queries.

    ``vectors`` has the columns ``key`` (unique), ``id``, ``vector`` and ``query``. Matrices are packed as bytes. ``chunk``
    numbers groups of neighbouring blocks that hold up to ``SLICE_BLOCKS * rows`` queries, about.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, ...]]] = {}
        seen = 0

        def block(length: int) -> Iterator[pa.RecordBatch]:
            nonlocal seen
            whole = [np.concatenate(parts) for parts in zip(*waiting.pop(length))]
            for start in range(0, len(whole[0]), rows):
                keys, ids, is_query, values = (part[start:start + rows] for part in whole)
                asked = np.flatnonzero(is_query)
                fields = {"length": length, "chunk": seen // (SLICE_BLOCKS * rows), "keys": keys.tobytes(), "ids": ids.tobytes(),
                          "vectors": _pack(values), "high": _pack(values.max(axis=0)), "low": _pack(values.min(axis=0)),
                          "query_keys": keys[asked].tobytes(), "query_ids": ids[asked].tobytes(), "queries": _pack(values[asked]),
                          "least": _least(values, asked, k).tobytes()}
                seen += len(asked)
                yield pa.RecordBatch.from_pylist([fields], schema)

        for batch in batches:
            for part, matrix in matrices(batch, "vector"):
                columns = [part.column(c).to_numpy(zero_copy_only=False) for c in ("key", "id", "query")]
                held = waiting.setdefault(matrix.shape[1], [])
                held.append((*columns, np.floor(SCALE * matrix).astype(np.int64)))
                if sum(len(h[0]) for h in held) >= rows:
                    yield from block(matrix.shape[1])
        for length in list(waiting):
            yield from block(length)

    packed = ["keys", "ids", "vectors", "high", "low", "query_keys", "query_ids", "queries", "least"]
    schema = pa.schema([("length", pa.int32()), ("chunk", pa.int64()), *((name, pa.binary()) for name in packed)])
    ordered = _with_order(vectors).repartitionByRange("length", "place", "key").sortWithinPartitions("length", "place", "key")
    blocks = ordered.select("key", "id", "vector", "query").mapInArrow(
        cut, "length int, chunk bigint, " + ", ".join(f"{name} binary" for name in packed))
    blocks = stored(blocks.select("*", F.monotonically_increasing_id().alias("number"),
                                  F.spark_partition_id().cast("bigint").alias("task")), "blocks")
    chunks = (blocks.agg(F.max("chunk")).first()[0] or 0) + 1
    return blocks.withColumn("chunk", F.col("task") * chunks + F.col("chunk")).drop("task")


class _Asked:
    """The queries of some blocks, all of one length."""

    def __init__(self, rows: pd.DataFrame, length: int):
        keys = [np.frombuffer(data, np.int64) for data in rows["query_keys"]]
        self.keys, self.ids, self.least = np.concatenate(keys), *(
            np.frombuffer(b"".join(rows[c]), np.int64) for c in ("query_ids", "least"))
        self.vectors = np.concatenate([_unpack(data, len(k), length) for data, k in zip(rows["queries"], keys)])


def _queries(blocks: DataFrame) -> DataFrame:
    """The queries of each block. Names differ from those of the blocks, with which they are grouped."""
    return blocks.where(F.length("query_keys") > 0).select(
        F.col("chunk").alias("query_chunk"), F.col("length").alias("query_length"), "query_keys", "query_ids", "queries", "least")


def _by_length(queries: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple[int, _Asked, pd.DataFrame]]:
    """Queries and the rows of the other side for each length that both have."""
    if len(queries) and len(others):
        for length, rows in queries.groupby("query_length"):
            near = others[others["length"] == length]
            if len(near):
                yield length, _Asked(rows, length), near


def blocks_to_visit(blocks: DataFrame) -> DataFrame:
    """``(chunk, number)``: the blocks whose bound reaches the threshold of a query in the chunk."""
    totals = blocks.agg(F.count("*").alias("n"), F.max("chunk").alias("last")).first()
    parts, last = totals["n"] // BOUNDS_BLOCKS + 1, totals["last"] or 0
    asked = _queries(blocks).withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    bounds = blocks.select("number", "length", "high", "low", F.pmod(F.xxhash64("number"), F.lit(parts)).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint"))).alias("chunk"))

    def reach(key: tuple, queries: pd.DataFrame, limits: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros(0, np.int64)]
        for length, asked, near in _by_length(queries, limits):
            high, low = (np.concatenate([_unpack(data, 1, length) for data in near[c]]) for c in ("high", "low"))
            vectors, high, low = _exact(asked.vectors, high, low)
            reached = np.zeros(len(near), bool)
            for start in range(0, len(vectors), BLOCK_VECTORS):
                some = slice(start, start + BLOCK_VECTORS)
                reached |= (_bounds(vectors[some], high, low) >= asked.least[some, None]).any(axis=0)
            found.append(near["number"].to_numpy()[reached])
        return pd.DataFrame({"number": np.concatenate(found)}).assign(chunk=key[0])[["chunk", "number"]]

    return asked.groupBy("query_chunk", "query_part").cogroup(bounds.groupBy("chunk", "part")).applyInPandas(reach, "chunk bigint, number bigint")


def search_blocks(keys: np.ndarray, queries: np.ndarray, least: np.ndarray, blocks: list[tuple[np.ndarray, ...]],
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of some blocks for each query: query numbers, vector ids and scores.

    A block is given as the keys, ids and values of its vectors. Scores below ``least`` need not be found.
    """
    high, low = (np.array([f(values, axis=0) for _, _, values in blocks]) for f in (np.max, np.min))
    bounds = _bounds(queries, high, low)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    lowest = least.astype(queries.dtype)  # k-th best score so far
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    for turn in range(len(blocks)):
        at = visits[:, turn]
        open_ = bounds[np.arange(len(keys)), at] >= lowest
        if not open_.any():
            break
        for number in np.unique(at[open_]):
            rows = np.flatnonzero(open_ & (at == number))
            others, ids, values = blocks[number]
            scores = queries[rows] @ values.T
            scores[others[None] == keys[rows, None]] = _NO_SCORE
            limit = lowest[rows]
            if len(others) > k:
                limit = np.maximum(limit, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero((scores >= limit[:, None]) & (scores > _NO_SCORE))
            new = rows[row], ids[column], scores[row, column].astype(np.int64)
            found = tuple(np.concatenate(pair) for pair in zip(found, new))
        order = np.lexsort((found[1], -found[2], found[0]))
        query, vector, score = (f[order] for f in found)
        place = np.arange(len(query)) - np.searchsorted(query, query)
        found = query[place < k], vector[place < k], score[place < k]
        last = place == k - 1
        lowest[query[last]] = np.maximum(lowest[query[last]], score[last])
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", block_rows: int = BLOCK_VECTORS) -> DataFrame:
    """The ``k`` best vectors for each query: ``(query_id, rank, id, score)``.

    Components count as ``floor(256 * x)``. The score is their inner product, which must fit a 64-bit integer. Ties go to
    the smaller id, and a query never finds its own row. Vectors that are null or hold null or non-finite components
    take no part, nor do rows without an id; vectors of different lengths are not compared. Rows with one id are
    candidates and queries each for itself, so a repeated query has its results once for each row.
    """
    usable = vectors.where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull())
    usable = stored(usable.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("bigint").alias("id"),
                                  F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    blocks = vector_blocks(usable, k, block_rows)
    slices = blocks.count() // SLICE_BLOCKS + 1
    visits = stored(blocks_to_visit(blocks).withColumn("slice", F.pmod(F.xxhash64("number"), F.lit(slices))), "visits")
    left = _queries(blocks).join(visits.select(F.col("chunk").alias("query_chunk"), F.col("slice").alias("query_slice")).distinct(),
                                 "query_chunk")
    right = blocks.select("number", "length", "keys", "ids", "vectors").join(visits, "number")

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        results = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query", "query_id", "id", "score")})]
        for length, asked, near in _by_length(queries, candidates):
            keys, ids = ([np.frombuffer(data, np.int64) for data in near[c]] for c in ("keys", "ids"))
            wanted, *values = _exact(asked.vectors, *(_unpack(v, len(i), length) for v, i in zip(near["vectors"], ids)))
            blocks = list(zip(keys, ids, values))
            for start in range(0, len(wanted), BLOCK_VECTORS):
                some = slice(start, start + BLOCK_VECTORS)
                query, vector, score = search_blocks(asked.keys[some], wanted[some], asked.least[some], blocks, k)
                results.append(pd.DataFrame({"query": asked.keys[some][query], "query_id": asked.ids[some][query],
                                             "id": vector, "score": score}))
        return pd.concat(results)

    found = left.groupBy("query_chunk", "query_slice").cogroup(right.groupBy("chunk", "slice")).applyInPandas(
        search, "query bigint, query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
