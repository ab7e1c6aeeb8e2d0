"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits long: each bit is the majority vote of the same bit in the hashes of
the document's word shingles. Two fingerprints that differ in at most ``d`` bits agree in at
least ``8 - d`` of their eight bytes, at the same positions. The inverted index therefore
posts every distinct fingerprint under each combination of ``8 - d`` byte positions and their
values: exactly the pairs whose tally of shared positional bytes reaches the guaranteed
minimum meet in a posting list, and only those are verified bit by bit. A list of single bytes
would hold 1/256 of all fingerprints; a combination's list holds fingerprints that can differ
in ``d`` bytes only, so its length is bounded whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import stored, text_slices
from arkivist.llm.components import connected_components

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCK = 1 << 16
_ROW_KEY = "_simhash_row"


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned integer.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle gives one shingle of all its words; a text without words gives 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(size))))
    n, votes = 0, np.zeros(64, np.int64)
    while block := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, _BLOCK)]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every document; the fingerprint is a signed 64-bit integer."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = np.array([fingerprint(t, words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values.view(np.int64))],
                                             ["id", "fingerprint"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _postings(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and combination of byte positions that must agree."""
    masks = [sum(0xFF << (8 * p) for p in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
            for i, m in enumerate(signed)]
    return prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("k")).select(
        "id", "fingerprint", "k.positions", "k.bytes")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose distinct fingerprints differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once, under the id that stands for it. A fingerprint has a
    fixed number of others within the distance, so the pairs grow with the rows and not with the
    square of a group. The postings are always shuffled: Spark takes their size for that of ``prints``, and would
    send millions of them through the driver where ``prints`` is small enough to broadcast.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7: more bits can leave no byte in common")
    left = _postings(prints, max_bits)
    right = left.select(F.col("id").alias("id2"), F.col("fingerprint").alias("fingerprint2"), "positions", "bytes")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))) <= max_bits
    return (left.join(right.hint("merge"), ["positions", "bytes"])
            .where((F.col("fingerprint") < F.col("fingerprint2")) & near)
            .select(F.col("id").alias("a"), F.col("id2").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component)`` of every document.

    ``component`` is the smallest id reachable over links between fingerprints, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any other; copies share a
    fingerprint and are never paired with each other. A repeated row keeps its repeats. Rows without an id
    are linked too; ``component`` is null where none of the linked rows has an id. Other columns of ``docs``
    are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = link_fingerprints(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits)
    groups = stored(distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")), "groups")
    lookup = groups.select("fingerprint", "group").join(
        groups.groupBy("group").agg(F.min("first").alias("component")), "group")
    return prints.join(lookup, "fingerprint").select("id", "fingerprint", "component")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row left of each near-duplicate group: the one with the smallest id.

    Columns stay as they are. Rows are told apart by a key of their own, so ids may be null or repeated: rows
    with different texts all stay, and a row without an id stays only where its group has no id. The rows are
    stored with their keys first. The join is with the keys to drop, which are far fewer than those to keep, so
    the texts are shuffled only where even these are too many to broadcast.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.withColumn(_ROW_KEY, key), "rows")
    groups = near_duplicates(rows, _ROW_KEY, text_col, words, max_bits)
    apart = stored(groups.where("id.row <> component.row").select("id.row"), "apart")
    return rows.join(apart, rows[_ROW_KEY]["row"] == apart["row"], "left_anti").drop(_ROW_KEY)
