"""Removal of passages that repeat across or within documents.

Every window of ``window`` consecutive words has one anchor: its run of ``seed`` words with the smallest hash
(winnowing). Equal windows have equal anchors, so documents are joined on anchors instead of on all windows.
A run of windows with one anchor is a stretch; an anchor is extended both ways by comparing stretches:

- a stretch that an earlier document holds too is a repeat as a whole;
- where an anchor stands in several different stretches, only parts of them can repeat. These are
  extended word by word: their windows are compared one by one.

Adjoining repeats merge, which leaves maximal repeats of at least ``window`` words. Copies are never paired with each other: each
is compared with the earliest one. Stretches are merged within each slice of texts before they are shuffled, so a
passage that very many documents hold reaches its task about once a slice. Runs of words are compared by two
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arkivist.llm.common import stored, text_slices

WINDOW_WORDS = 20
SEED_WORDS = 6
# Multiplier of the rolling hash and its inverse modulo 2^64.
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_KNOWN_WORDS = 1 << 20

# What a stretch found in one slice of texts needs next: the other slices' stretches with its anchor,
# nothing (it repeats an earlier one of its slice), or a comparison of its windows.
COMPARE, REPEAT, EXTEND = 0, 1, 2


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(28))


class WordRuns:
    """The words of several texts in a row, with hashes of any run of them."""

    def __init__(self, texts: list[bytes | None], known: _WordHashes):
        words = [(text or b"").split() for text in texts]
        self.first = np.cumsum([0, *map(len, words)])
        total = int(self.first[-1])
        hashes = np.fromiter((known[w] for text in words for w in text), np.uint64, total)
        self._power, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(total, base, np.uint64)]) for base in (_BASE, _INVERSE))
        self._sums = np.r_[np.uint64(0), np.cumsum(hashes * inverse[:-1])]

    def hashed(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._power[start])

    def anchors(self, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """For every place, whether a window of one text starts there, and the hash place of its anchor."""
        total = int(self.first[-1])
        if total < window:
            return np.zeros(0, bool), np.zeros(0, np.int64)
        places = np.arange(total - seed + 1)
        self.seeds = self.hashed(places, places + seed)

        def smaller(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.where(self.seeds[left] <= self.seeds[right], left, right)

        size, wanted = 1, window - seed + 1
        while size < wanted:
            step = min(size, wanted - size)
            places = smaller(places[:-step], places[step:])
            size += step
        inside = np.zeros(total + 1, np.int64)
        sizes = np.diff(self.first)
        long = sizes >= window
        np.add.at(inside, self.first[:-1][long], 1)
        np.add.at(inside, self.first[1:][long] - window + 1, -1)
        return np.cumsum(inside)[:len(places)] > 0, places


def _stretches(runs: WordRuns, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first and last window start, hash of the anchor and of all their words."""
    inside, anchor = runs.anchors(window, seed)
    if not inside.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    change = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]), True]
    first, last = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    return first, last, runs.seeds[anchor[first]], runs.hashed(first, last + window)


def _same(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups equal keys, earliest first, and where in it a group starts."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, new


def _rows(part: pa.RecordBatch, runs: WordRuns, first: np.ndarray, last: np.ndarray, step: np.ndarray,
          keys: list[np.ndarray]) -> pa.RecordBatch:
    doc = np.searchsorted(runs.first, first, side="right") - 1
    taken = part.select(["id", "row"]).take(pa.array(doc))
    # Only rows to compare must meet those with their anchor; the others are spread.
    own = _mixed(taken.column("row").to_numpy().view(np.uint64) + first.astype(np.uint64))
    keys = [np.where(step == COMPARE, keys[0], own), *keys[1:]]
    numbers = [first - runs.first[doc], last - runs.first[doc], step, *(k.view(np.int64) for k in keys)]
    return pa.RecordBatch.from_arrays([*taken.columns, *(pa.array(n, pa.int64()) for n in numbers)],
                                      ["id", "row", "first", "last", "step", "anchor", "words"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of texts in document order, repeated rows once."""
    for part in text_slices(batches, "text"):
        part = part.take(pc.sort_indices(part.select(["id", "row"]), sort_keys=[("id", "ascending"), ("row", "ascending")],
                                         null_placement="at_start"))
        row = part.column("row").to_numpy()
        yield part.filter(pa.array(np.r_[True, row[1:] != row[:-1]]))


def _find_stretches(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """All stretches, those with an earlier equal one in their slice marked as repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for part in _slices(batches):
            runs = WordRuns(part.column("text").to_pylist(), known)
            first, last, anchor, words = _stretches(runs, window, seed)
            order, new = _same(words, anchor)
            step = np.full(len(first), REPEAT)
            step[order[new]] = COMPARE
            # An anchor in several stretches: all are extended, and one of them also tells the other slices.
            kept = order[new]
            of_anchor = np.r_[True, anchor[kept][1:] != anchor[kept][:-1]] if len(kept) else np.zeros(0, bool)
            single = of_anchor & np.r_[of_anchor[1:], True] if len(kept) else of_anchor
            step[kept[~single]] = EXTEND
            yield _rows(part, runs, first, last, step, [anchor, words])
            told = kept[of_anchor & ~single]
            yield _rows(part, runs, first[told], last[told], np.full(len(told), COMPARE), [anchor[told], ~words[told]])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, row bigint, first bigint, last bigint, step bigint, anchor bigint, words bigint")


def _find_windows(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """The windows of the stretches in column ``runs``, those with an earlier equal one in their slice marked as repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for part in _slices(batches):
            runs = WordRuns(part.column("text").to_pylist(), known)
            asked = np.zeros(int(runs.first[-1]) + 1, np.int64)
            lists = part.column("runs")
            doc = np.repeat(np.arange(part.num_rows), pc.list_value_length(lists).to_numpy())
            spans = lists.flatten()
            np.add.at(asked, spans.field("first").to_numpy() + runs.first[doc], 1)
            np.add.at(asked, spans.field("last").to_numpy() + runs.first[doc] + 1, -1)
            first = np.flatnonzero(np.cumsum(asked))
            _, anchor = runs.anchors(window, seed)
            keys = [runs.seeds[anchor[first]], runs.hashed(first, first + window)]
            order, new = _same(*keys[::-1])
            step = np.full(len(first), REPEAT)
            step[order[new]] = COMPARE
            yield _rows(part, runs, first, first, step, keys)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, row bigint, first bigint, last bigint, step bigint, anchor bigint, words bigint")


def _with_lists(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with the stretches found in each as the list ``runs``."""
    lists = found.groupBy(F.col("id").alias("id2"), F.col("row").alias("row2")).agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    return docs.join(lists, (F.col("row") == F.col("row2")) & F.col("id").eqNullSafe(F.col("id2")), how).select("id", "row", "text", "runs")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``(id, row, first, last)``: the windows starting at words ``first`` to ``last`` all start earlier too.

    ``docs`` has the columns ``id``, ``row`` (a hash of the whole row) and ``text`` (UTF-8 bytes).
    """
    place = F.struct("id", "row", "first")
    anchor = Window.partitionBy("step", "anchor").orderBy("words").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    earliest = F.min(place).over(Window.partitionBy("step", "anchor", "words"))
    found = _find_stretches(docs, window, seed).withColumn(
        "several", F.min("words").over(anchor) != F.max("words").over(anchor))
    repeats = (F.col("step") == REPEAT) | ((F.col("step") == COMPARE) & (place != earliest))
    found = stored(found.withColumn("repeats", repeats).where(F.col("repeats") | F.col("several") | (F.col("step") == EXTEND))
                   .select("id", "row", "first", "last", "repeats"), "stretches")
    windows = _find_windows(_with_lists(docs, found.where("NOT repeats"), "inner"), window, seed)
    windows = windows.withColumn("repeats", (F.col("step") == REPEAT) | (place != earliest))
    return found.where("repeats").drop("repeats").unionByName(windows.where("repeats").select("id", "row", "first", "last"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS,
                 seed: int = SEED_WORDS) -> DataFrame:
    """``(id, n_words, n_removed, text)`` of every document without the passages that an earlier one holds.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document with a smaller id, or
    further up in the same one. Words are runs of anything but ASCII white space and are compared as they are; those
    that stay are joined by one space. A null or empty text has no words. A null id comes before all others;
    documents with one id are ordered by a hash of their texts, and repeated rows count as one and get equal results.
    Other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn(
        "row", F.xxhash64("id", "text"))
    marked = _with_lists(source, repeated_windows(source, window, seed), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            counts, removed, texts = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("runs")):
                words = (text or b"").split()
                if spans.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, spans.values.field("first").to_numpy(), 1)
                    np.add.at(cover, spans.values.field("last").to_numpy() + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                else:
                    kept = words
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "text"])

    id_type = source.schema["id"].dataType.simpleString()
    return marked.mapInArrow(run, f"id {id_type}, n_words bigint, n_removed bigint, text string")
