"""Groups of words that are spelling variants of each other.

Two words that differ by one letter agree in their first or in their second half. The vocabulary is dealt out
by these halves, and each part becomes one text of delimited words with an FM-index: a sorted list of suffixes in
which all places of a string form one interval. A search matches one half of a word exactly, from its outer delimiter
inwards, and extends the interval letter by letter across the other half, where it may once insert, drop or
replace a letter. For the first half the same search runs over reversed words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import stored, text_slices

MIN_LETTERS = 5
MIN_COUNT = 3
# Words that one index holds, about. More in one part are cut into several indexes.
INDEX_WORDS = 50_000
_BATCH_LETTERS = 1 << 16
# Latin-1 bytes of letters, A-Z in lower case; all else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: the words of all texts with at least ``min_letters`` letters that occur ``min_count`` times or more.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z is put in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            counts = Counter()
            for text in part.column("text").to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(_WORD_BYTES).split())
            words = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= min_letters}
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                             ["word", "n"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class WordIndex:
    """FM-index over distinct words, each after a delimiter, read as a circle."""

    def __init__(self, words: list[str]):
        self.words = words
        codes = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(codes, return_inverse=True)
        self.size, self.starts = len(text), np.flatnonzero(text == 0)
        # Sort all suffixes by doubling the number of letters compared.
        rank, letters = text.astype(np.int64), 1
        while True:
            key = rank * self.size + np.roll(rank, -letters)
            self.suffixes = np.argsort(key, kind="stable")
            rank = np.empty(self.size, np.int64)
            rank[self.suffixes] = np.cumsum(np.r_[0, np.diff(key[self.suffixes]) > 0])
            if rank.max() == self.size - 1:
                break
            letters *= 2
        # The letter before each suffix, with the suffix's rank: an interval moves left by two lookups.
        self._before = np.sort(text[self.suffixes - 1] * (self.size + 1) + np.arange(self.size))

    def codes(self, words: list[str]) -> np.ndarray:
        """Letters of each word from its end, as numbers of this index; -1 for letters that it lacks and past the start."""
        width = max(map(len, words))
        raw = np.frombuffer("".join(w[::-1].ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, raw), len(self.letters) - 1)
        return np.where((self.letters[at] == raw) & (raw > 0), at, -1).reshape(len(words), width)

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that put ``letter`` before those in ``low`` to ``high``."""
        base = letter * (self.size + 1)
        return np.searchsorted(self._before, base + low), np.searchsorted(self._before, base + high)

    def one_off(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in the index) of words that differ by one letter before the last ``exact``."""
        sizes, codes = np.array(list(map(len, words))), self.codes(words)
        query = np.arange(len(words))
        low, high = self.extend(0, np.zeros(len(words), np.int64), np.full(len(words), self.size))
        off = tuple(np.zeros(0, np.int64) for _ in range(3))  # query and interval after one difference
        found = []
        alphabet = np.arange(1, len(self.letters))
        for step in range(codes.shape[1] + 1):
            may = exact[query] <= step
            asked = query[may]
            grid = self.extend(alphabet[None], low[may][:, None], high[may][:, None])
            row, column = np.nonzero(grid[1] > grid[0])
            other = asked[row], grid[0][row, column], grid[1][row, column], alphabet[column]
            off = tuple(np.concatenate(p) for p in zip(off, other[:3]))  # one letter more
            ends = sizes[off[0]] == step
            first, last = self.extend(0, off[1][ends], off[2][ends])
            whole = last > first
            found.append((off[0][ends][whole], first[whole]))
            if step == codes.shape[1]:
                break
            off = tuple(p[~ends] for p in off)
            low_off, high_off = self.extend(codes[off[0], step], off[1], off[2])
            letter = codes[other[0], step]
            replaced = (letter != other[3]) & (sizes[other[0]] > step)
            dropped = may & (sizes[query] > step)
            off = (np.concatenate([off[0], other[0][replaced], query[dropped]]),
                   np.concatenate([low_off, other[1][replaced], low[dropped]]),
                   np.concatenate([high_off, other[2][replaced], high[dropped]]))
            off = tuple(p[off[2] > off[1]] for p in off)
            goes_on = sizes[query] > step
            query = query[goes_on]
            low, high = self.extend(codes[query, step], low[goes_on], high[goes_on])
            query, low, high = query[high > low], low[high > low], high[high > low]
        query, rank = (np.concatenate(p) for p in zip(*found))
        return query, np.searchsorted(self.starts, self.suffixes[rank])


def _half(word: Column, length: Column, last: bool) -> Column:
    """What a word must share with its neighbours: its second half, or for reversed words its first."""
    first = F.floor(length / 2)
    return F.right(word, (length - first if last else first).cast("int"))


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``(word, near, near_n)``: all pairs of distinct words of ``(word, n)`` that differ by one letter more, less or replaced."""
    parts = words.count() * 2 // index_words + 1
    length = F.length("word")
    sides = []
    for last in (True, False):
        text = F.col("word") if last else F.reverse("word")
        parts_of = [F.pmod(F.xxhash64(_half(text, length + d, last)), F.lit(parts)) for d in (0, -1, 1)]
        sides.append(words.select(text.alias("text"), "n", F.lit(last).alias("last"), parts_of[0].alias("asks"),
                                  F.array_distinct(F.array(*parts_of)).alias("parts")))
    dealt = stored(sides[0].unionByName(sides[1]), "halves")
    held = dealt.select("text", "n", "last", F.explode("parts").alias("part"))
    # A part with too many words is cut; its searches go to every piece.
    cuts = stored(held.groupBy("last", "part").agg(F.ceil(F.count("*") / (4 * index_words)).alias("pieces")), "pieces")
    held = held.join(cuts, ["last", "part"]).withColumn("piece", F.pmod(F.xxhash64("text"), F.col("pieces")))
    asked = dealt.select(F.col("text").alias("query"), F.col("last").alias("side"), F.col("asks").alias("of")).join(
        cuts.toDF("side", "of", "pieces"), ["side", "of"]).withColumn("at", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)))

    def search(key: tuple, queries: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        none = np.array([], object)
        result = [pd.DataFrame({"word": none, "near": none, "near_n": np.zeros(0, np.int64)})]
        if len(queries) and len(targets):
            index, counts = WordIndex(targets["text"].tolist()), targets["n"].to_numpy()
            texts = sorted(queries["query"], key=len)
            while texts:
                batch = texts[-max(1, _BATCH_LETTERS // len(texts[-1])):]
                del texts[-len(batch):]
                sizes = np.array(list(map(len, batch)))
                query, near = index.one_off(batch, sizes - sizes // 2 if key[0] else sizes // 2)
                turn = 1 if key[0] else -1
                result.append(pd.DataFrame({"word": [batch[i][::turn] for i in query],
                                            "near": [index.words[i][::turn] for i in near], "near_n": counts[near]}))
        return pd.concat(result)

    return asked.groupBy("side", "of", "at").cogroup(held.groupBy("last", "part", "piece")).applyInPandas(
        search, "word string, near string, near_n bigint").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain of forms, found by doubling the steps taken."""
    hops = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(hops.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "forms")
        hops = further.drop("moved")
        if not further.where("moved").limit(1).count():
            return hops


def variant_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word of ``(word, n)`` with the form it is a variant of: ``(word, form, root, n, n_near, form_n)``.

    ``n_near`` counts the words one letter away. The most frequent of them (equal counts: the smallest) is the form if it
    occurs at least ``times`` times as often as the word, else there is none. ``root`` is the last form in the chain,
    the word itself if it has no form. ``words`` holds each word once, without nulls, empty words or U+0000.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "near")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
