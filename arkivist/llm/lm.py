"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Single words and pairs of neighbouring words are counted over the whole training text, and every one of them is
kept. The filter is cut into parts by the n-grams' hashes; their number follows the input, so each part fits in
memory and none is sent to all workers. A count is stored as its logarithm: level ``j`` is a member for every ``j``
up to the count's level, and it is read back by probing one level after the other until one is missing.

The texts to score are gathered in chunks. Each chunk sends its distinct n-grams to their parts and gets the
counts back. A plain add-one unigram score with exact counts is computed beside the model's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import stored, text_slices
from arkivist.llm.mixing import word_count

LEVEL_BASE = math.sqrt(2)
# Weight of the word pair's probability against the single word's.
PAIR_WEIGHT = 0.1
BITS_PER_MEMBER = 12
PROBES = 5
_END = b"\n"  # no word: marks the end of a text
_BUFFER_TOKENS = 6 << 20
_CHUNK_TOKENS = 4 << 20
# About how many tokens, of training and scored texts together, a part of the filter stands for at most.
_PART_TOKENS = 4 << 20
# A part tells its n-grams apart by so many bits. Words have exact counts; for pairs, chance matches of 32 bits in a
# part are rarer than the filter's own.
_KEY_TYPES = {1: "<u8", 2: "<u4"}


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Scramble 64-bit keys; another salt gives an independent hash."""
    keys = (keys ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(32))


def text_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of all tokens of some texts, one after the other, and each text's number of tokens.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end per text.
    """
    tokens, sizes = [], []
    for text in texts:
        before = len(tokens)
        tokens += (text or b"").lower().split()
        tokens.append(_END)
        sizes.append(len(tokens) - before)
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)), np.array(sizes, np.int64)


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """Key of each token together with the one before it; a text's first token follows an end."""
    before = np.concatenate([np.array([xxhash.xxh64_intdigest(_END)], np.uint64), keys[:-1]])
    return _mixed(before, 1) + keys


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[:len(keys)]
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, Iterator[tuple[int, slice]]]:
    """An order of keys by part, and each part met with its place in that order."""
    part = (keys >> np.uint64(40)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    met, starts = np.unique(part[order], return_index=True)
    return order, zip(met.tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(keys)]))


def count_ngrams(docs: DataFrame, text_col: str, parts: int) -> DataFrame:
    """``(words, part, keys, counts)``: words (1) and pairs (2) with their counts, in packed arrays by part.

    Each task sums up its own texts, so an n-gram comes once per task and not once per occurrence.
    """

    def packed(tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        for words, grams in ((1, tokens), (2, pair_keys(tokens))):
            found, counts = _counted(grams)
            order, places = _dealt(found, parts)
            found, counts = found[order].astype(_KEY_TYPES[words]), counts[order].astype("<u4")
            for part, span in places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words], pa.int32()), pa.array([part], pa.int32()), pa.array([found[span].tobytes()]),
                     pa.array([counts[span].tobytes()])], ["words", "part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for slice_ in text_slices(batches, "text"):
            keys, _ = text_keys(slice_.column("text").to_pylist())
            waiting.append(keys)
            size += len(keys)
            if size >= _BUFFER_TOKENS:
                yield from packed(np.concatenate(waiting))
                waiting, size = [], 0
        if waiting:
            yield from packed(np.concatenate(waiting))

    return docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(
        count, "words int, part int, keys binary, counts binary")


@dataclass(frozen=True)
class CountFilter:
    """Bloom filter of the pairs (key, level) for every level up to that of the key's count."""

    bits: np.ndarray
    least: int

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray, least: int) -> CountFilter:
        levels = 1 + np.floor(np.log(counts / least) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)
        size = max(64, int(levels.sum()) * BITS_PER_MEMBER)
        filter_ = CountFilter(np.zeros((size + 7) // 8, np.uint8), least)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for byte, bit in filter_._places(keys[levels >= level], level):
                np.bitwise_or.at(filter_.bits, byte, bit)
        return filter_

    def _places(self, keys: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        at, step = _mixed(keys, 2 * level), _mixed(keys, 2 * level + 1) | np.uint64(1)
        for i in range(PROBES):
            place = (at + np.uint64(i) * step) % np.uint64(8 * len(self.bits))
            yield place >> np.uint64(3), np.left_shift(np.uint8(1), (place & np.uint64(7)).astype(np.uint8))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each key; 0 for those below the least count kept."""
        return self.level_counts(self.levels(keys), self.least)

    @staticmethod
    def level_counts(levels: np.ndarray, least: int = 1) -> np.ndarray:
        """The count that each level stands for."""
        middle = (1 + LEVEL_BASE) / 2 if least > 1 else 1.0
        return np.where(levels > 0, least * LEVEL_BASE ** (levels - 1.0) * middle, 0.0)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key's count; 0 for those that the filter doesn't hold."""
        levels, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            level += 1
            for i in range(PROBES):
                place = (_mixed(keys[left], 2 * level) + np.uint64(i) * (_mixed(keys[left], 2 * level + 1) | np.uint64(1))
                         ) % np.uint64(8 * len(self.bits))
                left = left[(self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
            levels[left] = level
        return levels


def _chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts to score in chunks of bounded size: ``(chunk, ids, sizes, words, places)``.

    ``words`` are the chunk's distinct tokens, frequent ones first, and ``places`` each token's place among them.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def packed(ids: list[pa.Array], keys: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        words, places, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), "<u4")
        rank[order] = np.arange(len(words))
        # Bytes of one weight side by side: the high ones are nearly all zero.
        planes = rank[places].view(np.uint8).reshape(-1, 4).T.tobytes()
        values = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values),
             pa.array([np.concatenate(sizes).astype("<i8").tobytes()]), pa.array([words[order].astype("<u8").tobytes()]),
             pa.array([pa.compress(planes, codec="zstd", asbytes=True)])], ["ids", "sizes", "words", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = ([], [], []), 0
        for part in text_slices(batches, "text"):
            keys, sizes = text_keys(part.column("text").to_pylist())
            if size and size + len(keys) > _CHUNK_TOKENS:
                yield packed(*waiting)
                waiting, size = ([], [], []), 0
            for values, new in zip(waiting, (part.column("id"), keys, sizes)):
                values.append(new)
            size += len(keys)
        if size:
            yield packed(*waiting)

    return source.mapInArrow(gather, f"ids array<{source.schema['id'].dataType.simpleString()}>, sizes binary, "
                                     "words binary, places binary").withColumn("chunk", F.monotonically_increasing_id())


@dataclass(frozen=True)
class _Chunk:
    """A chunk's tokens: distinct words, distinct pairs as places of their two words, and each token's pair."""

    sizes: np.ndarray
    words: np.ndarray
    places: np.ndarray
    before: np.ndarray
    word: np.ndarray
    pair_places: np.ndarray

    @staticmethod
    def read(sizes: bytes, words: bytes, places: bytes) -> _Chunk:
        sizes = np.frombuffer(sizes, "<i8")
        planes = pa.decompress(places, 4 * int(sizes.sum()), codec="zstd", asbytes=True)
        places = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
        # The last token is an end, which is also what the first one follows.
        joint = np.concatenate([places[-1:], places[:-1]]).astype(np.uint64) << np.uint64(32) | places
        pairs, pair_places = np.unique(joint, return_inverse=True)
        return _Chunk(sizes, np.frombuffer(words, "<u8"), places, (pairs >> np.uint64(32)).astype(np.int64),
                      (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), pair_places)

    def ngrams(self) -> list[tuple[int, np.ndarray]]:
        """Keys of the distinct words (1) and pairs (2), always in the same order."""
        return [(1, self.words), (2, _mixed(self.words[self.before], 1) + self.words[self.word])]


def _questions(chunks: DataFrame, parts: int) -> DataFrame:
    """``(words, part, chunk, keys)``: each chunk's distinct n-grams in packed arrays by part."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, *packed = (batch.column(c)[row].as_py() for c in ("chunk", "sizes", "words", "places"))
                for words, keys in _Chunk.read(*packed).ngrams():
                    order, places = _dealt(keys, parts)
                    keys = keys[order].astype(_KEY_TYPES[words])
                    for part, span in places:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([words], pa.int32()), pa.array([part], pa.int32()), pa.array([number], pa.int64()),
                             pa.array([keys[span].tobytes()])], ["words", "part", "chunk", "keys"])

    return chunks.select("chunk", "sizes", "words", "places").mapInArrow(
        ask, "words int, part int, chunk bigint, keys binary")


_ANSWER = pa.schema([("chunk", pa.int64()), ("words", pa.int32()), ("part", pa.int32()), ("levels", pa.binary()),
                     ("counts", pa.binary()), ("types", pa.int64())])


def _answer(counted: pa.Table, asked: pa.Table) -> pa.Table:
    """Build one part of the filter and read from it what each chunk asks.

    Words also get their exact counts. A row without a chunk tells how many distinct words the part has.
    """
    some = counted if counted.num_rows else asked
    words, part = some["words"][0].as_py(), some["part"][0].as_py()
    keys, counts = _counted(np.frombuffer(b"".join(counted["keys"].to_pylist()), _KEY_TYPES[words]),
                            np.frombuffer(b"".join(counted["counts"].to_pylist()), "<u4").astype(np.int64))
    filter_ = CountFilter.build(keys.astype(np.uint64), counts, 1)
    rows = [(None, words, part, None, None, len(keys) if words == 1 else 0)]
    for chunk, packed in zip(asked["chunk"].to_pylist(), asked["keys"].to_pylist()):
        wanted = np.frombuffer(packed, _KEY_TYPES[words])
        exact = None
        if words == 1:
            at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            exact = (np.where(keys[at] == wanted, counts[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)).tobytes()
        rows.append((chunk, words, part, filter_.levels(wanted.astype(np.uint64)).astype(np.uint8).tobytes(), exact, 0))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ANSWER)], schema=_ANSWER)


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every document under a model learned from ``training``, a table with the same columns.

    One row per row of ``docs``: ``id``, ``n_tokens``, ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (the model), both log10 probabilities of the
    whole text. A null or empty text is its end alone. Without training text both scores are those of a
    model that knows one token. Other columns are not read.
    """
    total = training.agg(F.sum(word_count(F.col(text_col)) + 1)).first()[0] or 0
    chunks = stored(_chunks(docs, id_col, text_col), "chunks")
    # The packed size follows the number of distinct n-grams to look up.
    asked = chunks.agg(F.sum(F.length("words") + F.length("places"))).first()[0] or 0
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total + asked) // _PART_TOKENS)
    answers = stored(count_ngrams(training, text_col, parts).groupBy("words", "part").cogroup(
        _questions(chunks, parts).groupBy("words", "part")).applyInArrow(
            _answer, "chunk bigint, words int, part int, levels binary, counts binary, types bigint"), "ngram-counts")
    types = answers.where("chunk IS NULL").agg(F.sum("types")).first()[0] or 0
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk.read(*(texts[c][0].as_py() for c in ("sizes", "words", "places")))
        read = {(w, p): (levels, counts) for w, p, levels, counts in zip(
            *(answers[c].to_pylist() for c in ("words", "part", "levels", "counts")))}
        exact, levels = np.zeros(len(chunk.words), np.int64), {}
        for words, keys in chunk.ngrams():
            order, places = _dealt(keys, parts)
            levels[words] = np.zeros(len(keys), np.uint8)
            for part, span in places:
                levels[words][order[span]] = np.frombuffer(read[words, part][0], np.uint8)
                if words == 1:
                    exact[order[span]] = np.frombuffer(read[words, part][1], np.int64)
        count, pair = (CountFilter.level_counts(levels[words]) for words in (1, 2))
        alone = np.minimum(1.0, (count + 1) / (total + types + 1))[chunk.word]
        before = count[chunk.before]
        after = np.minimum(1.0, np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0))
        model = np.log10(PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone)
        base = np.log10((exact + 1) / (total + types + 1))
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        known, base, model = (np.add.reduceat(values[at], starts) for values, at in (
            ((exact > 0).astype(np.int64), chunk.places), (base, chunk.places), (model, chunk.pair_places)))
        return pa.table({"id": texts["ids"].combine_chunks().flatten(), "n_tokens": chunk.sizes, "n_known": known,
                         "train_tokens": np.full(len(starts), total, np.int64), "base_score": base, "score": model})

    return chunks.groupBy("chunk").cogroup(answers.where("chunk IS NOT NULL").groupBy("chunk")).applyInArrow(
        run, f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
