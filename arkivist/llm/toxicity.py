"""A toxicity score from character n-grams, learned on labelled documents.

Every document is the set of its hashed character n-grams. Each n-gram's value is its naive Bayes
log-count ratio between toxic and clean documents, and a logistic regression weighs these values.
Counting and feature extraction run on the workers; only the bounded table of
counts and the chosen n-grams of a bounded sample reach the driver, which fits the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import stored, text_slices

THRESHOLD = 0.3
# Most labelled documents a model is fitted on; a larger set is thinned by a hash of the ids.
TRAINING_DOCUMENTS = 10_000
FEATURES = 1024
# Strength of the prior that keeps weights small; labels are noisy.
PENALTY = 100.0
SIZES = (3, 4, 5)
_BITS = 18
_CHUNK = 1 << 20
_PARTS = 8


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of a lower-case text, repeats included, in bounded arrays."""
    text = (text or "").lower()
    for start in range(0, max(1, len(text)), _CHUNK):
        part = np.frombuffer(text[start:start + _CHUNK + max(SIZES) - 1].encode("utf-32-le", "replace"), np.uint32)
        rolling = part
        for size in range(2, max(SIZES) + 1):
            if len(part) < size:
                break
            rolling = rolling[:-1] * np.uint32(0x01000193) + part[size - 1:]
            if size in SIZES:
                yield ((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)) >> np.uint32(32 - _BITS)


def _present(text: str | None) -> np.ndarray:
    seen = np.zeros(1 << _BITS, bool)
    for buckets in ngram_buckets(text):
        seen[buckets] = True
    return np.flatnonzero(seen).astype("<i4")


@dataclass(frozen=True)
class Model:
    """Weight per chosen n-gram bucket; ``place`` maps a bucket to its weight, or to the last, empty one."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that the text is toxic."""
        seen = np.zeros(len(self.weights), bool)
        for buckets in ngram_buckets(text):
            seen[self.place[buckets]] = True
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[seen].sum(), -50, 50))))


def _logistic(values: np.ndarray, toxic: np.ndarray, penalty: float = PENALTY, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-penalised logistic regression, by accelerated gradient steps."""
    n = len(toxic)
    weights, bias = np.zeros(values.shape[1], np.float32), np.float32(np.log((toxic.sum() + 1) / (n - toxic.sum() + 1)))
    ahead, ahead_bias = weights.copy(), bias
    probe = np.ones(values.shape[1], np.float32)
    for _ in range(12):  # largest curvature by power iteration
        probe = values.T @ (values @ probe)
        top = float(np.linalg.norm(probe))
        probe /= max(top, 1e-12)
    step = 1 / (0.25 * (top + n) + penalty)
    for k in range(steps):
        off = 1 / (1 + np.exp(-(values @ ahead + ahead_bias))) - toxic
        new = ahead - step * (values.T @ off + penalty * ahead)
        new_bias = ahead_bias - step * off.sum()
        pull = k / (k + 3)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", most: int = TRAINING_DOCUMENTS, features: int = FEATURES) -> Model:
    """Learn a model from the documents that ``labels`` marks (1 toxic, 0 clean).

    Rows without an id or label are ignored; an id labelled twice counts once, toxic if any label says
    so. At most about ``most`` documents are used, drawn by a hash of their ids. With no labelled document the model
    scores 0 everywhere.
    """
    marked = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max(F.col(label_col)).cast("int").alias("toxic"))
    share = min(1.0, most / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [_present(t).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "grams"])

    sample = stored(texts.select("toxic", "text").mapInArrow(extract, "toxic int, grams binary"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BITS), np.int64)
        for batch in batches:
            for toxic, grams in zip(batch.column("toxic").to_pylist(), batch.column("grams").to_pylist()):
                counts[int(toxic > 0), np.frombuffer(grams, "<i4")] += 1
        met = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(c[met]) for c in counts)], ["gram", "clean", "toxic"])

    totals = sample.coalesce(_PARTS).mapInArrow(count, "gram bigint, clean bigint, toxic bigint").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    classes = {r["t"]: r["n"] for r in sample.groupBy((F.col("toxic") > 0).alias("t")).agg(F.count("*").alias("n")).collect()}
    clean_docs, toxic_docs = classes.get(False, 0), classes.get(True, 0)
    if not clean_docs + toxic_docs:
        return Model(np.zeros(1 << _BITS, np.int32), np.zeros(1, np.float32), -np.inf)

    clean, toxic = totals["clean"].to_numpy(float), totals["toxic"].to_numpy(float)
    ratio = np.log((toxic + 1) / (toxic.sum() + len(totals))) - np.log((clean + 1) / (clean.sum() + len(totals)))
    everywhere = (clean + toxic) / (clean_docs + toxic_docs)
    spread = np.sqrt(everywhere * (1 - everywhere) * (1 / (clean_docs + 1) + 1 / (toxic_docs + 1))) + 1e-6
    evidence = np.abs(toxic / (toxic_docs + 1) - clean / (clean_docs + 1)) / spread
    best = np.lexsort((totals["gram"], -evidence))[:features]
    place = np.full(1 << _BITS, len(best), np.int32)
    place[totals["gram"].to_numpy()[best]] = np.arange(len(best))
    scale = ratio[best].astype(np.float32)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [np.packbits(np.bincount(place[np.frombuffer(g, "<i4")], minlength=len(scale) + 1)[:-1] > 0).tobytes()
                      for g in batch.column("grams").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(chosen, pa.binary())], ["toxic", "grams"])

    rows = sample.mapInArrow(choose, "toxic int, grams binary").toArrow()
    bits = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    values = np.unpackbits(bits, axis=1, count=len(scale)).astype(np.float32) * scale
    weights, bias = _logistic(values, (rows["toxic"].to_numpy() > 0).astype(np.float32))
    return Model(place, np.append(weights * scale, 0).astype(np.float32), bias)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every document, over its whole text; null counts as empty.

    An empty text gets the model's bias as its score. Repeated rows and null ids stay as they are; other
    columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(map(model.score, part.column("text").to_pylist()), pa.float64())],
                ["id", "score"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            scores = pa.array(map(model.score, part.column(text_col).to_pylist()), pa.float64())
            yield part.filter(pc.less(scores, threshold))

    return docs.mapInArrow(run, docs.schema)
