"""The best documents for each of a set of queries, by the terms they share.

Documents are reduced to the terms that occur in the queries, ordered from the most to the least frequent one, and put
into a prefix tree: documents that begin with the same terms share a path. Every node keeps the largest count of
each term and the smallest length factor below it. These give the most that any document there can score, so
a query skips a subtree whose bound does not reach its k-th best score so far. The tree is walked depth first;
all queries that still follow a branch are scored together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arkivist.llm.common import stored, text_slices

BEST = 50
# Characters of query texts searched in one pass over the documents; a longer set takes more passes.
PASS_CHARACTERS = 1 << 19
TREE_DOCUMENTS = 8192
LEAF_DOCUMENTS = 64
# Terms of a document that place it in the tree.
PATH_TERMS = 16
_NO_ID = np.iinfo(np.int64).max
# ASCII letters in lower case and digits stay, other ASCII characters separate terms, the rest stays.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text: runs of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """The queries of one pass as rows of (query, term, weight), grouped by query."""

    ids: list
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def bounds(self, values: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the queries in ``open_`` that have terms, and their weighted sums of ``values`` by term."""
        rows = np.flatnonzero(open_[self.query])
        query = self.query[rows]
        first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(rows) else rows
        weight = self.weight[rows] if values.ndim == 1 else self.weight[rows, None]
        sums = np.add.reduceat(weight * values[self.term[rows]], first, axis=0) if len(rows) else np.zeros((0, *values.shape[1:]), np.int64)
        return query[first], sums


def saturated(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences of a term add to a score per unit of weight, for a document's length factor."""
    return (1_000_000_000 * count) // (1000 * count + 20 * factor)


@dataclass
class Node:
    """Documents ``start`` to ``stop`` of a tree, with the most they can have of each term."""

    start: int
    stop: int
    most: np.ndarray
    factor: int
    below: list[Node] = field(default_factory=list)


class DocumentTree:
    """Prefix tree over documents given as (document, term, count) rows; terms are numbered by falling frequency."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, count: np.ndarray, factor: np.ndarray, terms: int):
        n, order = len(factor), np.lexsort((term, doc))
        doc, term, count = doc[order], term[order], count[order]
        place = np.arange(len(doc)) - np.searchsorted(doc, doc)
        self.path = np.full((n, PATH_TERMS), -1, np.int64)
        near = place < PATH_TERMS
        self.path[doc[near], place[near]] = term[near]
        self.order = np.lexsort(self.path.T[::-1])
        self.path, self.factor, self.terms = self.path[self.order], factor[self.order], terms
        moved = np.empty(n, np.int64)
        moved[self.order] = np.arange(n)
        rows = np.argsort(moved[doc], kind="stable")
        self.term, self.count = term[rows], count[rows]
        self.first = np.searchsorted(moved[doc][rows], np.arange(n + 1))
        self.root = self._node(0, n, 0)

    def counts(self, start: int, stop: int) -> np.ndarray:
        """Terms x documents."""
        table = np.zeros((self.terms, stop - start), np.int64)
        rows = slice(self.first[start], self.first[stop])
        table[self.term[rows], np.repeat(np.arange(stop - start), np.diff(self.first[start:stop + 1]))] = self.count[rows]
        return table

    def _node(self, start: int, stop: int, depth: int) -> Node:
        factor = int(self.factor[start:stop].min())
        if stop - start <= LEAF_DOCUMENTS:
            return Node(start, stop, self.counts(start, stop).max(axis=1), factor)
        if depth < PATH_TERMS:
            step = self.path[start:stop, depth]
            cuts = [start, *(start + 1 + np.flatnonzero(step[1:] != step[:-1])).tolist(), stop]
        else:
            cuts = [*range(start, stop, LEAF_DOCUMENTS), stop]
        below, at = [], start
        for i in range(1, len(cuts)):
            # Small neighbouring branches share a leaf.
            if i + 1 == len(cuts) or cuts[i + 1] - at > LEAF_DOCUMENTS:
                below.append(self._node(at, cuts[i], depth + 1))
                at = cuts[i]
        return Node(start, stop, np.max([b.most for b in below], axis=0), factor, below)


class Search:
    """The best documents so far of each query, over any number of trees."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.least = np.ones(len(queries.ids), np.int64)  # a document below this score is not among the best
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))
        self.waiting: list[tuple[np.ndarray, ...]] = []

    def visit(self, tree: DocumentTree, ids: np.ndarray, node: Node | None = None, open_: np.ndarray | None = None) -> None:
        node = node or tree.root
        open_ = np.ones(len(self.least), bool) if open_ is None else open_
        query, bound = self.queries.bounds(saturated(node.most, np.int64(node.factor)), open_)
        open_ = np.zeros(len(self.least), bool)
        open_[query[bound >= self.least[query]]] = True
        if not open_.any():
            return
        for below in node.below:
            self.visit(tree, ids, below, open_)
        if not node.below:
            values = saturated(tree.counts(node.start, node.stop), tree.factor[node.start:node.stop])
            query, scores = self.queries.bounds(values, open_)
            row, column = np.nonzero(scores >= self.least[query][:, None])
            self.waiting.append((query[row], ids[tree.order[node.start + column]], scores[row, column]))
            if sum(len(w[0]) for w in self.waiting) > len(self.least) * self.k // 2:
                self.settle()

    def settle(self) -> None:
        """Keep each query's best documents, equal scores by id."""
        query, doc, score = (np.concatenate(parts) for parts in zip(self.found, *self.waiting))
        self.waiting = []
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = tuple(part[place < self.k] for part in (query, doc, score))
        last = place == self.k - 1
        self.least[query[last]] = score[last]


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``(id, size, terms, counts)``: each document's number of terms, and its counts of those in ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sizes, numbers, counts = [], [], []
            for text in part.column("text").to_pylist():
                found = terms_of(text)
                sizes.append(len(found))
                known = Counter(map(terms.get, found))
                known.pop(None, None)
                numbers.append(np.fromiter(known.keys(), "<i4", len(known)).tobytes())
                counts.append(np.fromiter(known.values(), "<i8", len(known)).tobytes())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.binary()),
                                              pa.array(counts, pa.binary())], ["id", "size", "terms", "counts"])

    return docs.mapInArrow(run, "id bigint, size bigint, terms binary, counts binary")


def _packed(part: pa.RecordBatch, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(part.column(column).to_pylist()), kind)


def _frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for part in batches:
            total += np.bincount(_packed(part, "terms", "<i4"), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = np.zeros(terms, np.int64)
    for row in vectors.select("terms").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return found


def _search(vectors: DataFrame, queries: Queries, rank: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The ``k`` best documents for each query among those of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, k)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(start, TREE_DOCUMENTS)
                term, count = rank[_packed(part, "terms", "<i4")], _packed(part, "counts", "<i8")
                doc = np.repeat(np.arange(part.num_rows), [len(t) // 4 for t in part.column("terms").to_pylist()])
                factor = 50 + (50 * part.column("size").to_numpy() * documents) // max(words, 1)
                ids = part.column("id").fill_null(_NO_ID).to_numpy()
                search.visit(DocumentTree(doc, term, count, factor, len(rank)), ids)
        search.settle()
        query, doc, score = search.found
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc), pa.array(score)], ["query", "id", "score"])

    return vectors.select("id", "size", "terms", "counts").mapInArrow(run, "query bigint, id bigint, score bigint")


def _one_pass(docs: DataFrame, rows: list, k: int, query_type: str) -> DataFrame:
    spark = docs.sparkSession
    wanted = [set(terms_of(row["text"])) for row in rows]
    terms = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    vectors = stored(_term_counts(docs, terms), "term-counts")
    totals = vectors.where("size > 0").agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    held = _frequencies(vectors, len(terms))
    rank = np.empty(len(terms), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * totals["n"] + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    number = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])
    term = np.array([terms[t] for w in wanted for t in w], np.int64)
    queries = Queries([row["id"] for row in rows], number, rank[term], weight[term])
    names = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(rows)], f"query bigint, query_id {query_type}")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = _search(vectors, queries, rank, totals["n"], totals["words"], k)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "query")
            .select("query_id", "rank", F.nullif("id", F.lit(int(_NO_ID))).alias("id"), "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``(query_id, rank, id, score)``.

    With N documents that have terms, L terms in all, and n in one document, its length factor m is
    ``50 + 50 * n * N div L``. Each distinct term of the query adds ``w * (10^9 * tf div (1000 * tf + 20 * m))``, where tf
    is its count in the document and ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` falls with the number df of
    documents holding it. All are integers. Equal scores are ordered by id, which must be a whole number; null ids come
    last. Null and empty texts are never found and find nothing. Repeated documents each have their own rank, and repeated queries
    their own results. Queries are read in passes of bounded size.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    queries = queries.where(F.col(query_text_col).isNotNull()).select(
        F.col(query_id_col).alias("id"), F.col(query_text_col).cast("binary").alias("text"))
    query_type = queries.schema["id"].dataType.simpleString()
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // PASS_CHARACTERS + 1
    found = None
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
        part = _one_pass(docs, rows, k, query_type)
        found = part if found is None else found.unionByName(part)
    return found
