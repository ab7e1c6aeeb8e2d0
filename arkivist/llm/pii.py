"""Personal data in texts: fixed patterns, and a skip-chain conditional random field on top.

The patterns find e-mail and IP addresses, payment cards and phone numbers. The random field then labels
every token that holds a digit or an ``@``: neighbours in the text share a potential, and so do distant
tokens that repeat or resemble each other. Loopy message passing spreads the labels over the document, so that
a number written once in full is also found where it is repeated without its prefix. The weights are
learned from the patterns' own matches in a bounded sample of the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import text_slices

# Kinds of span, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, added: boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))
# Documents drawn to learn the weights from.
TRAINING_DOCUMENTS = 20_000
# Posterior from which a token that no pattern matched is marked.
CERTAIN = 0.7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGIT = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_EDGE = "\"'()[]{}<>.,;:!?|*#$%&"

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            yield start, last, "email"
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, each kind on its own from left to right."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text)
              if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), match.end(), "card"))
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text)
                  if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class Graph:
    """A document's tokens as a random field: 0 is no entity, i + 1 stands for ``KINDS[i]``."""

    places: list[tuple[int, int]]
    features: np.ndarray  # tokens x features, 0 or 1
    labels: np.ndarray  # by the patterns
    near: np.ndarray  # pairs of neighbours
    alike: np.ndarray  # pairs of distant, similar tokens


def _features(token: str, digits: str) -> list[bool]:
    n, core = len(digits), token.strip(_EDGE)
    return [True, "@" in token, core.count(".") == 3 and n >= 4, token.startswith("+"), "(" in token and ")" in token,
            core.count("-") == 1 and n >= 6, core.isdigit(), any(map(str.isalpha, core)), n <= 2, 3 <= n <= 4,
            5 <= n <= 9, 10 <= n <= 13, 14 <= n <= 19, n > 19, 14 <= n <= 19 and passes_luhn(digits)]


def graph(text: str, spans: list[Span]) -> Graph | None:
    """The tokens with a digit or ``@``, or none if there are none."""
    places, rows, labels, near, alike, seen = [], [], [], [], [], {}
    ordered, first = sorted(spans), 0
    for i, match in enumerate(_TOKEN.finditer(text)):
        start, end = match.span()
        digits = _NOT_DIGIT.sub("", match[0])
        while first < len(ordered) and ordered[first][1] <= start:
            first += 1
        label = next((KINDS.index(kind) + 1 for s, e, kind in ordered[first:first + len(KINDS)] if s < end and start < e), 0)
        if places and text[places[-1][1]:start].isspace() and start - places[-1][1] == 1:
            near.append((i - 1, i))
        # Tokens with the same digits, or the same word around an @, are the same thing written again.
        key = digits[-10:] if len(digits) >= 4 else match[0].strip(_EDGE).lower()
        if key in seen and (len(digits) >= 3 or "@" in key):
            alike.append((seen[key], i))
        seen[key] = i
        places.append((start, end))
        rows.append(_features(match[0], digits))
        labels.append(label)
    if not places:
        return None
    pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (near, alike)]
    return Graph(places, np.array(rows, np.float64), np.array(labels), *pairs)


@dataclass(frozen=True)
class Field:
    """Weights: features by label, neighbours' labels by each other, and one for similar tokens that agree."""

    unary: np.ndarray
    near: np.ndarray
    alike: float

    def posterior(self, doc: Graph, rounds: int = 10) -> np.ndarray:
        """Label probabilities of each token by loopy message passing; matched tokens keep their label."""
        own = doc.features @ self.unary
        known = doc.labels > 0
        own[known] = -50.0
        own[known, doc.labels[known]] = 50.0
        ends = np.concatenate([doc.near, doc.alike])
        same = self.alike * np.eye(own.shape[1])
        forward = np.concatenate([np.repeat(self.near[None], len(doc.near), 0), np.repeat(same[None], len(doc.alike), 0)])
        source, target = np.concatenate([ends, ends[:, ::-1]]).T if len(ends) else np.zeros((2, 0), np.int64)
        potential = np.concatenate([forward, forward.transpose(0, 2, 1)])
        reverse = np.roll(np.arange(len(source)), len(ends))
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds if len(source) else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            new = np.logaddexp.reduce((belief[source] - messages[reverse])[:, :, None] + potential, axis=1)
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(own, target, messages)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)


def patterns(doc: Graph) -> np.ndarray:
    """What is learned from each token: features, own label, and how many tokens before, after and alike have each label."""
    labels = len(KINDS) + 1
    hot = np.eye(labels, dtype=np.uint8)[doc.labels]
    before, after, alike = (np.zeros_like(hot) for _ in range(3))
    np.add.at(before, doc.near[:, 1], hot[doc.near[:, 0]])
    np.add.at(after, doc.near[:, 0], hot[doc.near[:, 1]])
    for one, other in ((0, 1), (1, 0)):
        np.add.at(alike, doc.alike[:, one], hot[doc.alike[:, other]])
    return np.hstack([doc.features.astype(np.uint8), hot, before, after, alike])


def _learn(tokens: np.ndarray, counts: np.ndarray, steps: int = 300, penalty: float = 1.0) -> Field:
    """Weights that make each token's label likely given its neighbours' labels (pseudo-likelihood).

    ``tokens`` has the distinct rows of ``patterns``, each seen ``counts`` times. A token that no pattern matched but that
    resembles a matched one may be the same thing written another way; its label is unknown, so nothing is learned from it.
    """
    labels, width = len(KINDS) + 1, len(_features("0", "0"))
    unary, chain, agree = np.zeros((width, labels)), np.zeros((labels, labels)), 0.0
    if not len(tokens):
        return Field(unary, chain, agree)
    x, hot, before, after, similar = np.split(tokens.astype(float), width + labels * np.arange(4), axis=1)
    sure = counts[:, None] * ((hot[:, :1] == 0) | (similar[:, 1:].sum(axis=1, keepdims=True) == 0))
    size = 4.0 * counts.sum()
    for _ in range(steps):
        score = x @ unary + before @ chain + after @ chain.T + agree * similar
        likely = np.exp(score - score.max(axis=1, keepdims=True))
        off = sure * (hot - likely / likely.sum(axis=1, keepdims=True))
        unary += 4 * (x.T @ off - penalty * unary) / size
        chain += 4 * (before.T @ off + off.T @ after - penalty * chain) / size
        agree += 4 * ((off * similar).sum() - penalty * agree) / size
    return Field(unary, chain, float(agree))


def fit(docs: DataFrame, text_col: str = "text", most: int = TRAINING_DOCUMENTS) -> Field:
    """Learn the weights from about ``most`` whole documents, drawn by chance from all rows with a fixed seed.

    Equal tokens are counted on the workers; only their distinct patterns reach the driver. A pattern is a fixed number
    of small counts (a token has at most one neighbour on each side and two that it resembles), so they don't grow with the documents.
    """
    drawn = docs.select(F.col(text_col).alias("text"), F.rand(11).alias("draw")).where(F.col("draw") < most / max(1, docs.count()))
    source = drawn.where(F.col("text").rlike("[0-9@]")).select("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            graphs = [graph(text, base_spans(text)) for text in part.column("text").to_pylist()]
            seen = Counter(row.tobytes() for g in graphs if g for row in patterns(g))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["token", "n"])

    rows = source.mapInArrow(counted, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").collect()
    tokens = np.frombuffer(b"".join(bytes(r["token"]) for r in rows), np.uint8)
    return _learn(tokens.reshape(len(rows), -1) if rows else tokens, np.array([r["n"] for r in rows], float))


def find_personal_data(text: str | None, model: Field) -> list[tuple[int, int, str, bool]]:
    """All spans ``(start, end, kind, added)`` of a text by start, then by the order of ``KINDS``.

    ``added`` marks what the random field found beyond the patterns: runs of neighbouring tokens with one label.
    """
    if not text or not _DIGIT.search(text):
        return []
    base = base_spans(text)
    found = [(*span, False) for span in base]
    doc = graph(text, base)
    if doc and not doc.labels.all():
        chances = model.posterior(doc)
        best = np.where(chances.max(axis=1) >= CERTAIN, chances.argmax(axis=1), 0)
        best[doc.labels > 0] = 0
        joined = set(map(tuple, doc.near.tolist()))
        for i in np.flatnonzero(best).tolist():
            core = text[slice(*doc.places[i])]
            start = doc.places[i][0] + len(core) - len(core.lstrip(_EDGE.replace("(", "")))
            end = doc.places[i][1] - (len(core) - len(core.rstrip(_EDGE.replace(")", ""))))
            if i and best[i - 1] == best[i] and (i - 1, i) in joined:
                start = found.pop()[0]
            found.append((start, end, KINDS[best[i] - 1], True))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_personal_data(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` of every document; offsets count characters, the end is exclusive.

    Null and empty texts have no spans. Repeated rows and null ids stay as they are; other columns of
    ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            spans = [[{"kind": kind, "start": start, "end": end, "added": added}
                      for start, end, kind, added in find_personal_data(text, model)]
                     for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, _SPANS)], ["id", "spans"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, spans {SPAN_TYPE}")


def masked(text: str | None, model: Field) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind, _ in find_personal_data(text, model):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_personal_data(docs: DataFrame, model: Field, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column masked; other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            texts = part.column(text_col)
            clean = pa.array([masked(t, model) for t in texts.to_pylist()], texts.type)
            yield part.set_column(part.schema.get_field_index(text_col), text_col, clean)

    return docs.mapInArrow(run, docs.schema)
