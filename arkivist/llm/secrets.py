"""Secrets in texts: fixed patterns, and literals assigned to names that sound sensitive.

The second kind reads source and configuration syntax as pairs of a name and a value: ``name = "x"``,
``"name": "x"``, ``export NAME=x``, ``name: x``. A value may join literals and names with ``+``; names
assigned before stand for their literals, so ``a = "..."; password = a`` marks the literal of ``a``.
A literal counts when its name's score and its own strength together pass a threshold. Without quotes it
ends at white space, at a bracket or at ``&``. Values may have any length and any number of joined literals; within
one joined value, names stand for what they held before it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect, bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import text_slices

# Kinds of span, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
THRESHOLD = 0.5

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_NAME = re.compile(r"""(?<![\w.$-])(["'`]?)([A-Za-z_][\w.-]*+)\1[\x20\t]*+(?::=|=>|[:=](?![:=]))[\x20\t]*+""", re.ASCII)
_QUOTED = re.compile(r""""((?:\\.|[^"\\\n])*+)"|'((?:\\.|[^'\\\n])*+)'|`((?:\\.|[^`\\\n])*+)`""")
_VARIABLE = re.compile(r"\$\{?[A-Za-z_]\w*+\}?", re.ASCII)
_RUN = re.compile(r"""[^\s"'`,;(){}\[\]<>+&]++""", re.ASCII)
_REFERENCE = re.compile(r"[${]*+([A-Za-z_][\w.-]*+)[}$]*+", re.ASCII)
_JOIN = re.compile(r"[\x20\t]*+\+[\x20\t]*+")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_FILLER = r"example|change_?me|placeholder|your[_-]|xxxx|\*\*\*"
_PLACEHOLDER = re.compile(_FILLER, re.IGNORECASE)
_PLACEHOLDER_START = re.compile(f"(?={_FILLER})", re.IGNORECASE)
_EDGE = len("placeholder") - 1
# Longer literals are counted from sums kept at every so many characters, longer joined values from every so many parts.
_BLOCK = 1024
_PARTS = 16

# How strongly a word in a name says that its value is a secret.
SENSITIVE_WORDS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "key": 0.6, "api": 0.4, "auth": 0.6, "private": 0.5,
    "access": 0.4, "signing": 0.4, "client": 0.2,
}

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns: assignments, access keys and long hexadecimal numbers."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return found


def name_score(name: str) -> float:
    """From 0 to 1: how likely a name holds a secret, by the words in it."""
    left = 1.0
    for word in _WORDS.findall(name):
        left *= 1 - SENSITIVE_WORDS.get(word.lower(), 0.0)
    return 1 - left


@dataclass(frozen=True, slots=True)
class _Summary:
    """What the score of a literal needs: its characters, both edges, and whether it holds a placeholder."""

    counts: Counter
    head: str
    tail: str
    placeholder: bool

    def __add__(self, other: _Summary) -> _Summary:
        return _Summary(self.counts + other.counts, (self.head + other.head)[:_EDGE], (self.tail + other.tail)[-_EDGE:],
                        self.placeholder or other.placeholder or bool(_PLACEHOLDER.search(self.tail + other.head)))

    def score(self) -> float:
        """From 0 to 1: how much a literal looks like a key or password and not like a word or placeholder."""
        length = self.counts.total()
        if length < 8 or " " in self.counts or self.placeholder:
            return 0.0
        shares = [n / length for n in self.counts.values()]
        entropy = -sum(p * math.log2(p) for p in shares if p)
        classes = sum(any(map(test, self.counts)) for test in (str.islower, str.isupper, str.isdigit)) + (
            not all(map(str.isalnum, self.counts)))
        return min(1.0, entropy / 3.5) * (0.5 if classes < 2 else 1.0)


@dataclass(slots=True, eq=False)
class _Value:
    """A literal's place or the value of a name, and what is joined to it."""

    part: tuple[int, int] | _Value
    rest: _Value | None
    summary: _Summary | None = None
    marked: bool = False


class _Assignments:
    """The values assigned in one text. Values share their parts, so that time and memory follow the text's length."""

    def __init__(self, text: str):
        self.text = text
        self.known: dict[str, _Value] = {}
        self.after: dict[int, _Value | None] = {}  # what is joined to a part, by the part's end
        self.run = 0, 0
        self.sums: list[Counter] = []
        self.placeholders: list[int] = []

    def values(self) -> Iterator[tuple[str, _Value]]:
        """Each name with its value, in the order of the text."""
        for pair in _NAME.finditer(self.text):
            if found := self._part(pair.end()):
                part, end = found
                value = _Value(part, self._joined(end))
                if isinstance(part, _Value) or part[0] < part[1] or self.summary(value).counts:
                    self.known[pair[2]] = value
                    yield pair[2], value

    def _part(self, at: int) -> tuple[tuple[int, int] | _Value, int] | None:
        """The literal or known name at a position, and where it ends."""
        if quoted := _QUOTED.match(self.text, at):
            return quoted.span(quoted.lastindex), quoted.end()
        if variable := _VARIABLE.match(self.text, at):
            end = variable.end()
        else:
            if not self.run[0] <= at < self.run[1]:
                run = _RUN.match(self.text, at)
                if not run:
                    return None
                self.run = run.span()
            end = self.run[1]
        name = _REFERENCE.fullmatch(self.text, at, end)
        constant = self.known.get(name[1]) if name else None
        if constant:
            constant.summary = self.summary(constant)
        return constant or (at, end), end

    def _joined(self, end: int) -> _Value | None:
        """What is joined with ``+`` to the part that ends here; each place is read once."""
        path = []
        while end not in self.after:
            join = _JOIN.match(self.text, end)
            found = self._part(join.end()) if join else None
            if not found:
                self.after[end] = None
                break
            path.append((end, *found))
            end = found[1]
        for i, (start, part, stop) in enumerate(reversed(path), 1):
            value = self.after[start] = _Value(part, self.after[stop])
            if i % _PARTS == 0:
                value.summary = self.summary(value)
        return self.after[path[0][0] if path else end]

    def summary(self, value: _Value | None) -> _Summary:
        parts = []
        while value and not value.summary:
            parts.append(value.part)
            value = value.rest
        total = value.summary if value else _Summary(Counter(), "", "", False)
        for part in reversed(parts):
            total = (part.summary if isinstance(part, _Value) else self._literal(*part)) + total
        return total

    def _literal(self, start: int, end: int) -> _Summary:
        text = self.text
        if end - start <= _BLOCK:
            value = text[start:end]
            return _Summary(Counter(value), value[:_EDGE], value[-_EDGE:], bool(_PLACEHOLDER.search(value)))
        if not self.sums:
            self.sums = list(accumulate((Counter(text[i:i + _BLOCK]) for i in range(0, len(text), _BLOCK)), initial=Counter()))
            self.placeholders = [m.start() for m in _PLACEHOLDER_START.finditer(text)]
        first, last = start // _BLOCK, end // _BLOCK
        counts = (self.sums[last] + Counter(text[last * _BLOCK:end])) - (self.sums[first] + Counter(text[first * _BLOCK:start]))
        at = bisect_left(self.placeholders, start)
        return _Summary(counts, text[start:start + _EDGE], text[end - _EDGE:end],
                        at < len(self.placeholders) and self.placeholders[at] < end)


def secret_literals(text: str, threshold: float) -> set[tuple[int, int]]:
    """Places of the literals that make up the values of sensitive names."""
    assignments, found = _Assignments(text), set()
    for name, value in assignments.values():
        sensitive = name_score(name)
        if sensitive < threshold or sensitive * assignments.summary(value).score() < threshold:
            continue
        left = [value]
        while left:
            part = left.pop()
            while part and not part.marked:
                part.marked = True
                if isinstance(part.part, _Value):
                    left.append(part.part)
                else:
                    found.add(part.part)
                part = part.rest
    return found


def find_secrets(text: str | None, threshold: float = THRESHOLD) -> list[Span]:
    """All spans ``(start, end, kind)`` of a text by start, then by the order of ``KINDS``."""
    if not text:
        return []
    found = base_spans(text)
    if "=" in text or ":" in text:
        added = secret_literals(text, threshold)
        starts = sorted((start, end) for start, end, _ in found)
        reach = [0, *accumulate((end for _, end in starts), max)]  # how far the first n spans go
        found += [(*place, "literal") for place in added if reach[bisect(starts, (place[0], len(text)))] < place[1]]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` of every document; offsets count characters, the end is exclusive.

    Null and empty texts have no spans. Repeated rows and null ids stay as they are; other columns of
    ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            spans = [[{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(text)]
                     for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, _SPANS)], ["id", "spans"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, spans {SPAN_TYPE}")
