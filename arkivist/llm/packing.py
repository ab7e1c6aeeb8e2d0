"""Packing documents into training sequences of a fixed length.

Each document's ids, followed by an end id, are cut into full sequences and a rest. The rests are
packed by first-fit decreasing within groups of randomly drawn documents: a tournament tree over the
sequences' free space finds the first one with room in O(log n). What space remains is closed by
cutting pieces of the emptiest sequences; a group's last sequence is split into lengths that are
powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.llm.common import text_slices
from arkivist.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
# A group is packed once its documents hold this many tokens; memory per task follows from it.
GROUP_TOKENS = 4 << 20

Piece = tuple[int, int, int]  # document's number in its group, start, length


class FreeSpace:
    """Tournament tree over the free space of sequences: each node holds its subtree's most."""

    def __init__(self, count: int, size: int) -> None:
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [size] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Use ``length`` of the first sequence with that much room; its number."""
        node = 1
        while node < self.leaves:
            node *= 2
            node += self.most[node] < length
        self.most[node] -= length
        found = node - self.leaves
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found


def first_fit_decreasing(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Pieces of at most ``size`` tokens in as few sequences as first-fit decreasing needs."""
    tree, packed = FreeSpace(len(pieces), size), []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = tree.take(piece[2])
        if at == len(packed):
            packed.append([])
        packed[at].append(piece)
    return packed


def close_gaps(packed: list[list[Piece]], size: int) -> list[list[Piece]]:
    """Fill free space with pieces cut from the emptiest sequences; only the last may stay short.

    A short last sequence is split at powers of two.
    """
    used = [sum(p[2] for p in s) for s in packed]
    order = sorted(range(len(packed)), key=lambda i: -used[i])
    packed = [packed[i] for i in order]
    free = [size - used[i] for i in order]
    first, last = 0, len(packed) - 1
    while first < last:
        if not free[first]:
            first += 1
        elif not packed[last]:
            last -= 1
        else:
            doc, start, length = packed[last].pop()
            moved = min(length, free[first])
            packed[first].append((doc, start, moved))
            free[first] -= moved
            free[last] += moved
            if moved < length:
                packed[last].append((doc, start + moved, length - moved))
    full, short = packed[:last], packed[last] if packed else []
    left = sum(p[2] for p in short)
    while left:
        room = part = size if left >= size else 1 << (left.bit_length() - 1)
        full.append([])
        while room:
            doc, start, length = short.pop()
            moved = min(length, room)
            full[-1].append((doc, start, moved))
            room -= moved
            if moved < length:
                short.append((doc, start + moved, length - moved))
        left -= part
    return full


@dataclass
class Group:
    """Documents waiting to be packed together."""

    ids: list = field(default_factory=list)
    tokens: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, doc_id, tokens: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.tokens.append(tokens)
        self.size += len(tokens)

    def sequences(self, size: int) -> list[list[Piece]]:
        whole, rests = [], []
        for doc, tokens in enumerate(self.tokens):
            rest = len(tokens) % size
            whole += [[(doc, start, size)] for start in range(0, len(tokens) - rest, size)]
            if rest:
                rests.append((doc, len(tokens) - rest, rest))
        return whole + close_gaps(first_fit_decreasing(rests, size), size)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
         length: int = SEQUENCE_TOKENS, end_id: int = END_ID, seed: int = 7) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    One row per piece: ``id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens`` (the whole document's, with its end
    id), ``sequence_id`` and ``offset`` in the sequence. Sequences shorter than ``length`` have a
    power of two of tokens. A null or empty text is its end id alone; repeated rows and null ids are packed
    like any other; other columns of ``docs`` are not read. Documents are dealt out by a seeded hash of their rows' places, so
    that copies meet in a sequence only by chance, and a rerun on the same table and partitions gives the same sequences.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    path = tokenizer or default_tokenizer()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dealt = source.withColumn("draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
    dealt = dealt.repartition("draw").sortWithinPartitions("draw").select("id", "text")
    id_type = source.schema["id"].dataType.simpleString()
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(group: Group, first: int, id_kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
        rows, sequences = [], group.sequences(length)
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for doc, start, size in sequence:
                tokens = group.tokens[doc]
                rows.append((group.ids[doc], start, size, tokens[start:start + size].tobytes(), len(tokens),
                             number, offset))
                offset += size
        kinds = [id_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        values = [pa.array(v, kind) for v, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(values, columns), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], "<u4")
        group, number, kind = Group(), TaskContext.get().partitionId() << 40, None
        for part in text_slices(batches, "text"):
            kind = part.schema.field("id").type
            for doc_id, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                group.add(doc_id, np.concatenate([encode(text), end]))
                if group.size >= GROUP_TOKENS:
                    batch, number = packed(group, number, kind)
                    yield batch
                    group = Group()
        if group.ids:
            yield packed(group, number, kind)[0]

    return dealt.mapInArrow(run, f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint")
