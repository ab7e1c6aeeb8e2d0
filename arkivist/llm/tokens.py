"""Token counts and ids of whole texts for a byte-level BPE tokenizer file.

The file's own library defines the ids. Its merges run faster in a rank encoder, which is built
from the same file and gives the same ids; texts with characters outside the Latin blocks, where
the two may know different Unicode versions, and texts that may hold special tokens go through the
library itself. Long texts are cut at places where the tokenizer's split pattern always starts a new part,
whatever stands around them, so no call sees more than a bounded segment.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arkivist.llm.common import text_slices

MAX_TOKENS = 1024
SEGMENT_CHARS = 1 << 16
# The split pattern of byte-level BPE: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# A new part always starts at white space after a word, and at a full-width stop or comma after a letter.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])(?=[\u3001\u3002\uff0c])")
_NEEDS_LIBRARY = re.compile("[^\x00-ɏ‐-‧]|<\\|")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a text at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the file: printable ones for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts into arrays of ids, without added special tokens."""

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path}: not a plain byte-level tokenizer, so its texts can't be cut")
        special = {token["content"] for token in spec["added_tokens"]}
        if not all(token.startswith("<|") for token in special):
            raise ValueError(f"{path}: special tokens must start with <|")
        as_byte = _byte_characters()
        ranks = {bytes(map(as_byte.__getitem__, word)): i
                 for word, i in spec["model"]["vocab"].items() if word not in special}
        self.ranked = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> np.ndarray:
        if _NEEDS_LIBRARY.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.ranked.encode_ordinary(text), "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, "<u4")
        return np.concatenate([self._encode(part) for part in segments(text)])

    def count(self, text: str | None) -> int:
        return sum(len(self._encode(part)) for part in segments(text)) if text else 0


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every document, over its whole text.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows and null ids stay as they are;
    other columns of ``docs`` are not read. Texts come in slices of about equal bytes and only
    their lengths go back. ``tokenizer`` is the path of the file on every worker.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(path).count
        for part in text_slices(batches, "text"):
            texts = part.column("text")
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), size, pa.array(map(count, texts.to_pylist()), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint")
