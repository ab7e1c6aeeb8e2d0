"""Rows that every operator must take: null, empty and very long texts, repeats and clashing columns."""

from __future__ import annotations

import pytest

LONG = "lorem ipsum dolor sit amet " * 20_000
# The texts are made up for these tests.
TEXTS = [None, "", " \n ", "one", "The cat sat on the mat.", "The cat sat on the mat.", "Ünï cödé 漢字 <|endoftext|> it's",
         LONG, "a" * 5000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``doc_id, text, source`` with a repeated row, and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}") for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame([*rows, rows[4]], "doc_id BIGINT, text STRING, source STRING")
    return frame.selectExpr("*", "'x' AS id", "1 AS size", "2 AS n", "'y' AS component", "0.5 AS score", "7 AS key").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
