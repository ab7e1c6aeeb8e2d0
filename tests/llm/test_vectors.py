"""Vector search and near-duplicate vectors against brute force, with odd vectors among the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arkivist.llm import embeddings, topk


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 24))
    points = np.repeat(centres, 12, axis=0) + draw.normal(scale=0.25, size=(480, 24))
    points[100:130] = points[99]
    return (points / 4).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [0.0] * 24, [1.0, 0.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, score INT")


def test_top_k_equals_brute_force(table, vectors):
    values = np.vstack([np.floor(256 * vectors.astype(float)), np.zeros(24)])
    ids = np.array([*range(480), 1005])
    expected = set()
    for q in range(0, 480, 10):
        scores = values @ values[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected |= {(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)}
    found = topk.top_k(table, F.col("vec_id").between(0, 479) & (F.col("vec_id") % 10 == 0), block_rows=16)
    assert set(map(tuple, found.collect())) == expected
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0


def test_top_k_is_exact_for_large_components_and_repeated_ids(spark):
    rows = np.random.default_rng(7).uniform(-1e6, 1e6, size=(60, 3)).round()
    ids = [i // 2 for i in range(60)]  # each id stands for two different vectors
    values = [[int(256 * x) for x in row] for row in rows]
    expected = []
    for q in range(60):
        scores = [(-sum(a * b for a, b in zip(values[q], values[i])), ids[i]) for i in range(60) if i != q]
        expected += [(ids[q], rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in zip(ids, rows)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    assert sorted(map(tuple, topk.top_k(table, F.lit(True), block_rows=8).collect())) == sorted(expected)


def test_blocks_of_other_clusters_are_not_sent(spark):
    draw = np.random.default_rng(8)
    points = np.repeat(draw.normal(size=(16, 24)), 64, axis=0) + draw.normal(scale=0.01, size=(1024, 24))
    table = spark.createDataFrame([(i, i, v.tolist(), True) for i, v in enumerate(points)],
                                  "key BIGINT, id BIGINT, vector ARRAY<DOUBLE>, query BOOLEAN")
    blocks = topk.vector_blocks(table, 5, rows=16)
    pairs = blocks.where("length(query_keys) > 0").select("chunk").distinct().count() * blocks.count()
    assert 0 < topk.blocks_to_visit(blocks).count() < pairs / 2


def test_links_and_groups_equal_brute_force(table, vectors, monkeypatch):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(480)
    for _ in range(480):
        group = np.minimum(group, np.where(linked, group[None], 480).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(group[i])) for i in range(480)} | {1000 + i: (0, 1000 + i) for i in range(7)}
    for block in (1024, 32):  # the second cuts buckets into blocks
        monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
        found = {r["id"]: (r["n_links"], r["component"]) for r in embeddings.near_duplicates(table).collect()}
        wrong = [i for i in expected if found[i] != expected[i]]
        assert len(found) == len(expected) and len(wrong) <= 5, wrong
    assert embeddings.near_duplicates(table.limit(0)).count() == 0
