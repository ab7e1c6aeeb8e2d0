"""Scores, fingerprints, tokens, packing, mixing and toxicity against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arkivist.llm import lm, mixing, packing, simhash, tokens, toxicity
from arkivist.llm.components import connected_components


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(200, 201), (201, 202), (202, 200), (9, 9), (1, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x BIGINT, y BIGINT")).collect()))
    expected = {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 40)} | {201: 200, 202: 200}
    assert {k: v for k, v in found.items() if k != v} == expected
    assert connected_components(spark.createDataFrame([], "x BIGINT, y BIGINT")).count() == 0


def words(text):
    return (text or "").encode().lower().split()


def test_base_score_is_the_exact_unigram_score(odd_docs, no_docs):
    rows = odd_docs.collect()
    counts = Counter(w for r in rows for w in [*words(r["text"]), b"\n"])
    total = sum(counts.values())
    for row in lm.score(odd_docs, odd_docs).collect():
        text = [*words(rows[row["id"]]["text"]), b"\n"]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text)
        assert row["base_score"] == pytest.approx(expected) and row["n_tokens"] == row["n_known"] == len(text)
        assert row["train_tokens"] == total and row["score"] <= 0
    assert lm.score(no_docs, odd_docs).count() == 0
    assert all(r["base_score"] == 0 and r["n_known"] == 0 for r in lm.score(odd_docs, no_docs).collect())


def test_rare_ngrams_count_in_a_large_training_text(spark):
    # 2.4 million tokens of filler; "rare" and the pair "rare pair" come once.
    training = spark.range(8).selectExpr("id AS doc_id", "repeat('filler ', 300000) AS text").unionByName(
        spark.createDataFrame([(8, "rare pair")], "doc_id BIGINT, text STRING"))
    docs = spark.createDataFrame([(0, "rare pair"), (1, "pair rare"), (2, "never met")], "doc_id BIGINT, text STRING")
    scores = {r["id"]: r["score"] for r in lm.score(docs, training).collect()}
    total, types, counts = 8 * 300_001 + 3, 4, {"rare": 1, "pair": 1, "end": 9}

    def log(word, after):
        return math.log10(lm.PAIR_WEIGHT * after + (1 - lm.PAIR_WEIGHT) * (counts.get(word, 0) + 1) / (total + types + 1))

    assert scores[0] == pytest.approx(log("rare", 1 / 9) + log("pair", 1) + log("end", 1), abs=0.1)
    assert scores[1] == pytest.approx(log("pair", 0) + log("rare", 0) + log("end", 0), abs=0.1)
    assert scores[2] == pytest.approx(2 * log("never", 0) + log("end", 0), abs=0.1)


def test_count_filter_reads_counts_back():
    draw = np.random.default_rng(3)
    keys, counts = draw.integers(0, 1 << 62, 5000).astype(np.uint64), draw.integers(4, 5000, 5000)
    read = lm.CountFilter.build(keys, counts, 4).counts(keys)
    assert np.mean(np.abs(np.log(read / counts)) < 0.25) > 0.98
    assert np.mean(lm.CountFilter.build(keys, counts, 4).counts(keys + np.uint64(1)) > 0) < 0.02


def test_fingerprint_is_the_majority_of_spark_hashes(spark):
    text = "The quick  brown fox\njumps over the lazy dog"
    found = [w.decode() for w in words(text)]
    shingles = [(" ".join(found[i:i + 3]),) for i in range(len(found) - 2)]
    hashes = [r[0] % (1 << 64) for r in spark.createDataFrame(shingles, "s STRING").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected and simhash.fingerprint(None) == simhash.fingerprint(b" ") == 0


def test_fingerprint_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.integers(0, 1 << 63, 30)
    prints = sorted({int(c) ^ sum(1 << int(b) for b in draw.integers(0, 63, draw.integers(0, 4))) for c in centres for _ in range(20)})
    table = spark.createDataFrame(list(enumerate(prints)), "id BIGINT, fingerprint BIGINT")
    expected = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2}
    found = {(max(r), min(r)) for r in simhash.link_fingerprints(table).collect()}
    assert found == expected and len(expected) > 100


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    groups = {r["id"]: r["component"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[4] == groups[5] == 4
    kept = simhash.keep_one(odd_docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == odd_docs.columns
    assert simhash.keep_one(no_docs).count() == 0


def test_keep_one_takes_rows_with_null_and_repeated_ids(spark):
    rows = [(None, "red apples fall from old trees"), (None, "seven ships sail over cold seas"), (None, "red apples fall from old trees"),
            (3, "a quiet town sleeps below the hill"), (3, "nobody reads the long manual twice"),
            (4, "a quiet town sleeps below the hill"), (None, "nobody reads the long manual twice")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)


def test_near_duplicates_link_over_rows_without_id(spark, monkeypatch):
    # Made-up fingerprints: the one in the middle is two bits from each of the others, which differ in four.
    prints = spark.createDataFrame([(1, 0b0011), (None, 0), (2, 0b1100)], "id BIGINT, fingerprint BIGINT")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: prints)
    assert {r["component"] for r in simhash.near_duplicates(prints).collect()} == {1}


def test_tokens_equal_the_library(odd_docs, no_docs):
    encoder = tokens.encoder(tokens.default_tokenizer())
    texts = [r["text"] or "" for r in odd_docs.collect()] + ["it's 12,5 \t x\n\n y  ", "'s'll don't", " a", "\x1c b\x85"]
    for text in texts:
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids
        assert encoder.count(text) == len(encoder.encode(text))
    assert "".join(tokens.segments("ab cd ef gh", 4)) == "ab cd ef gh" and len(list(tokens.segments("ab cd ef gh", 4))) > 1
    for text in ("ab \n\n cd\t\t<|endoftext|> x\r\n\r\n  y's ", "漢字、かな。カナ, 12。a"):
        parts = list(tokens.segments(text * 50, 3))
        assert len(parts) > 50 and [i for p in parts for i in encoder.encode(p)] == encoder.library.encode(
            text * 50, add_special_tokens=False).ids
    assert tokens.count_tokens(odd_docs).where("n_tokens = 0").count() == 2 and tokens.count_tokens(no_docs).count() == 0


def test_packing_is_an_exact_round_trip(odd_docs, no_docs):
    rows = packing.pack(odd_docs.distinct(), length=64).collect()
    encoder = tokens.encoder(tokens.default_tokenizer())
    for doc in odd_docs.distinct().collect():
        pieces = sorted((r for r in rows if r["id"] == doc["doc_id"]), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*encoder.encode(doc["text"]).tolist(), 1] and pieces[0]["doc_tokens"] == len(ids)
    sequences: dict = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert all(size <= 64 and size & (size - 1) == 0 for size in sequences.values())
    assert packing.pack(no_docs).count() == 0


def test_first_fit_decreasing_equals_a_linear_search():
    sizes = np.random.default_rng(1).integers(1, 100, 500).tolist()
    packed = packing.first_fit_decreasing([(i, 0, s) for i, s in enumerate(sizes)], 100)
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        at = next((i for i, room in enumerate(free) if room >= size), len(free))
        free[at:at + 1] = [(free[at] if at < len(free) else 100) - size]
    assert [100 - sum(p[2] for p in s) for s in packed] == free


def fill(sizes, weights, share, most):
    """Targets by handing out excess again and again."""
    targets, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def test_source_targets_equal_repeated_resharing(spark):
    sizes = {"a": 900, "b": 10, "c": 0, "d": 500, "e": 40, "f": 3000, "g": 7}
    found = mixing.source_targets(spark.createDataFrame([*sizes.items(), (None, 70)], "source STRING, source_size BIGINT"))
    order = [*sorted(sizes), None]
    expected = fill(sizes | {None: 70}, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(expected)


def test_source_targets_of_many_sources_in_several_ranges(spark):
    sizes = {f"host{i:04}": i * i % 997 for i in range(3000)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = mixing.source_targets(spark.createDataFrame([*sizes.items()], "source STRING, source_size BIGINT")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = fill(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}, 1.5, 2)
    assert {r["source"]: r["target"] for r in found} == pytest.approx(expected)


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', CAST(1 + id % 50 AS INT)) AS text", "CONCAT('s', id % 4) AS source")
    rows = mixing.repetitions(docs).groupBy("source").agg(
        F.sum(F.col("_mix_size") * F.col("_mix_copies")).alias("taken"), F.first("_mix_target").alias("target")).collect()
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.02) for r in rows)
    copies = mixing.repetitions(odd_docs)
    assert copies.count() == odd_docs.count() and copies.where("_mix_copies > 2").count() == 0
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == copies.agg(F.sum("_mix_copies")).first()[0]
    assert mixing.mix(no_docs).count() == 0


def test_toxicity_on_held_out_documents(spark, odd_docs, no_docs):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where("doc_id % 3 > 0"))
    scored = toxicity.score(docs, model).join(labels.where("doc_id % 3 = 0"), F.col("id") == F.col("doc_id")).toPandas()
    marked = scored["score"] >= toxicity.THRESHOLD
    assert scored.loc[marked, "toxic"].mean() > 0.8 and marked[scored["toxic"] == 1].mean() > 0.5
    assert toxicity.score(odd_docs, model).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    untaught = toxicity.fit(odd_docs, labels.limit(0))
    assert toxicity.drop_toxic(odd_docs, untaught).count() == odd_docs.count()
    assert toxicity.score(no_docs, model).count() == 0


def test_postings_are_not_sent_through_the_driver(spark):
    """The fingerprints are few enough to broadcast, their postings are 28 times as many."""
    prints = spark.range(1000).select("id", F.xxhash64("id").alias("fingerprint"))
    plan = simhash.link_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
