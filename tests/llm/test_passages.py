"""Spelling variants, ranked search and repeated passages against brute force on small texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from arkivist.llm import ranking, spelling, substrings


def one_off(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


@pytest.mark.parametrize("index_words", [40, 50_000])
def test_variants_equal_all_pairs(spark, index_words):
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(400)} | {"a" * 300, "a" * 299, "漢字かな", "漢字かなx"}
    counts = {w: draw.randint(1, 9) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word STRING, n BIGINT")
    near = {w: [v for v in words if one_off(w, v)] for w in words}
    found = spelling.near_words(table, index_words).collect()
    assert sorted(map(tuple, found)) == sorted((w, v, counts[v]) for w in words for v in near[w])
    if index_words > 40:
        best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in words}
        form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
        rows = spelling.variant_forms(table).collect()
        assert len(rows) == len(words)
        for row in rows:
            root = row["word"]
            while form[root]:
                root = form[root]
            assert (row["form"], row["root"], row["n_near"]) == (form[row["word"]], root, len(near[row["word"]]))


def test_words_are_counted_over_odd_texts(spark, odd_docs, no_docs):
    found = {r["word"]: r["n"] for r in spelling.count_words(odd_docs).collect()}
    pattern = re.compile("[A-Za-zÀ-ÿ]+")
    plain = Counter(w.lower() for r in odd_docs.collect() for w in pattern.findall(r["text"] or "") if w.isascii())
    assert {w: n for w, n in found.items() if w.isascii()} == {w: n for w, n in plain.items() if len(w) >= 5 and n >= 3}
    assert spelling.variant_forms(spelling.count_words(no_docs)).count() == 0


def plain_ranking(docs, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    held = [(i, terms(text)) for i, text in docs]
    documents, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, counts in held:
            m = 50 + 50 * counts.total() * documents // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("one_pass", [True, False])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, one_pass):
    monkeypatch.setattr(ranking, "LEAF_DOCUMENTS", 4)
    if not one_pass:
        monkeypatch.setattr(ranking, "PASS_CHARACTERS", 50)
    draw = random.Random(5)
    words = [f"w{int(draw.expovariate(0.1))}" for _ in range(300)] + ["É", "the", "The", "漢字"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(250)]
    docs = list(enumerate([*texts, texts[3], None, "", "w1 " * 5000])) + [(None, texts[5])]
    items = [(i, "-".join(draw.choices(words, k=6))) for i in range(12)] + [(90, None), (91, "?"), (None, "w1 w2"), (92, "nowhere")]
    found = ranking.rank_documents(spark.createDataFrame(docs, "doc_id BIGINT, text STRING").repartition(3),
                                   spark.createDataFrame(items, "item_id BIGINT, text STRING"), k=7)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, [i for i in items if i[1]], 7)


def test_ranking_of_odd_and_no_documents(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "the cat")], "item_id INT, text STRING")
    assert [r["id"] for r in ranking.rank_documents(odd_docs, items).orderBy("rank").collect()][:3] == [4, 4, 5]
    assert ranking.rank_documents(no_docs, items).count() == ranking.rank_documents(odd_docs, items.limit(0)).count() == 0


def plain_removal(docs, window):
    seen, found = set(), {}
    for i, text in sorted(docs):
        words, gone = (text or "").split(), set()
        for start in range(len(words) - window + 1):
            run = tuple(words[start:start + window])
            if run in seen:
                gone.update(range(start, start + window))
            seen.add(run)
        found[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    return found


@pytest.mark.parametrize("slice_bytes", [300, 4 << 20])
def test_repeated_passages_are_removed_but_for_the_first(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(substrings.text_slices, "__defaults__", (slice_bytes,))
    draw = random.Random(6)
    passages = [[draw.choice("abcdefgh") for _ in range(draw.randint(3, 30))] for _ in range(12)]
    texts = [" ".join(w for p in draw.choices(passages, k=draw.randint(0, 5)) for w in [*p, draw.choice("xyz")]) for _ in range(120)]
    docs = list(enumerate([*texts, *texts[:5], None, "", "a", "a " * 200]))
    table = spark.createDataFrame(docs, "doc_id BIGINT, text STRING").repartition(4)
    found = {r["id"]: tuple(r)[1:] for r in substrings.drop_repeats(table, window=9, seed=3).collect()}
    assert found == plain_removal(docs, 9)


def test_repeats_in_odd_documents(spark, odd_docs, no_docs):
    found = [r for r in substrings.drop_repeats(odd_docs).collect()]
    assert len(found) == odd_docs.count() and substrings.drop_repeats(no_docs).count() == 0
    assert all(r["n_removed"] == 0 for r in found if r["n_words"] < 20)
    nameless = spark.createDataFrame([(None, "a b " * 15), (None, "a b " * 15), (1, "a b " * 15)], "doc_id BIGINT, text STRING")
    assert sorted(r["n_removed"] for r in substrings.drop_repeats(nameless).collect()) == [28, 28, 30]
