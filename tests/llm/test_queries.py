"""The whole-table queries, column by column, against plain versions over the small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from arkivist.llm import queries
from arkivist.llm.tokens import default_tokenizer

from compare import data_dir
from test_scans import PERSONAL, SECRETS, plain


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def docs(spark, root):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def vectors(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    return {r["vec_id"]: np.array([math.nan if x is None else x for x in r["embedding"] or [math.nan]], float) for r in rows}


def by_id(found, *columns):
    rows = found.collect()
    result = {r[0]: tuple(r[c] for c in columns) for r in rows}
    assert len(result) == len(rows)
    return result


def components(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("query, patterns", [(queries.secret_scan, SECRETS), (queries.personal_data_scan, PERSONAL)])
def test_scans(spark, root, docs, query, patterns):
    kinds = list(patterns)
    found = by_id(query(spark, root), *(f"n_{k}" for k in kinds), "base_sha256", "spans")
    assert found.keys() == docs.keys()
    for doc_id, text in docs.items():
        spans = sorted(plain(text, patterns), key=lambda s: (s[0], kinds.index(s[2])))
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        counts = Counter(s[2] for s in spans)
        assert found[doc_id][:-1] == (*(counts[k] for k in kinds), hashlib.sha256(",".join(listed).encode()).hexdigest())
        assert not Counter(listed) - Counter(found[doc_id][-1].split(","))


def test_source_mix(spark, root, docs):
    sources = {r[0]: r[1] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source").collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in docs.items()}
    total = Counter()
    for i, n in size.items():
        total[sources[i]] += n
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(total.values())
    while True:
        open_ = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * total[s]]
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 2.0 * total[s]
            left -= target[s]
    found, taken = by_id(queries.source_mix(spark, root), "size", "source_size", "target", "taken"), Counter()
    for i, (n, of_source, aim, took) in found.items():
        assert (n, of_source) == (size[i], total[sources[i]]) and math.isclose(aim, target[sources[i]]) and took <= 2 * n
        taken[sources[i]] += took
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 500 for s in order)


def test_language_model(spark, root, docs):
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), None]

    held = {i: crc32(str(i).encode()) % 7 == 2 for i in docs}
    counts = Counter(t for i, text in docs.items() if not held[i] for t in tokens(text))
    n, kinds = counts.total(), len(counts)
    found = by_id(queries.language_model_scores(spark, root), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, text in docs.items():
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in own)
        assert found[i][:4] == (held[i], len(own), sum(counts[t] > 0 for t in own), n) and math.isclose(found[i][4], base, rel_tol=1e-9)
    assert sum(f[5] for f in found.values() if f[0]) > sum(f[4] for f in found.values() if f[0])


def test_simhash_groups(spark, root, docs):
    prints = {}
    for i, text in docs.items():
        words = text.encode().lower().split()
        shingles = [b" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        bits = np.array([[h >> b & 1 for b in range(64)] for h in (xxhash.xxh64_intdigest(s, 42) for s in shingles)], int).reshape(-1, 64)
        prints[i] = sum(1 << b for b in range(64) if 2 * bits[:, b].sum() > len(shingles))
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    links = [(ids[a], ids[b]) for a, v in enumerate(values) for b in np.flatnonzero(np.bitwise_count(values ^ v) <= 2) if a < b]
    group = components(links, ids)
    assert by_id(queries.simhash_groups(spark, root), "fingerprint", "component_id") == {i: (f"{prints[i]:016x}", group[i]) for i in ids}


def test_token_counts_and_packed_ids(spark, root, docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in docs.items()}
    assert by_id(queries.token_counts(spark, root), "n_bytes", "n_tokens", "over_limit") == {
        i: (len(t.encode()), len(ids[i]) - 1, len(ids[i]) - 1 > 1024) for i, t in docs.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, root).collect():
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_crc32"] == crc32(np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4").tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts, whole in [(p, len(ids[i])) for i, p in pieces.items()] + [(p, None) for p in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == whole if whole else end <= 2048
    assert pieces.keys() == docs.keys()


def test_toxicity(spark, root, docs):
    found = by_id(queries.toxicity_scores(spark, root), "held_out", "score", "predicted")
    assert found.keys() == docs.keys()
    assert all(h == (crc32(str(i).encode()) % 4 == 2) and 0 <= s <= 1 and p == int(s >= 0.3) for i, (h, s, p) in found.items())


def test_vector_search(spark, root, vectors):
    whole = {i: np.floor(256 * v).astype(np.int64) for i, v in vectors.items() if np.isfinite(v).all()}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, queries.vector_search(spark, root).select("query_id", "rank", "vec_id", "score").collect())) == sorted(expected)


def test_vector_groups(spark, root, vectors):
    usable = {i: v / np.linalg.norm(v) for i, v in vectors.items() if np.isfinite(v).all() and np.linalg.norm(v)}
    links = [(a, b) for a in usable for b in usable if a < b and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.9]
    group, n = components(links, vectors), Counter(i for link in links for i in link)
    assert by_id(queries.vector_groups(spark, root), "n_links", "component_id", "kept") == {i: (n[i], group[i], group[i] == i) for i in vectors}


def test_copies_of_a_document_share_sequences_only_by_chance(spark):
    from arkivist.llm import packing

    texts = spark.range(400).selectExpr("id % 200 AS doc_id", "repeat(concat('word ', id % 200, ' '), 60) AS text")
    pieces = packing.pack(texts).select("id", "start", "sequence_id").collect()
    together = Counter((r["id"], r["start"], r["sequence_id"]) for r in pieces)
    assert sum(n > 1 for n in together.values()) < 40
