"""Secrets and personal data against the plain patterns, and what the methods add to them."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np

from arkivist.llm import pii, secrets


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    reverse = [int(d) for d in number[::-1]]
    return (sum(reverse[::2]) + sum(sum(divmod(2 * d, 10)) for d in reverse[1::2])) % 10 == 0


SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}
PERSONAL = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits(m[0])) <= 15),
}


def plain(text, patterns):
    return sorted((m.start(), m.end(), kind) for kind, (pattern, holds) in patterns.items()
                  for m in pattern.finditer(text) if holds(m))


def test_patterns_equal_plain_search_on_random_texts():
    # Made-up pieces of credentials and personal data, joined at random.
    pieces = [*"abf0129 .-+@()=:'\"", "password", "token=", "toKen=", "api_key", "AKIA", "ABCDEFGHIJKLMNOPQ", "+1 ", "ſecret=",
              "4111 1111 1111 1111", "a@b.c", "10.0.0.1", "é", "\n", "deadbeefdeadbeef"]
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 25)))
        assert sorted(secrets.base_spans(text)) == plain(text, SECRETS), text
        assert sorted(pii.base_spans(text)) == plain(text, PERSONAL), text


def test_literals_of_sensitive_names_are_found_through_constants():
    # Made-up credentials.
    text = 'db_pwd = "Xk29!fQz77a"\nbase = "qT8s-"\nauthSecret = base + "Zp41mmQ0x9"\ntitle = "Xk29!fQz77b"\npwd: changeme123'
    assert [text[a:b] for a, b, _ in secrets.find_secrets(text)] == ["Xk29!fQz77a", "qT8s-", "Zp41mmQ0x9"]


def test_literals_of_any_length_and_number_are_found():
    # Made-up keys.
    draw = random.Random(4)
    key = "".join(draw.choices("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789/", k=9000))
    pieces = ["".join(draw.choices("ABCDEFGHabcdefgh0123456789", k=12)) for _ in range(200)]
    for value in (key, "+".join(pieces)):
        text = f"PRIVATE_KEY={value} end"
        spans = secrets.secret_literals(text, secrets.THRESHOLD)
        assert sorted(text[a:b] for a, b in spans) == sorted(value.split("+"))
    doubled = 'k0 = "Xk29!fQz77a"\n' + "".join(f"k{i + 1} = k{i} + k{i}\n" for i in range(2000)) + "password = k2000"
    assert (6, 17) in secrets.secret_literals(doubled, secrets.THRESHOLD)


def test_long_lines_of_assignments_take_linear_time():
    # Made-up credentials at the end of one very long line each.
    for filler in ("a=b&" * 200_000, "key=x=" * 2_000, "pwd=Xk29!fQz77a;" * 20_000,
                   "key=x=" * 20_000, "key=x+" * 20_000):
        text = filler + " auth_key=Zp41mmQ0x9"
        found = secrets.find_secrets(text)
        assert text[slice(*found[-1][:2])] == "Zp41mmQ0x9"


def test_repeated_number_takes_the_label_of_its_full_form():
    # Made-up phone numbers and texts.
    def example(i):
        text = f"call +1 (487) 555-{7200 + i} again +1 (487) 555-{7200 + i} or (487) 555-{7200 + i} in {i} days, room {i}4, by a{i}@mail.example"
        return pii.graph(text, pii.base_spans(text))

    tokens = np.vstack([pii.patterns(example(i)) for i in range(200)])
    model = pii._learn(*np.unique(tokens, axis=0, return_counts=True))
    assert model.near[4, 4] > 0 and model.alike > 0
    text = "ring +1 (212) 555-0187 today or (212) 555-0187 in 3 weeks"
    assert [(text[a:b], kind, added) for a, b, kind, added in pii.find_personal_data(text, model)] == [
        ("+1 (212) 555-0187", "phone", False), ("(212) 555-0187", "phone", True)]
    assert pii.masked(text, model) == "ring [phone] today or [phone] in 3 weeks"
    assert pii.masked(None, model) is None


def test_odd_rows(odd_docs, no_docs):
    assert secrets.scan_secrets(odd_docs).where("size(spans) > 0").count() == 1  # 5,000 times a
    model = pii.fit(odd_docs)
    assert pii.scan_personal_data(odd_docs, model).where("size(spans) > 0").count() == 0
    assert sorted(pii.mask_personal_data(odd_docs, model).collect(), key=str) == sorted(odd_docs.collect(), key=str)
    assert secrets.scan_secrets(no_docs).count() == pii.scan_personal_data(no_docs, pii.fit(no_docs)).count() == 0


def test_message_passing_is_exact_on_a_chain():
    """On a graph without loops the posterior equals the sum over all labelings."""
    draw = np.random.default_rng(3)
    tokens, kinds = 4, len(pii.KINDS) + 1
    width = len(pii._features("0", "0"))
    model = pii.Field(draw.normal(size=(width, kinds)), draw.normal(size=(kinds, kinds)), 0.7)
    doc = pii.Graph([], draw.integers(0, 2, (tokens, width)).astype(float), np.array([0, 0, 2, 0]), np.array([[0, 1], [1, 2]]), np.array([[0, 3]]))
    own, exact = doc.features @ model.unary, np.zeros((tokens, kinds))
    for labels in product(range(kinds), repeat=tokens):
        if labels[2] == 2:
            score = sum(own[i, y] for i, y in enumerate(labels)) + sum(model.near[labels[a], labels[b]] for a, b in doc.near)
            score += sum(model.alike * (labels[a] == labels[b]) for a, b in doc.alike)
            exact[range(tokens), labels] += np.exp(score)
    assert np.allclose(model.posterior(doc, rounds=80), exact / exact.sum(axis=1, keepdims=True), atol=1e-6)


def test_learning_draws_a_bounded_number_of_rows_whatever_their_ids(spark, monkeypatch):
    # A made-up number in every text, and no ids at all.
    docs = spark.createDataFrame([(None, f"call +1 555 0100 {i % 7:03}") for i in range(4000)], "doc_id BIGINT, text STRING")
    seen = []
    monkeypatch.setattr(pii, "_learn", lambda tokens, counts: seen.append(counts.sum()))
    pii.fit(docs, most=100)
    assert 0 < seen[0] <= 200 * 5
