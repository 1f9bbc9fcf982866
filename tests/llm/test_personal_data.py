"""Personal data against plain patterns, exact sums and held-out labels; all of it is made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np

from pdulens.llm.personal_data import (KINDS, SkipChainField, beliefs, find_personal_data, fit_field, joined, passes_luhn,
                                       pattern_spans, telling_words, word_labels)

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
DOCS = "doc_id long, text string, spans string, n_ip string"


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if ((kind == "ip" and max(map(int, m[0].split("."))) > 255) or (kind == "phone" and not 8 <= len(digits) <= 15)
                    or (kind == "card" and not (16 <= len(digits) <= 19 and passes_luhn(digits)))):
                continue
            out.append((KINDS.index(kind), *m.span()))
    return out


def card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if passes_luhn(digits + d))


def text_with_data(rng):
    """Some words with a few invented personal data and harmless numbers among them."""
    data = [lambda: f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}", lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
            lambda: f"name{rng.randint(1, 99)}@mail.example.com", lambda: card(rng), lambda: str(rng.randint(1, 2030)),
            lambda: f"{rng.randint(1, 99)}%"]
    words = [rng.choice(["one", "two", "way", "über"]) for _ in range(30)]
    for _ in range(rng.randint(0, 4)):
        words.insert(rng.randrange(30), rng.choice(data)())
    return " ".join(words)


def test_patterns_equal_plain_ones():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choice("01234567890123456789aé_@@..-- +()%") for _ in range(rng.randint(0, 40)))
        assert pattern_spans(text) == plain_spans(text), text


def test_time_grows_with_length_only():
    for text in ("1" * 300_000, "1." * 300_000, "a" * 300_000 + "@", "@" * 300_000, "a@" * 200_000, "+1 " * 200_000, "+1" + " " * 300_000, "1-" * 200_000):
        pattern_spans(text)
        telling_words(text)


def test_messages_give_exact_sums_without_loops():
    rng = np.random.default_rng(2)
    own, chain, agree = rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), rng.normal(size=(3, 3))
    links = [(np.array([0, 1, 3]), np.array([1, 2, 4]), chain), (np.array([1]), np.array([4]), agree)]
    want = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        weight = np.exp(sum(own[i, y] for i, y in enumerate(labels)) + sum(m[labels[i], labels[j]] for a, b, m in links for i, j in zip(a, b, strict=True)))
        want[np.arange(6), labels] += weight
    assert np.allclose(beliefs(own, links, rounds=100), want / want.sum(axis=1, keepdims=True), atol=1e-3)


def test_field_agrees_with_patterns_on_texts_it_has_not_seen():
    rng = random.Random(3)
    texts = [text_with_data(rng) for _ in range(600)]
    words, labels = [telling_words(t) for t in texts], []
    for t, w in zip(texts, words, strict=True):
        labels.append(word_labels(w.spans, pattern_spans(t)))
    field = SkipChainField().fit(joined(words[:400]), np.concatenate(labels[:400]))
    guess, truth = field.probabilities(joined(words[400:])).argmax(axis=1), np.concatenate(labels[400:])
    assert (guess == truth).mean() > 0.97


def test_repeated_data_is_found_where_patterns_fail(spark):
    rng = random.Random(4)
    texts = [text_with_data(rng) for _ in range(300)]
    repeated = "call +1 (766) 555-2373 in the morning, or at night (766) 555-2373 or 555-2373. In 2024 jo.doe@mail.example.com was jo.doe@mail, 12 times"
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate([*texts, repeated, "555-2373 and jo.doe@mail"])], DOCS)
    got = {r.doc_id: r for r in find_personal_data(docs, fit_field(docs)).collect()}
    found = [(k, repeated[int(a):int(b)]) for k, a, b in (s.split(":") for s in got[300].spans.split(","))]
    assert found == [("email", "jo.doe@mail.example.com"), ("email", "jo.doe@mail"), ("phone", "+1 (766) 555-2373"),
                     ("phone", "(766) 555-2373"), ("phone", "555-2373")]
    assert (got[300].n_email, got[300].n_ip, got[300].n_card, got[300].n_phone) == (1, 0, 0, 1)
    for i, text in enumerate(texts):
        base = [f"{KINDS[k]}:{a}:{b}" for k, a, b in plain_spans(text)]
        assert got[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest() and set(base) <= set(filter(None, got[i].spans.split(",")))


def test_odd_documents(spark):
    texts = [None, "", " \n", "é" * 5000, "1 " * 30_000, "x\x00 1.2.3.4 \U0001F600 +1 555 555 5555", "1.2.3.4", "1.2.3.4"]
    docs = spark.createDataFrame([(i // 2, t, "own", "own") for i, t in enumerate(texts)] + [(None, "a@b.c", None, None)], DOCS)
    rows = find_personal_data(docs, fit_field(docs), words_at_once=2).collect()
    assert len(rows) == 9 and sum(r.n_ip for r in rows) == 3 and sum(r.n_phone for r in rows) == 1 and sum(r.n_email for r in rows) == 1
    assert "phone:13:28" in [r.spans for r in rows if r.doc_id == 2 and r.n_phone][0]
    assert find_personal_data(docs.limit(0), fit_field(docs.limit(0))).collect() == []
