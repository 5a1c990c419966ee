"""Fingerprints estimate the generalised Jaccard similarity of word counts, on rows built here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from receiptwise.llm import fingerprints
from receiptwise.llm.fingerprints import NO_WORDS, SAMPLES, fingerprint_texts


def similarity(one: str, other: str) -> float:
    a, b = Counter(one.split()), Counter(other.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_equals_weighted_similarity(spark):
    rng = random.Random(2)
    pairs = []
    for share in (0.1, 0.3, 0.5, 0.7, 0.9):
        for _ in range(30):
            base = [f"w{int(rng.paretovariate(0.6))}" for _ in range(200)]
            other = [w if rng.random() < share else f"v{int(rng.paretovariate(0.6))}" for w in base]
            pairs.append((" ".join(base), " ".join(other)))
    rows = [(i, side, t) for i, pair in enumerate(pairs) for side, t in enumerate(pair)]
    got = fingerprint_texts(spark.createDataFrame(rows, "pair int, side int, text string"), ["pair", "side"]).collect()
    prints = {(r.pair, r.side): r.fingerprint for r in got}
    errors = []
    for i, (one, other) in enumerate(pairs):
        a, b = prints[i, 0], prints[i, 1]
        agree = sum(a[k : k + 4] == b[k : k + 4] for k in range(0, 4 * SAMPLES, 4)) / SAMPLES
        errors.append(agree - similarity(one, other))
    assert abs(sum(errors) / len(errors)) < 0.015 and max(map(abs, errors)) < 0.25


def test_odd_rows(spark):
    texts = [None, "", " \n", "one", "one", "two one", "one two", "x " * 100_000, "x"]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.text_number: r.fingerprint for r in fingerprint_texts(spark.createDataFrame(rows, "text_number int, text string"), ["text_number"]).collect()}
    assert got[0] == got[1] == got[2] == NO_WORDS and got[3] == got[4] != NO_WORDS and got[5] == got[6]
    assert all(len(f) == 4 * SAMPLES for f in got.values()) and len(got) == len(texts)
    assert fingerprint_texts(spark.createDataFrame([], "id int, text string"), ["id"]).count() == 0


@pytest.mark.parametrize("words", [50, 3_000])
def test_terms_passed_over_are_never_the_smallest(spark, monkeypatch, words):
    rng = random.Random(words)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(words))) for i in range(60)]
    texts = spark.createDataFrame(rows, "id int, text string")
    found = sorted(fingerprint_texts(texts, ["id"]).collect())
    monkeypatch.setattr(fingerprints, "FARTHEST", 1e300)
    assert found == sorted(fingerprint_texts(texts, ["id"]).collect())
