"""Mixing: the exponent, the text drawn per source and the permutations, on rows built here."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from receiptwise.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, pass string"
SIZES = {"large": 900, "middle": 300, "small": 100}


def rows():
    return [(1_000 * k + i, "word " * 10, source, "clash") for k, (source, n) in enumerate(SIZES.items()) for i in range(n)]


@pytest.mark.parametrize("block_bytes", [24_000_000, 1_000])
def test_draws_follow_the_tempered_shares(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(mixing, "BLOCK_BYTES", block_bytes)
    got = mixing.mix_sources(spark.createDataFrame(rows(), SCHEMA), max_passes=2.5).collect()
    exponent = 1 - math.log(2.5) / math.log(9)
    drawn = Counter(r.source for r in got)
    for source, n in SIZES.items():
        assert abs(drawn[source] - n * (n / 900) ** (exponent - 1)) <= 1
    uses = Counter((r.doc_id, r["pass"]) for r in got)
    assert set(uses.values()) == {1} and len({i for i, _ in uses}) == sum(SIZES.values())
    assert max(Counter(r.doc_id for r in got).values()) == 3


def test_each_pass_has_an_order_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 500)
    orders = defaultdict(list)
    for r in mixing.mix_sources(spark.createDataFrame(rows(), SCHEMA), max_passes=3).where("source = 'small'").collect():
        orders[r["pass"]].append((r.place, r.draw_order, r.doc_id))
    one, two, _ = ([i for *_, i in sorted(orders[k])] for k in (0, 1, 2))
    assert sorted(one) == sorted(two) and one != two


def test_exponent_meets_the_entropy(spark):
    sources = spark.createDataFrame([(s, n) for s, n in SIZES.items()], "source string, bytes bigint")
    exponent = mixing.mixing_exponent(sources, min_entropy=1.4)
    weights = [n**exponent for n in SIZES.values()]
    entropy = -sum(w / sum(weights) * math.log2(w / sum(weights)) for w in weights)
    assert 1.4 <= entropy < 1.4001
    assert mixing.mixing_exponent(sources, min_entropy=2) == 0 and mixing.mixing_exponent(sources, max_passes=100) == 0
    assert mixing.mixing_exponent(sources, min_entropy=0) == 1 and mixing.mixing_exponent(sources, max_passes=1) == 1


def test_text_without_spaces_has_its_size(spark):
    docs = [(i, "\u4e2d\u6587" * 100, "unspaced", None) for i in range(90)] + [(100 + i, "word " * 20, "spaced", None) for i in range(9)]
    got = Counter(r.source for r in mixing.mix_sources(spark.createDataFrame(docs, SCHEMA), max_passes=3).collect())
    assert got["unspaced"] == 90 and abs(got["spaced"] - 27) <= 1


def test_odd_rows(spark):
    odd = [(None, None, None, None), (1, "", "a", None), (1, "", "a", None), (2, "x y", "a", None), (3, "z " * 50_000, None, "")]
    got = Counter(r.doc_id for r in mixing.mix_sources(spark.createDataFrame(odd, SCHEMA), max_passes=1.5).collect())
    assert set(got) == {None, 1, 2, 3} and got[1] % 2 == 0
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), max_passes=2).count() == 0
