"""SimHash groups against brute force over all pairs, on rows built here."""

from __future__ import annotations

import random

import pytest
import xxhash

from receiptwise.llm import simhash

SCHEMA = "doc_id bigint, text string, bits string"


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def slow_components(bits: dict, max_bits: int) -> dict:
    smallest = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= max_bits and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return smallest


def sample_rows() -> list[tuple[int, str | None, str]]:
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one two", "ÉTÉ Été été a", "a\x0bb\x0cc d\te"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 80, 400]))
        for edits in range(6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choices(words, k=40_000)))
    return [(900 - i, t, "clash") for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = sample_rows()
    bits = {i: slow_fingerprint(t) for i, t, _ in rows}
    expected = slow_components(bits, 3)
    got = simhash.near_duplicates(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        assert (r.fingerprint, r.component_id) == (f"{bits[r.doc_id]:016x}", expected[r.doc_id])


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5, 7])
def test_every_link_is_found(spark, max_bits, monkeypatch):
    rng = random.Random(max_bits)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for one in list(bits):
        for flips in range(1, 9):
            bits.add(one ^ sum(1 << k for k in rng.sample(range(64), flips)))
    signed = {b - (1 << 64) if b >> 63 else b: b for b in bits}
    expected = slow_components(signed, max_bits)
    # A small limit makes the large keys of this test take the path that deals them out in parts.
    monkeypatch.setattr(simhash, "KEY_PART", 3)
    table = spark.createDataFrame([(b,) for b in signed], "bits bigint")
    found = simhash.connected_components(simhash.links(table, max_bits)).collect()
    got = {b: b for b in signed} | {r.node: r.component for r in found}
    assert got == expected


def test_long_chain_of_links(spark):
    """Neighbours differ in one bit, the ends in sixty: one group."""
    chain = [(1 << k) - 1 for k in range(61)]
    table = spark.createDataFrame([(b,) for b in chain], "bits bigint")
    found = simhash.connected_components(simhash.links(table, 3)).collect()
    assert {r.node for r in found} == set(chain) and {r.component for r in found} == {0}


def test_ids_missing_and_empty_table(spark):
    rows = [(None, "same words here", ""), (7, "same words here", ""), (None, "quite another text", "")]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 7), (7, 7), (None, None)}
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (2, "a b c d", "y"), (2, "a b c d", "y"), (5, "other words", "x"), (None, "a b c d", "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 5]
