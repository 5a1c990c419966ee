"""Filter interactions against plain counting over every order, on rows built here."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

from receiptwise.llm import filter_audit
from receiptwise.llm.filter_audit import FILTERS, failure_masks, filter_interactions

DOCS = "doc_id bigint, text string, source string, mask int"
LABELS = "doc_id bigint, quality int, toxic int"
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text: str, repeated: bool) -> set[str]:
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": repeated,
    }
    return {f for f, fails in tests.items() if fails}


def by_hand(docs: list[tuple], labels: dict) -> dict:
    judged = defaultdict(list)
    for i, text, source, _ in docs:
        repeated = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, *_ in docs)
        judged[source or ""].append((failures(text or "", repeated), *labels.get(i, (None, None))))
    out = {}
    for part, rows in judged.items():
        shapley = defaultdict(int)
        for order in permutations(FILTERS):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def made_rows() -> tuple[list[tuple], dict]:
    rng = random.Random(5)
    texts = [None, "", " \n", "é" * 95 + "ABCDE", "é" * 94 + "ABCDEF", "one\x0btwo", "one two", "x " * 50_000]
    for _ in range(120):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 12) for _ in range(rng.randrange(30, 90))]
        texts.append(" ".join(words) + rng.choice(["", "", " #", " SHOUTING WORDS AT ALL"]))
    docs = [(i, t, rng.choice([None, "", "a", "b"]), 9) for i, t in enumerate(texts)]
    docs += [(200 + i, rng.choice(texts[:40]), "a", 9) for i in range(80)]
    docs += [(None, texts[9], "b", 9), (None, texts[9], "b", 9), docs[10], docs[10], (11, texts[12], "a", 9)]
    return docs, {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 260, 2)}


def test_every_order_equals_plain_counting(spark):
    docs, labels = made_rows()
    masks = failure_masks(spark.createDataFrame(docs, DOCS).repartition(4))
    table = spark.createDataFrame([(i, *values) for i, values in labels.items()], LABELS)
    got = {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in filter_interactions(masks, table).collect()}
    assert got == by_hand(docs, labels)


def test_a_full_bloom_filter_changes_nothing(spark, monkeypatch):
    docs, _ = made_rows()
    table = spark.createDataFrame(docs, DOCS)
    expected = sorted(failure_masks(table).collect(), key=str)
    monkeypatch.setattr(filter_audit, "BLOCK_COUNTERS", 8)
    monkeypatch.setattr(filter_audit, "COUNTERS", [f"pmod(xxhash64(text_hash, {k}), 8)" for k in range(3)])
    monkeypatch.setattr(filter_audit, "MOST_BLOCKS", 1)
    assert sorted(failure_masks(table).collect(), key=str) == expected


def test_empty_tables(spark):
    masks = failure_masks(spark.createDataFrame([], DOCS))
    assert filter_interactions(masks, spark.createDataFrame([], LABELS)).count() == 0
