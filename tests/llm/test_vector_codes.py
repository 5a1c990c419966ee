"""Vector codes against plain integer arithmetic, on vectors built here."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from receiptwise.llm.vector_codes import Codebooks, by_sign_changes, coefficients, compress_vectors, hadamard, nearest, with_label_errors

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string"


def by_hand(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Codes and errors by id, and the codebooks, with Python's integers and a full search."""
    usable = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    longest = max(len(v) for _, v in usable)
    width = -(-longest // parts)
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (parts * width - len(v)) for i, v in usable}
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    find = lambda p, part: min((distance(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[find(p, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k], strict=True)] if k in members else e for k, e in enumerate(books[p])]
    found = {i: [find(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize(("length", "parts", "scale"), [(12, 4, 1.0), (10, 4, 0.02), (7, 2, 1e6), (3, 3, 1.0)])
def test_codes_equal_a_full_search(spark, length, parts, scale):
    rng = random.Random(length)
    rows = [(i, [rng.gauss(0, scale) for _ in range(length)], i % 3, "own") for i in range(150)]
    rows += [(150, rows[3][1], None, None), (151, rows[3][1][:1], None, None), (152, [], 1, None)]
    rows += [(-1, None, 0, None), (-2, [1.0, None], 0, None), (-3, [math.nan], 0, None), (-4, [math.inf] * length, 0, None)]
    expected, books = by_hand(rows, parts, 16, 2)
    coded, found_books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts, 16)
    got = with_label_errors(coded).collect()
    assert found_books.entries.tolist() == books
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(expected)
    totals = defaultdict(int)
    for r in got:
        totals[r.label] += r.error
    assert all(r.label_error == totals[r.label] for r in got)


def test_transform_scales_distances_and_sorts_by_sign_changes():
    patterns = hadamard(np.eye(8, dtype=np.int64))[by_sign_changes(8)]
    assert np.count_nonzero(np.diff(patterns), axis=1).tolist() == list(range(8))
    a, b = np.arange(5), np.array([3, -1, 0, 7, 2])
    assert ((coefficients(a) - coefficients(b)) ** 2).sum() == 8 * ((a - b) ** 2).sum()


def test_ties_go_to_the_lower_index():
    entries = coefficients(np.array([[9, 9, 9], [1, 0, 0], [-1, 0, 0], [1, 0, 0]]))
    codes, distances = nearest(coefficients(np.array([[0, 0, 0], [9, 9, 9], [1, 0, 0]])), entries)
    assert codes.tolist() == [1, 0, 1] and distances.tolist() == [1, 0, 0]


def test_far_vectors_and_repeated_ids(spark):
    rows = [(1, [1e300, 0.0], 0, None), (1, [-1e300, 0.0], 0, None), (2, [0.0, 0.0], 0, None), (None, [0.5, 0.5], 0, None)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=1, rounds=0)
    got = [(r.vec_id, r.code, r.error) for r in coded.collect()]
    assert books.entries.ravel().tolist() == [-(1 << 31), 0]
    assert sorted(got, key=str) == [(1, "0000", 0), (1, "0000", (1 << 63) - 1), (2, "0000", 1 << 62), (None, "0000", (2**31 + 128) ** 2 + 128**2)]


def test_no_usable_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 0, None)], SCHEMA))
    assert coded.count() == 0 and books.digest == Codebooks(np.zeros((16, 0, 1), np.int64)).digest
    assert with_label_errors(coded).count() == 0
