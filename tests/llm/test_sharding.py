"""Shards: nearly equal bytes, gapless slots, nothing lost, on rows built here."""

from __future__ import annotations

from collections import defaultdict

from receiptwise.llm.sharding import shard_documents

SCHEMA = "doc_id bigint, text string, size string, shard string"


def placed(spark, rows, shards, tolerance=0.01):
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA)
    got = shard_documents(docs, shards, tolerance).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return got


def bytes_by_shard(got, shards):
    sums = [0] * shards
    for r in got:
        sums[r.shard] += r.size
    return sums


def test_equal_bytes_with_a_hot_group_of_copies(spark):
    rows = [(i, f"text {i} " * (1 + i % 30)) for i in range(2_000)]
    rows += [(10_000 + i, "one text that a third of the rows hold, é") for i in range(1_000)]
    got = placed(spark, rows, 7)
    sums = bytes_by_shard(got, 7)
    assert max(sums) - min(sums) <= 2 * max(r.size for r in got)


def test_small_groups_stay_whole(spark):
    rows = [(i, f"text {i // 3}") for i in range(3_000)]
    homes = defaultdict(set)
    for r in placed(spark, rows, 4):
        homes[r.text].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_odd_rows(spark):
    rows = [(None, None), (None, "x"), (1, None), (1, ""), (1, ""), (2, "long " * 100_000), (3, "y"), (3, "y")]
    placed(spark, rows, 3)
    placed(spark, [(5, "only one")], 4)
    assert placed(spark, [], 4) == []
