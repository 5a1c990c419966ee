"""Near-duplicate documents by SimHash fingerprints, candidates by pigeonring filtering.

A fingerprint has 64 bits; two documents are linked when at most ``max_bits`` of them
differ. The bits form a ring of eight 8-bit segments. If two fingerprints differ in at
most d bits, some segment starts a chain whose first k segments differ in at most
k * d / 8 bits together, for every k from 1 to 8. So the chain's first segments are
equal, and the next few differ in one bit at most, which leaves one half of them equal
too. Those equal bits are the join key: two keys for each of the eight starts. Within a
key the whole chain is checked before the full distance.

NULL and empty texts have the fingerprint zero, linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.llm.graph import connected_components
from receiptwise.llm.shared import documents_of, stored

SEGMENTS = 8
# Fingerprints of one key that a task compares with each other; larger keys are dealt out in pairs of parts.
KEY_PART = 1 << 16
# Shingles whose bits are counted at once, to bound memory for very long texts.
BLOCK = 1 << 14


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        end = min(n, start + BLOCK)
        runs = zip(*(words[start + k : end + k] for k in range(size)), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64, end - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, bits bigint")


def chain_lengths(max_bits: int) -> list[int]:
    """For each number of differing bits from 0 to ``max_bits``, the longest chain prefix allowed no more."""
    return [max(k for k in range(SEGMENTS + 1) if k * max_bits // SEGMENTS <= bits) for bits in range(max_bits + 1)]


def chain_keys(bits: DataFrame, max_bits: int) -> DataFrame:
    """``(key, bits)``: the sixteen join keys of each fingerprint; the low 4 bits number the key's kind."""
    lengths = chain_lengths(max_bits)
    equal, half = 8 * lengths[0], 4 * (lengths[1] - lengths[0])
    keys = []
    for start in range(SEGMENTS):
        ring = F.shiftleft("bits", 8 * start).bitwiseOR(F.shiftrightunsigned("bits", 64 - 8 * start))
        first = F.shiftleft(F.shiftrightunsigned(ring, 64 - equal), half + 4)
        for k in (0, 1):
            part = F.shiftrightunsigned(ring, 64 - equal - half * (k + 1)).bitwiseAND(F.lit((1 << half) - 1))
            keys.append(first.bitwiseOR(F.shiftleft(part, 4)).bitwiseOR(F.lit(2 * start + k)))
    return bits.select(F.explode(F.array(*keys)).alias("key"), "bits")


def _near(found: np.ndarray, one: np.uint64, start: int, max_bits: int) -> np.ndarray:
    """Which fingerprints pass the chain from segment ``start`` and then the full distance to ``one``."""
    differ = found ^ one
    ring = (differ << np.uint64(8 * start)) | (differ >> np.uint64(64 - 8 * start)) if start else differ
    near = np.ones(len(found), bool)
    for most, length in enumerate(chain_lengths(max_bits)):
        if length:
            near &= np.bitwise_count(ring >> np.uint64(64 - 8 * length)) <= most
    return near


def _linked_groups(bits: np.ndarray, start: int, max_bits: int) -> Iterator[np.ndarray]:
    """The groups of fingerprints joined by links, each in the order a breadth-first search meets them."""
    left = bits
    while len(left) > 1:
        queue, left, at = left[:1], left[1:], 0
        while at < len(queue) and len(left):
            near = _near(left, queue[at], start, max_bits)
            if near.any():
                queue = np.concatenate([queue, left[near]])
                left = left[~near]
            at += 1
        if len(queue) > 1:
            yield queue


def links(bits: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join the distinct fingerprints ``bits`` exactly as all pairs within reach would.

    Each key's fingerprints are searched in one sorted pass and every linked group comes
    back as a tree, so a dense group of n costs n links, not n squared.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError("max_bits must lie between 0 and 7")
    if max_bits == 0:
        return bits.selectExpr("bits AS a", "bits AS b").limit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def trees(groups: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            a, b = [], []
            edges = np.flatnonzero(np.any(groups[1:] != groups[:-1], axis=1)) + 1
            starts, ends = np.append(0, edges), np.append(edges, len(found))
            for i in np.flatnonzero(ends - starts > 1):
                start = (int(groups[starts[i], 0]) & 15) >> 1
                for group in _linked_groups(found[starts[i] : ends[i]], start, max_bits):
                    below = np.arange(1, len(group))
                    a.append(group[(below - 1) // 16])
                    b.append(group[below])
            joined = [np.concatenate(x).view(np.int64) if x else np.empty(0, np.int64) for x in (a, b)]
            return pa.record_batch([pa.array(x) for x in joined], ["a", "b"])

        groups, found = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
            groups = np.concatenate([groups, np.stack(columns[:3], axis=1)])
            found = np.concatenate([found, columns[3].view(np.uint64)])
            # The last group may go on in the next batch.
            other = np.flatnonzero(np.any(groups != groups[-1], axis=1)) if len(groups) else []
            if len(other):
                cut = other[-1] + 1
                yield trees(groups[:cut], found[:cut])
                groups, found = groups[cut:], found[cut:]
        if len(found):
            yield trees(groups, found)

    keys = chain_keys(bits, max_bits)
    large = keys.groupBy("key").count().where(F.col("count") > KEY_PART)
    parts = large.select("key", F.ceil(F.col("count") / KEY_PART).alias("parts"))
    count = F.coalesce("parts", F.lit(1))
    dealt = (
        keys.join(parts, "key", "left")
        .select("key", "bits", F.expr("pmod(xxhash64(bits), coalesce(parts, 1))").alias("own"), count.alias("parts"))
        .select("key", "bits", "own", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "bits")
    )
    return dealt.repartition("key", "p", "q").sortWithinPartitions("key", "p", "q").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row: the group of documents it can be linked to.

    ``fingerprint`` is 16 lowercase hex digits, ``component_id`` the smallest ``doc_id`` of
    the group (NULL only if no member has one). Equal fingerprints are compared once,
    however many documents carry them.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    groups = connected_components(links(distinct.select("bits"), max_bits))
    linked = distinct.join(groups.withColumnRenamed("node", "bits"), "bits")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(lowest, "component").select("bits", "component_id")
    named = distinct.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows that share an id count as one document. Rows without an id cannot stand for a group
    and stay as they are.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, three differing bits."""
    return near_duplicates(documents_of(spark, folder), shingle=3, max_bits=3)
