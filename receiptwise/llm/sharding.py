"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id, so equal
texts are neighbours and any order in the input is gone. The splitters between shards
are found by counting: each pass sums the exact bytes below evenly spaced probe keys
and narrows in on every splitter that no probe has met closely enough. Only then are
the documents exchanged, once, and written as one folder per shard.

A group of equal texts is cut only where leaving it whole would miss the tolerance.
NULL texts have no bytes; every document counts one byte more, for its separator.
Rows equal in text and id share a key and cannot be parted.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptwise.functions.joins import stored_side
from receiptwise.llm.shared import documents_of, packed, stored, unpacked, whole_text
from receiptwise.session import work_folder

# A key is two numbers of 60 bits, the text's and the id's; each pass reads 12 bits more of it.
KEY_BITS, DIGIT_BITS = 60, 12
DIGITS = 2 * KEY_BITS // DIGIT_BITS
PROBES = 1 << DIGIT_BITS
FILE_BYTES = 256 << 20


class Search(NamedTuple):
    """Where a splitter must lie: all keys starting with ``prefix``, with ``below`` bytes under them."""

    target: float
    prefix: tuple[int, ...]
    below: int


def _key(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def _digit(place: int) -> Column:
    name, place = ("text_key", place) if place < DIGITS // 2 else ("id_key", place - DIGITS // 2)
    return F.shiftrightunsigned(name, KEY_BITS - DIGIT_BITS * (place + 1)).bitwiseAND(F.lit(PROBES - 1)).cast("int")


def _bound(prefix: tuple[int, ...], next_digit: int) -> tuple[int, int]:
    """The lowest key at or above ``prefix`` followed by ``next_digit``."""
    number = 0
    for digit in prefix:
        number = number * PROBES + digit
    number = (number * PROBES + next_digit) << DIGIT_BITS * (DIGITS - len(prefix) - 1)
    return divmod(number, 1 << KEY_BITS)


def splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The lowest key of every shard but the first, from ``(text_key, id_key, size)``.

    ``tolerance`` is the accepted error of each splitter as a share of a shard's bytes.
    A pass collects at most one row per probe and open splitter.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    allowed = tolerance * total / shards
    open_searches = [Search(total * k / shards, (), 0) for k in range(1, shards)]
    found: list[tuple[int, int]] = []
    for place in range(DIGITS):
        prefixes = sorted({s.prefix for s in open_searches})
        if not prefixes:
            break
        inside = F.lit(None).cast("int")
        for i, prefix in enumerate(prefixes):
            same = F.lit(True)
            for k, digit in enumerate(prefix):
                same = same & (_digit(k) == digit)
            inside = F.when(same, F.lit(i)).otherwise(inside)
        counted = (
            sizes.select(inside.alias("prefix"), _digit(place).alias("digit"), "size")
            .where("prefix IS NOT NULL")
            .groupBy("prefix", "digit")
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        still_open = []
        for i, prefix in enumerate(prefixes):
            bins = sorted((r.digit, r.bytes) for r in counted if r.prefix == i)
            sums = list(accumulate(b for _, b in bins))
            for search in (s for s in open_searches if s.prefix == prefix):
                at = min(bisect_left(sums, search.target - search.below), len(bins) - 1)
                if at < 0:  # an empty table
                    found.append(_bound(prefix, 0))
                    continue
                digit, upper = bins[at][0], search.below + sums[at]
                lower = upper - bins[at][1]
                low_error, high_error = abs(search.target - lower), abs(upper - search.target)
                if min(low_error, high_error) <= allowed or place == DIGITS - 1:
                    found.append(_bound(prefix, digit if low_error <= high_error else digit + 1))
                else:
                    still_open.append(Search(search.target, (*prefix, digit), lower))
        open_searches = still_open
    return sorted(found)


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.01) -> DataFrame:
    """The documents with ``size``, ``shard`` and ``slot``, read back from the written shards.

    ``slot`` numbers the documents of a shard from 0 without gaps, in the order of its
    files. Each shard is a folder ``shard=<n>`` of Parquet files of about ``FILE_BYTES``.
    """
    spark = docs.sparkSession
    size = (F.octet_length(whole_text("row.text")) + 1).cast("bigint")
    keyed = packed(docs).select(
        "row",
        size.alias("size"),
        _key(whole_text("row.text")).alias("text_key"),
        _key(F.col("row.doc_id")).alias("id_key"),
    )
    sizes = stored(keyed.select("text_key", "id_key", "size"), "shard_sizes")
    shard = F.lit(0)
    for text_key, id_key in splitters(sizes, shards, tolerance):
        above = (F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("id_key") >= id_key))
        shard = shard + above.cast("int")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    files = max(1, round(total / shards / FILE_BYTES))
    folder = work_folder(spark, "shards")
    placed = keyed.select("row", "size", shard.alias("shard"), (F.col("id_key") % files).alias("file"))
    exchanged = placed.repartition(shards * files, "shard", "file").drop("file")
    exchanged.write.partitionBy("shard").parquet(folder)

    written = spark.read.schema(exchanged.schema).parquet(folder).select(
        "*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row_index")
    )
    before = Window.partitionBy("shard").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        written.groupBy("shard", "path")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    )
    # One row per file: the texts stay where they were read.
    numbered = written.join(stored_side(offsets), "path").withColumn("slot", F.col("first_slot") + F.col("row_index"))
    return unpacked(numbered, ["size", "shard", "slot"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes: where every document went."""
    docs = documents_of(spark, folder).select("doc_id", "text")
    return shard_documents(docs, shards=16).select(
        "doc_id",
        "size",
        F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
