"""Mixing sources by temperature: how often each document is used.

Each source's share of the corpus's text, in UTF-8 bytes, is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised. The exponent is the flattest one
that repeats no source more than ``max_passes`` times, or the largest one that reaches a
wanted entropy. The least repeated source is used once in full, so no document is lost.

Every source is then used in passes. A pass is a permutation of blocks of documents; the
last one stops when the source's bytes are spent. Documents fall into blocks by a hash of
id and text, so a block has a bounded size however large its source is.

Documents without a source form a source of their own. Rows equal in id and text are
drawn together. Documents without text cost nothing and are drawn with their block.

Bytes follow the number of tokens in every language, also in those that put no spaces
between words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptwise.llm.shared import documents_of, packed, stored, unpacked, whole_text

BLOCK_BYTES = 24_000_000
# Exponents tried at once: each pass over the sources does the work of four bisection steps.
PROBES = 15
PRECISION = 1e-6


def _order() -> Column:
    """A document's place in the order of draws: equal for equal documents, random otherwise."""
    return F.xxhash64(F.lit("mix"), F.col("row.doc_id"), F.col("row.text"))


def mixing_exponent(sources: DataFrame, max_passes: float | None = None, min_entropy: float | None = None) -> float:
    """Bisect the exponent over ``(source, bytes)``.

    With ``max_passes``: the smallest exponent whose most repeated source stays within the
    limit. With ``min_entropy`` (bits): the largest exponent whose mixture is that even, or 0
    if none is. Both measures fall as the exponent rises.
    """
    if (max_passes is None) == (min_entropy is None):
        raise ValueError("name either max_passes or min_entropy")
    used = sources.where("bytes > 0")
    low, high = 0.0, 1.0
    largest = used.agg(F.max("bytes")).first()[0]
    if largest is None:
        return 1.0

    def measures(exponents: list[float]) -> list[float]:
        share = F.col("bytes") / F.lit(largest)
        if max_passes is not None:
            return list(used.agg(*[F.max(F.pow(share, F.lit(a - 1))) for a in exponents]).first())
        sums = []
        for a in exponents:
            weight = F.pow(share, F.lit(a))
            sums += [F.sum(weight), F.sum(weight * F.log2(weight))]
        row = used.agg(*sums).first()
        return [math.log2(w) - wl / w for w, wl in zip(row[::2], row[1::2], strict=True)]

    limit = max_passes if max_passes is not None else min_entropy
    at_ends = measures([low, high])
    if at_ends[0] <= limit:
        return low
    if at_ends[1] > limit:
        return high
    while high - low > PRECISION:
        tried = [low + (high - low) * k / (PROBES + 1) for k in range(1, PROBES + 1)]
        above = sum(m > limit for m in measures(tried))
        ends = [low, *tried, high]
        low, high = ends[above], ends[above + 1]
    return high if max_passes is not None else low


def _place(number: Column) -> Column:
    """Where pass ``number`` of a source puts a document's block: another permutation for each pass.

    A source has 2 ** ``block_bits`` blocks; an odd factor and a shift permute their numbers.
    """
    block = F.expr("shiftrightunsigned(shiftrightunsigned(`order`, 1), 63 - block_bits)")
    factor = F.xxhash64(number).bitwiseAND(F.lit(0xFFFFE)) + 1
    blocks = F.expr("shiftleft(1L, block_bits)")
    return F.pmod(block * factor + F.xxhash64(number, F.lit("shift")).bitwiseAND(F.lit(0xFFFFFFFF)), blocks)


def draw_plan(sizes: DataFrame, sources: DataFrame, exponent: float) -> DataFrame:
    """One row per source: its full passes and where its last, partial pass ends.

    ``sizes`` holds ``(source_key, order, bytes)`` of every document. The last pass takes whole
    blocks in its permutation, then the documents of one more block up to ``cut_order``, so that
    the source's bytes come within one document of its budget.
    """
    largest = sources.agg(F.max("bytes")).first()[0] or 1
    passes = F.when(F.col("bytes") > 0, F.pow(F.col("bytes") / F.lit(largest), F.lit(exponent - 1))).otherwise(1.0)
    plan = sources.select(
        "source_key",
        # The rounding keeps a whole number of passes whole.
        F.floor(F.round(passes, 9)).alias("full"),
        ((F.round(passes, 9) % 1) * F.col("bytes")).alias("budget"),
        F.greatest(F.lit(0), F.ceil(F.log2(F.greatest("bytes", F.lit(1)) / BLOCK_BYTES))).cast("int").alias("block_bits"),
    )
    placed = sizes.join(plan, "source_key").withColumn("place", _place(F.col("full")))
    blocks = placed.groupBy("source_key", "place", "budget").agg(F.sum("bytes").alias("block_bytes"))
    earlier = Window.partitionBy("source_key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    left = blocks.select(
        "source_key", "place", "block_bytes", (F.col("budget") - F.coalesce(F.sum("block_bytes").over(earlier), F.lit(0))).alias("left")
    )
    last = left.where((F.col("left") > 0) & (F.col("left") < F.col("block_bytes"))).select("source_key", "place", "left")
    in_block = Window.partitionBy("source_key").orderBy("order")
    cuts = (
        placed.join(last, ["source_key", "place"])
        .select("source_key", "place", "order", "left", F.sum("bytes").over(in_block).alias("sum"))
        .groupBy("source_key", F.col("place").alias("cut_place"))
        .agg(F.max(F.when(F.col("sum") <= F.col("left"), F.col("order"))).alias("cut_order"))
    )
    return plan.select("source_key", "full", "block_bits").join(cuts, "source_key", "left")


def _uses(docs: DataFrame, max_passes: float | None, min_entropy: float | None) -> DataFrame:
    """Packed documents, one row for each use, with ``pass``, ``place`` and ``draw_order``."""
    name = F.coalesce(F.concat(F.lit("="), F.col("row.source")), F.lit(""))
    keyed = packed(docs).select("row", name.alias("source_key"), _order().alias("order"))
    sizes = stored(keyed.select("source_key", "order", F.octet_length(whole_text("row.text")).cast("bigint").alias("bytes")), "mix_sizes")
    sources = stored(sizes.groupBy("source_key").agg(F.sum("bytes").alias("bytes")), "mix_sources")
    plan = stored(draw_plan(sizes, sources, mixing_exponent(sources, max_passes, min_entropy)), "mix_plan")
    due = keyed.join(plan, "source_key")
    place = _place(F.col("full"))
    in_last = (place < F.col("cut_place")) | ((place == F.col("cut_place")) & (F.col("order") <= F.col("cut_order")))
    passes = F.col("full") + F.coalesce(in_last, F.lit(False)).cast("bigint")
    used = due.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("bigint"), passes - 1)))
    return used.withColumn("place", _place(F.col("pass"))).withColumnRenamed("order", "draw_order")


def mix_sources(docs: DataFrame, max_passes: float | None = None, min_entropy: float | None = None) -> DataFrame:
    """The documents, each as often as the mixture uses it.

    ``pass`` counts a source's passes from 0; ordering by ``pass``, ``place`` and ``draw_order``
    gives the permutation of each pass.
    """
    return unpacked(_uses(docs, max_passes, min_entropy), ["pass", "place", "draw_order"])


def repeated_documents(docs: DataFrame, max_passes: float | None = None, min_entropy: float | None = None) -> DataFrame:
    """The same uses with the documents' own columns alone, whatever these are called."""
    return unpacked(_uses(docs, max_passes, min_entropy), [])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document when no source may be seen more than four times."""
    docs = documents_of(spark, folder).select("doc_id", "source", "text")
    return mix_sources(docs, max_passes=4).select("doc_id", "source", "pass", "place", "draw_order")
