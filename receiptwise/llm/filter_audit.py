"""How document filters interact: what each removes first, again, or alone, in every order.

Five filters judge every document:

* A: fewer than 50 words
* B: fewer than 65 distinct words in a hundred
* C: more than 5 capitals (A to Z) in a hundred characters
* D: a character of ``#$%&*|``
* E: a text identical to that of a smaller doc_id

E needs to know which texts repeat. A counting Bloom filter finds out cheaply: every text
adds one to a few counters, the counters of all tasks are merged, and a text with a counter
that nothing else touched is unique for certain. Only the others are shuffled, and grouped by
their full text to find each text's smallest id. The filter that workers receive is bounded
in size; with more documents than it has room for, more unique texts join that shuffle and
the results stay the same.

A document's failures make a mask of five bits. Documents are counted by part and mask; those
counts add up, so every figure of every order follows from them without another look at the
documents.

NULL texts count as empty. A document without a doc_id is never a repeat, and no document
repeats it. Rows with an equal doc_id and text are copies of one row, not repeats of each
other. A document with several labels takes the highest of each.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from receiptwise.llm.shared import documents_of, stored, whole_text

FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"
# Bytes of UTF-8 that continue a character.
CONTINUED = bytes(range(0x80, 0xC0))

PROBES = 3
COUNTERS_PER_TEXT = 8
# Counters in one bitmap of Spark's bitmap functions, which takes 4 KB; at most 64 MB are broadcast.
BLOCK_COUNTERS = 32_768
MOST_BLOCKS = 1 << 14


def failed_rules(text: bytes) -> int:
    """The failures of filters A to D, as bits 0 to 3."""
    words = text.split()
    characters = len(text.translate(None, CONTINUED))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * capitals > 5 * characters,
        len(text.translate(None, SIGNS)) < len(text),
    )
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


@F.arrow_udf(IntegerType())
def rule_mask(texts: pa.Array) -> pa.Array:
    return pa.array((failed_rules(text.as_py()) for text in texts), pa.int32())


# The places of a text's counters in its block.
COUNTERS = [f"pmod(xxhash64(text_hash, {probe}), {BLOCK_COUNTERS})" for probe in range(PROBES)]


def shared_counters(hashes: DataFrame) -> DataFrame:
    """``(block, shared)``: a bitmap of the counters of each block that several rows of ``(text_hash, block)`` have raised.

    Each task counts its own texts first; the shuffle adds the counts up.
    """
    raised = hashes.select("block", F.explode(F.expr(f"array_distinct(array({', '.join(COUNTERS)}))")).alias("counter"))
    counts = raised.groupBy("block", "counter").agg(F.count("counter").alias("n")).where("n > 1")
    return counts.groupBy("block").agg(F.bitmap_construct_agg("counter").alias("shared"))


def is_possible_repeat() -> Column:
    """Whether other texts have raised all counters of a row's text, by the bitmap of its block."""
    read = "conv(hex(substring(shared, {0} div 8 + 1, 1)), 16, 10) & shiftleft(1, cast({0} % 8 AS int)) != 0"
    return F.coalesce(F.expr(" AND ".join(f"({read.format(counter)})" for counter in COUNTERS)), F.lit(False))


def failure_masks(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)``: each document's source and the filters it fails, A to E as bits 0 to 4."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), whole_text().alias("text"))
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    rows = stored(hashed.select("doc_id", "part", "text_hash", rule_mask(F.col("text").cast("binary")).alias("rules")), "filter_rules")
    blocks = min(MOST_BLOCKS, rows.count() * COUNTERS_PER_TEXT // BLOCK_COUNTERS + 1)
    block = F.pmod("text_hash", F.lit(blocks)).alias("block")
    # At most MOST_BLOCKS rows of 4 KB.
    shared = F.broadcast(stored(shared_counters(rows.select("text_hash", block)), "shared_counters"))
    repeats = hashed.where(F.col("doc_id").isNotNull()).select("*", block).join(shared, "block").where(is_possible_repeat())
    firsts = repeats.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.lit(True).alias("is_first")
    )
    marked = rows.select("*", block).join(shared, "block", "left").withColumn("possible", is_possible_repeat()).drop("shared")
    found = marked.join(firsts, ["doc_id", "text_hash"], "left")
    repeated = F.col("possible") & F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return found.select("doc_id", "part", F.when(repeated, F.col("rules") + 16).otherwise(F.col("rules")).alias("mask"))


def passing_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, how many documents pass each set of filters: all, good and toxic ones, as arrays indexed by the set's mask."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = masks.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("mask").alias("kept"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    sets = range(1 << len(FILTERS))
    passing = lambda count: F.array(*[F.expr(f"sum(if(mask & {chosen} = 0, {count}, 0))") for chosen in sets])
    return counts.groupBy("part").agg(*[passing(count).alias(count) for count in ("kept", "good", "toxic")])


def _removed_over_orders(bit: int) -> str:
    """What a filter removes, summed over all orders: after each set of earlier filters, times the orders that start with it."""
    own, most = 1 << bit, len(FILTERS) - 1
    earlier = [s for s in range(1 << len(FILTERS)) if not s & own]
    orders = lambda s: factorial(s.bit_count()) * factorial(most - s.bit_count())
    return " + ".join(f"{orders(s)} * (kept[{s}] - kept[{s | own}])" for s in earlier)


def filter_interactions(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there."""
    everything = (1 << len(FILTERS)) - 1
    over_orders = F.array(*[F.expr(_removed_over_orders(bit)) for bit in range(len(FILTERS))])
    parts = passing_counts(masks, labels).withColumn("over_orders", over_orders)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    bits_where = lambda test: " + ".join(f"if(locate('{f}', filter_order) {test}, {1 << bit}, 0)" for bit, f in enumerate(FILTERS))
    placed = steps.withColumn("own", F.expr(bits_where("= step"))).withColumn("earlier", F.expr(bits_where("< step")))
    return placed.selectExpr(
        "part",
        "filter_order",
        "step",
        "kept[earlier + own] AS kept",
        "kept[earlier] - kept[earlier + own] AS removed",
        "kept[0] - kept[own] - kept[earlier] + kept[earlier + own] AS redundant",
        f"kept[{everything} - own] - kept[{everything}] AS unique_fails",
        "good[earlier] - good[earlier + own] AS good_lost",
        "toxic[earlier] - toxic[earlier + own] AS toxic_lost",
        "over_orders[cast(log2(own) AS int)] AS shapley",
    )


def interaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' interactions over the folder's documents and labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return filter_interactions(failure_masks(documents_of(spark, folder)), labels)
