"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur. For each of ``SAMPLES``
independent draws, every term gets a value from two gamma variates and a uniform one that
depend on the term alone, and from its weight; the text keeps the smallest. Two texts keep
the same value with a probability equal to the generalised Jaccard similarity of their
weights: the sum of the smaller weights over the sum of the larger ones.

A fingerprint writes 16 bits of each kept value as four hex digits. Equal texts have equal
fingerprints; texts without words share one of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptwise.llm.shared import whole_text, word_list

SAMPLES = 64
NO_WORDS = "0000" * SAMPLES
# exp(value) of the kept term is exponentially distributed with the text's number of words as its rate: the
# chance that it exceeds this over that number is exp(-40), far below that of two words sharing a hash.
FARTHEST = 40


def _weighted_terms(hashes: str) -> Column:
    """``(term, weight)`` of each distinct hash in a sorted array: where it starts and where the next one does."""
    h = F.col(hashes)
    starts = F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: (i == 0) | (F.get(h, i) != F.get(h, i - 1)))
    runs = F.transform(
        F.array(starts),
        lambda s: F.transform(
            s, lambda i, k: F.struct(F.get(h, i).alias("term"), (F.coalesce(F.get(s, k + 1), F.size(h)) - i).alias("weight"))
        ),
    )
    return F.when(F.size(h) > 0, runs[0])


def _uniform(bits: str, shift: int, width: int) -> str:
    """A uniform variate strictly between 0 and 1 from ``width`` bits."""
    return f"((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}L) + 0.5D) / {1 << width}D"


def _value(sample: int) -> Column:
    """The value of a term in one draw, from ``term`` and the logarithm of its weight; NULL if too large to be kept.

    A lower bound that takes no logarithm settles most terms of a longer text: with p and q the products behind
    ``rate`` and ``scale``, exp(value) is at least p / weight * (4 / (1 + q) - 2).

    Written as SQL text: 64 such expressions built call by call take seconds.
    """
    one, two = f"xxhash64(term, {2 * sample})", f"xxhash64(term, {2 * sample + 1})"
    p, q = f"({_uniform(one, 0, 32)} * {_uniform(one, 32, 32)})", f"({_uniform(two, 0, 20)} * {_uniform(two, 20, 20)})"
    rate, scale = f"(-ln({p}))", f"(-ln({q}))"
    step = f"floor(log_weight / {rate} + {_uniform(two, 40, 24)})"
    value = f"ln({scale}) - {rate} * ({step} - {_uniform(two, 40, 24)} + 1)"
    return F.expr(f"CASE WHEN {p} * (4 / (1 + {q}) - 2) <= farthest THEN {value} END")


def fingerprint_texts(texts: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``texts (text, ...)`` and the ``fingerprint`` of each row's whole text.

    A text's terms are read in the task that holds it and reduced there; only the kept
    values travel.
    """
    hashes = F.sort_array(F.transform(word_list(whole_text()), lambda w: F.xxhash64(w)))
    rows = texts.select(F.monotonically_increasing_id().alias("row_number"), F.struct(*keep).alias("kept"), hashes.alias("hashes"))
    terms = rows.select("row_number", "kept", F.size("hashes").alias("words"), F.explode_outer(_weighted_terms("hashes")).alias("t"))
    farthest = (F.lit(float(FARTHEST)) * F.try_divide("t.weight", "words")).alias("farthest")
    valued = terms.select(
        "row_number", "kept", F.col("t.term").alias("term"), F.log("t.weight").alias("log_weight"), farthest
    )
    kept = valued.groupBy("row_number", "kept").agg(*[F.min(_value(k)).alias(f"v{k}") for k in range(SAMPLES)])
    digits = [F.expr(f"lpad(hex(xxhash64(v{k}) & 65535), 4, '0')") for k in range(SAMPLES)]
    fingerprint = F.when(F.col("v0").isNull(), F.lit(NO_WORDS)).otherwise(F.lower(F.concat(*digits)))
    return kept.select("kept.*", fingerprint.alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """The share of draws in which two fingerprints agree, from 0 to 1."""
    part = lambda c, k: F.substr(F.col(c), k * 4 + 1, F.lit(4))
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda k: part(one, k) == part(other, k))
    return F.size(same) / F.lit(float(SAMPLES))
