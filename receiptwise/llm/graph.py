"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptwise.llm.shared import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("low"))


def _round(pairs: DataFrame) -> DataFrame:
    """One large-star and one small-star step over pairs (u, v) with u > v.

    Both keep every component connected while moving its nodes towards its smallest
    one; the number of pairs never grows beyond the links given.
    """
    both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = (
        both.join(_lowest(both), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        .distinct()
    )
    lows = _lowest(larger)
    moved = larger.join(lows, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionAll(lows.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node it can reach.

    Links of a node to itself add nothing. Each round is stored, so lineage stays short;
    rounds grow with the logarithm of the longest path, not with its length.
    """
    a, b = F.col("a"), F.col("b")
    pairs = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("u"), F.expr("sum(cast(xxhash64(u, v) AS decimal(38, 0)))")).first()
        if state == seen or state[0] == 0:
            break
        seen, pairs = state, stored(_round(pairs), "links")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
