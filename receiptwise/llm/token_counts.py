"""Tokens per document in flat token files that have no index.

A token file is nothing but ids of a fixed width, each document closed by a separator id.
Files are read in blocks by many tasks at once; each block is searched for separators as
one array. A document that crosses blocks is put together afterwards by a prefix scan over
the blocks' leading and trailing counts, so a file of any size is counted in parallel.

A last document without a separator counts too and is marked as not closed; an empty file
has no documents. Bytes beyond the last whole id are an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4_000_000


def block_counts(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """``(path, block, lengths, tail)``: tokens before each separator of a block, and after its last one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(row["length"], row["start"]), f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                lengths = np.diff(ends, prepend=-1) - 1
                tail = len(ids) - (int(ends[-1]) + 1 if len(ends) else 0)
                columns = [pa.array([row["path"]]), pa.array([row["block"]]), pa.array([lengths], pa.list_(pa.int64())), pa.array([tail])]
                yield pa.record_batch(columns, ["path", "block", "lengths", "tail"])

    return blocks.mapInArrow(run, "path string, block bigint, lengths array<bigint>, tail bigint")


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, document, n_tokens, closed)`` for ``files (path, bytes)``; documents are numbered from 0 in each file."""
    size = block_tokens * width
    whole = F.when(F.col("bytes") % width == 0, F.col("bytes")).otherwise(F.raise_error(F.lit("a token file ends inside an id")))
    starts = F.when(F.col("bytes") > 0, F.sequence(F.lit(0).cast("bigint"), F.floor((whole - 1) / size)))
    blocks = files.select("path", "bytes", F.explode(starts).alias("block")).select(
        "path", "block", (F.col("block") * size).alias("start"), F.least(F.lit(size), F.col("bytes") - F.col("block") * size).alias("length")
    )
    counted = block_counts(blocks.repartition("path", "block"), separator, width)
    by_file = Window.partitionBy("path").orderBy("block")
    until = by_file.rowsBetween(Window.unboundedPreceding, 0)
    # Blocks since the last separator add up to what the next document brings along.
    run = counted.withColumn("closing", F.sum((F.size("lengths") > 0).cast("int")).over(until))
    since = Window.partitionBy("path", "closing").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    carried = run.withColumn("open", F.sum("tail").over(since))
    placed = carried.select(
        "path", "lengths", "open",
        F.coalesce(F.lag("open").over(by_file), F.lit(0)).alias("brought"),
        (F.sum(F.size("lengths").cast("bigint")).over(until) - F.size("lengths")).alias("first"),
        F.lead("block").over(by_file).isNull().alias("is_last"),
    )
    closed = placed.select("path", "brought", "first", F.posexplode("lengths").alias("at", "length")).select(
        "path", (F.col("first") + F.col("at")).alias("document"),
        (F.col("length") + F.when(F.col("at") == 0, F.col("brought")).otherwise(0)).alias("n_tokens"), F.lit(True).alias("closed"),
    )
    unclosed = placed.where("is_last AND open > 0").select(
        "path", (F.col("first") + F.size("lengths")).alias("document"), F.col("open").alias("n_tokens"), F.lit(False).alias("closed")
    )
    return closed.unionAll(unclosed)
