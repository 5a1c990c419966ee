"""What several corpus operators share: stored intermediate tables and row packing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.session import work_folder

# Characters that separate words: space and the ASCII controls tab to carriage return.
WORD_SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, purpose: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation. Python steps in
    ``df`` get their rows in batches of ``batch_bytes``, or of the session's own size.
    """
    folder = work_folder(df.sparkSession, purpose)
    with batches_of(df.sparkSession, batch_bytes) if batch_bytes else nullcontext():
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Rows go to Python workers in batches of about ``size`` bytes; afterwards the session's setting holds again."""
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
        else:
            spark.conf.set(BATCH_SETTING, before)


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(text: str | Column = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_list(text: Column) -> Column:
    """The words of a text in order; no words give an empty array."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_SPACE))


def packed(docs: DataFrame) -> DataFrame:
    """All columns in one struct ``row``, so working columns cannot clash with them."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def unpacked(df: DataFrame, added: list[str]) -> DataFrame:
    """The columns of ``row`` and the ``added`` ones; an added column replaces an input column of its name."""
    taken = {c.lower() for c in added}
    own = [c for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return df.select(*[F.col(f"row.`{c}`") for c in own], *added)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``, at most ``most`` of them: equal counts stay or go together."""
    # Counts from 2 ** 13 on are rounded down to 13 binary digits, which bounds the classes.
    rounded = F.expr("shiftleft(shiftright(n, greatest(0, int(log2(n)) - 12)), greatest(0, int(log2(n)) - 12))")
    classes = counts.groupBy(rounded.alias("n")).agg(F.count(F.lit(1)).alias("rows")).collect()
    total, least = 0, None
    for row in sorted(classes, key=lambda r: -r.n):
        total += row.rows
        if total > most:
            break
        least = row.n
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)


def in_slices(values: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """The array in slices of about ``size`` bytes, so that Python objects exist for one slice at a time."""
    lengths = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(lengths) - lengths) // size
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(values)]
    return (values.slice(start, end - start) for start, end in zip(cuts[:-1], cuts[1:], strict=True))


def by_slices(function, values: pa.Array, size: int = 1 << 20) -> pa.Array:
    """``function`` applied to each slice of about ``size`` bytes, results joined."""
    return pa.concat_arrays([function(part) for part in in_slices(values, size)])
