"""Short codes for vectors by product quantisation, in whole numbers throughout.

A vector's components are scaled and rounded down to integers and cut into equal parts.
Each part position has a codebook; a part's code is the index of its nearest entry. The
codebooks start from the vectors with the smallest ids and are refined in a few rounds of
assigning parts to entries and moving each entry to the mean of its parts.

Nearest entries are searched among Walsh-Hadamard coefficients. The transform multiplies
every squared distance by its width and changes nothing else, and it gathers what smooth
parts have in common in the coefficients with few sign changes. Squared differences are
summed in that order; an entry drops out as soon as its sum exceeds the whole distance of
another one. All sums are exact, so ties are real ties and go to the lower index.

NULL vectors and vectors with a NULL or non-finite component are dropped. A vector shorter
than the table's longest counts as ending in zeros, and so does a length that the parts do
not divide. Components are held within 2 ** 31 after scaling: beyond it, one difference
alone would fill a 64-bit number. An error too large for one is given as the largest. Where
several vectors share one of the first ids, the smallest of them enters the codebook.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.llm.shared import packed, stored, unpacked

SCALE = 256
MOST = 1 << 31
LARGEST = (1 << 63) - 1
# Components worked on at a time.
SLICE = 1 << 19
SALTS = 32


def hadamard(values: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform along the last axis, whose length is a power of two."""
    shape, step = values.shape, 1
    while step < shape[-1]:
        pairs = values.reshape(*shape[:-1], -1, 2, step)
        one, two = pairs[..., 0, :], pairs[..., 1, :]
        values = np.stack([one + two, one - two], axis=-2).reshape(shape)
        step *= 2
    return values


@lru_cache
def by_sign_changes(width: int) -> np.ndarray:
    """The order of the transform's coefficients by how often their pattern changes sign."""
    patterns = hadamard(np.eye(width, dtype=np.int64))
    return np.argsort(np.count_nonzero(np.diff(patterns), axis=1))


def coefficients(parts: np.ndarray) -> np.ndarray:
    """The transform of parts padded with zeros to a power of two, fewest sign changes first."""
    width = 1 << (parts.shape[-1] - 1).bit_length()
    padding = [(0, 0)] * (parts.ndim - 1) + [(0, width - parts.shape[-1])]
    return hadamard(np.pad(parts, padding))[..., by_sign_changes(width)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each part, both given as coefficients."""
    width, every = parts.shape[1], np.arange(len(parts))
    if 4 * width * int(max(np.abs(parts).max(), np.abs(entries).max())) ** 2 > LARGEST:
        parts, entries = parts.astype(object), entries.astype(object)
    first = parts[:, None, :2] - entries[None, :, :2]
    sums = (first * first).sum(axis=-1)
    likely = parts - entries[sums.argmin(axis=1)]
    limit = (likely * likely).sum(axis=1)
    part, entry = np.nonzero(sums <= limit[:, None])
    left, start = sums[part, entry], 2
    while start < width:
        more = parts[part, start : 2 * start] - entries[entry, start : 2 * start]
        left = left + (more * more).sum(axis=1)
        stays = left <= limit[part]
        part, entry, left, start = part[stays], entry[stays], left[stays], 2 * start
    least = np.minimum.reduceat(left, np.searchsorted(part, every))
    winners = np.flatnonzero(left == least[part])
    return entry[winners[np.searchsorted(part[winners], every)]], least // width


class Codebooks(NamedTuple):
    """Entries as integers, indexed by part, entry and position within the part."""

    entries: np.ndarray

    @property
    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as integers, by vector, part and position."""
        parts, _, width = self.entries.shape
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
        places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        whole = np.zeros((len(vectors), parts * width))
        whole[np.repeat(np.arange(len(vectors)), lengths), places] = vectors.flatten().to_numpy(zero_copy_only=False)
        return np.floor(whole.clip(-MOST, MOST) * SCALE).clip(-MOST, MOST).astype(np.int64).reshape(len(vectors), parts, width)

    def assign(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes by vector and part, and each vector's summed squared distance."""
        found = [nearest(coefficients(cut[:, p]), coefficients(e)) for p, e in enumerate(self.entries)]
        errors = sum(distance.astype(object) for _, distance in found)
        return np.stack([codes for codes, _ in found], axis=1), np.minimum(errors, LARGEST).astype(np.int64)

    def slices(self, vectors: pa.Array) -> list[pa.Array]:
        rows = max(1, SLICE // (self.entries.shape[0] * self.entries.shape[2]))
        return [vectors.slice(start, rows) for start in range(0, len(vectors), rows)]


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the smallest ids."""
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    ids = [r.vec_id for r in vectors.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries).collect()]
    among = F.col("vec_id").isin([i for i in ids if i is not None]) | (F.col("vec_id").isNull() & F.lit(None in ids))
    table = vectors.where(among).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toArrow()
    order = pc.sort_indices(table, [("vec_id", "ascending")], null_placement="at_end")
    empty = Codebooks(np.zeros((parts, 0, -(-longest // parts)), np.int64))
    chosen = table.column("embedding").take(order).combine_chunks()
    return Codebooks(np.ascontiguousarray(empty.cut(chosen).transpose(1, 0, 2)))


def refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the rounded-down mean of the parts nearest to it; an unused one stays."""
    parts, entries, width = books.entries.shape

    def sums(batches):
        # By part, entry and position; the last position counts the parts.
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for some in books.slices(batch.column(0)):
                cut = books.cut(some)
                codes, _ = books.assign(cut)
                for p in range(parts):
                    np.add.at(total[p], codes[:, p], np.pad(cut[:, p], [(0, 0), (0, 1)], constant_values=1))
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    summed = vectors.select("embedding").mapInArrow(sums, "slot bigint, total bigint")
    total = np.zeros(parts * entries * (width + 1), object)
    # One row for each number of the codebooks, whatever the number of vectors.
    for row in summed.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        total[row.slot] = int(row.total)
    total = total.reshape(parts, entries, width + 1)
    count = total[..., -1:]
    means = total[..., :-1] // np.maximum(count, 1)
    return Codebooks(np.where(count > 0, means, books.entries).astype(np.int64))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """The usable rows of ``vectors (vec_id, embedding, ...)`` with ``code`` and ``error``, and the codebooks.

    ``code`` writes the index for each part as two hex digits, so a codebook has 256 entries at most.
    """
    usable = vectors.where(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    books = first_codebooks(usable, parts, entries)
    for _ in range(rounds):
        books = refined(usable, books)

    @F.arrow_udf("struct<code:string,error:bigint>")
    def coded(rows: pa.Array) -> pa.Array:
        codes, errors = [], []
        for some in books.slices(rows):
            found, error = books.assign(books.cut(some))
            codes += [row.tobytes().hex() for row in found.astype(np.uint8)]
            errors.append(error)
        columns = [pa.array(codes, pa.string()), pa.array(np.concatenate([np.zeros(0, np.int64), *errors]))]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    found = packed(usable).withColumn("found", coded(F.col("row.embedding")))
    return unpacked(found.select("row", "found.code", "found.error"), ["code", "error"]), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``label_error``: the error summed over all vectors of equal label, those without one together.

    One label may hold a large share of all vectors, so the join back is salted.
    """
    coded = stored(coded, "vector_codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST)).cast("bigint")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    salts = totals.withColumn("of_salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    salted = coded.withColumn("salt", F.monotonically_increasing_id() % SALTS)
    same = (F.col("salt") == F.col("of_salt")) & F.col("label").eqNullSafe(F.col("of_label"))
    return salted.join(salts, same).drop("salt", "of_salt", "of_label")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of the folder's embeddings, with a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    errors = with_label_errors(coded.select("vec_id", "label", "code", "error"))
    return errors.select("vec_id", "code", "error", "label_error", F.lit(books.digest).alias("codebooks_sha256"))
