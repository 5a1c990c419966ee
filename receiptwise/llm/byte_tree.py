"""Byte-level byte-pair encoding of long texts as a tree: encode halves, join neighbours.

A text is halved down to short leaves, which are encoded on their own. Two neighbours are
joined by encoding a window around their border again: it starts out narrow and grows
until both its ends are places where the split pattern starts a new match whatever stands
on the other side. No token reaches across such a place, so the tokens outside the window
are those of the whole text. The join is associative, so a text can be halved anywhere,
also inside a word or a character's bytes.

Decoding looks up each id's bytes and puts halves end to end. NULL texts count as empty and
have no ids. Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.llm.shared import documents_of, in_slices, packed, unpacked

RANKS = "byte_bpe_50k.tiktoken"
# How the rank file's vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places that no match of the pattern spans: before white space that follows another character, and
# before a common sign that follows a letter. Letters and signs are listed where every Unicode version agrees.
BORDER = re.compile(
    r"(?<=\S)(?=[\t\n\r ])|(?<=[A-Za-zぁ-ゖァ-ヺ一-龥가-힣])(?=[!-@、。！，？])"
)
LEAF_CHARS = 1024
FIRST_REACH = 16


class ByteTree:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines())}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.widths = np.array([len(piece) for piece in self.pieces])
        self.leaf_chars = leaf_chars

    def leaf(self, text: str) -> np.ndarray:
        return self.plain.encode_to_numpy(text, disallowed_special=()) if text else np.zeros(0, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        return self._encoded(text, 0, len(text))

    def _encoded(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self.leaf(text[start:end])
        middle = (start + end) // 2
        left, right = self._encoded(text, start, middle), self._encoded(text, middle, end)
        first, last = window(text, start, middle, end)
        kept_left = len(left) - self._tokens_in(left[::-1], text[first:middle])
        return np.concatenate([left[:kept_left], self.leaf(text[first:last]), right[self._tokens_in(right, text[middle:last]) :]])

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the ids, from the first on, make up the bytes of ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.widths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.pieces.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def window(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
    """The narrowest stretch around ``middle`` found by doubling that ends at borders or at the halves' ends."""
    reach = FIRST_REACH
    while True:
        low, high = max(start, middle - reach), min(end, middle + reach)
        borders = [low + found.start() for found in BORDER.finditer(text[low:high])]
        first = max((b for b in borders if b <= middle), default=start if low == start else None)
        last = min((b for b in borders if b >= middle), default=end if high == end else None)
        if first is not None and last is not None:
            return first, last
        reach *= 2


@lru_cache(maxsize=1)
def tree_of(rank_file: bytes) -> ByteTree:
    return ByteTree(rank_file)


def _with_results(docs: DataFrame, rank_file: bytes, source: str, function, added: dict[str, pa.DataType]) -> DataFrame:
    """The documents with the columns that ``function`` of a tree and a value of ``source`` gives."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)
    fields = [pa.field(name, kind) for name, kind in added.items()]

    @F.arrow_udf("struct<" + ",".join(f"{name}:binary" for name in added) + ">")
    def results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = tree_of(ranks.value)
        for part in (part for values in batches for part in in_slices(values)):
            rows = [function(tree, value) for value in part.to_pylist()]
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), fields, strict=True)]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    found = packed(docs).withColumn("found", results(F.col(f"row.{source}")))
    return unpacked(found.select("row", *[f"found.{name}" for name in added]), list(added))


def _ids(tree: ByteTree, text: str | None) -> bytes:
    return tree.encode(text or "").astype("<u4").tobytes()


def _text(tree: ByteTree, ids: bytes | None) -> bytes:
    return tree.decode(np.frombuffer(ids or b"", "<u4"))


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """The documents with ``token_ids``: the ids of each whole text as packed unsigned 32-bit integers."""
    return _with_results(docs, rank_file, "text", lambda tree, text: (_ids(tree, text),), {"token_ids": pa.binary()})


def decode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """The documents with ``decoded``: the bytes that ``token_ids`` stand for."""
    return _with_results(docs, rank_file, "token_ids", lambda tree, ids: (_text(tree, ids),), {"decoded": pa.binary()})


def recode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Both of the above in one pass: ``token_ids`` and what they decode to."""

    def both(tree: ByteTree, text: str | None) -> tuple[bytes, bytes]:
        ids = _ids(tree, text)
        return ids, _text(tree, ids)

    return _with_results(docs, rank_file, "text", both, {"token_ids": pa.binary(), "decoded": pa.binary()})


def rank_file(folder: str | None = None, name: str = RANKS) -> bytes:
    """The bytes of a rank file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of its ids and decoded bytes."""
    recoded = recode_documents(documents_of(spark, folder).select("doc_id", "text"), rank_file())
    return recoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
