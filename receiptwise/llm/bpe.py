"""Byte-pair encoding of documents through a table of distinct words, and decoding through a table of pieces.

A word here is a run of white space with the run of other characters after it. The
tokenizer never joins characters across the start of such a word, so a text's ids are
the ids of its words put end to end. Encoding therefore

1. splits every text into words and counts them over the corpus,
2. encodes each word of the table once,
3. replaces words by their ids, position by position.

The table is broadcast, so its size is bounded: it takes the most frequent words, as
many whole frequency classes as fit into ``TABLE_WORDS``. Words beyond it are encoded
where they occur; shuffling the texts to meet them would cost more than the encoding.

Decoding looks every id up in the vocabulary's table of byte pieces. NULL texts count
as empty and have no ids.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.llm.shared import documents_of, in_slices, most_frequent, packed, stored, unpacked

VOCABULARY = "byte_bpe_50k.json"
# White space as the tokenizer's split pattern knows it.
SPACE = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Words longer than this are not worth a place in the table.
TABLE_CHARS = 64
TABLE_WORDS = 300_000
# Words a task counts, or remembers ids of, before it starts afresh.
TASK_WORDS = 200_000


def tokenizer_of(definition: str):
    """The tokenizer of a JSON definition, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def without_marks(definition: str) -> str:
    """The definition of a tokenizer that reads strings such as <|endoftext|> in a text as ordinary characters."""
    return json.dumps(json.loads(definition) | {"added_tokens": []})


def _encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Ids of words as little-endian unsigned 32-bit integers."""
    tokenizer = tokenizer_of(definition)

    def encode(words: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    return encode


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the one text column of ``texts``; each task sends what it has counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in (t for part in in_slices(batch.column(0)) for t in part.to_pylist()):
                seen.update(WORD.findall(text or ""))
                if len(seen) > TASK_WORDS:
                    yield sent()
                    seen = Counter()
        yield sent()

    counted = texts.mapInArrow(run, "word string, n bigint")
    return counted.where(F.char_length("word") <= TABLE_CHARS).groupBy("word").agg(F.sum("n").alias("n"))


def word_table(texts: DataFrame, definition: str) -> dict[str, bytes]:
    """Ids of the corpus's frequent words, each encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(encode(batch.column(0).to_pylist()), pa.binary())], ["word", "ids"])

    # Words seen once gain nothing from a table.
    words = most_frequent(stored(word_counts(texts).where("n > 1"), "words"), TABLE_WORDS).select("word")
    table = words.mapInArrow(run, "word string, ids binary").toArrow()
    return dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True))


class WordIds(dict):
    """Ids by word; a word the table lacks is encoded on first sight and remembered for a while."""

    def __init__(self, table: dict[str, bytes], encode: Callable[[list[str]], list[bytes]]):
        super().__init__()
        self.table, self.encode = table, encode

    def __missing__(self, word: str) -> bytes:
        ids = self.table.get(word)
        if ids is None:
            ids = self.encode([word])[0]
        if len(self) > TASK_WORDS:
            self.clear()
        self[word] = ids
        return ids


def text_encoder(table: dict[str, bytes], definition: str) -> Callable[[str | None], bytes]:
    """Encodes texts by joining the ids of their words."""
    known = WordIds(table, _encoder(definition))
    return lambda text: b"".join(map(known.__getitem__, WORD.findall(text or "")))


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """The documents with ``token_ids``: the ids of each whole text as packed unsigned 32-bit integers."""
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs.select("text"), definition))

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = text_encoder(table.value, definition)
        # Ids go out slice by slice: those of a whole batch would take several times its texts' memory.
        for part in (part for texts in batches for part in in_slices(texts)):
            yield pa.array(map(ids_of, part.to_pylist()), pa.binary())

    return unpacked(packed(docs).withColumn("token_ids", ids(F.col("row.text"))), ["token_ids"])


def recode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """The documents with ``token_ids`` and, as ``decoded``, the text they stand for.

    Both come from one Python step: two would keep twice as many workers, each with its own tables.
    """
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs.select("text"), definition))

    @F.arrow_udf("struct<token_ids:binary,decoded:string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of, pieces = text_encoder(table.value, definition), piece_table(definition)
        for part in (part for texts in batches for part in in_slices(texts)):
            ids = list(map(ids_of, part.to_pylist()))
            texts = pa.array((decode_ids(i, pieces) for i in ids), pa.string())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), texts], ["token_ids", "decoded"])

    found = packed(docs).withColumn("found", coded(F.col("row.text")))
    return unpacked(found.select("row", "found.token_ids", "found.decoded"), ["token_ids", "decoded"])


def piece_table(definition: str) -> list[bytes]:
    """The bytes of every id. Vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}
    spec = json.loads(definition)
    pieces = {i: piece for piece, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    known = lambda p: bytes(byte_of[c] for c in p) if all(c in byte_of for c in p) else p.encode()
    return [known(pieces.get(i, "")) for i in range(max(pieces) + 1)]


def decode_ids(ids: bytes, pieces: list[bytes]) -> str:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def decode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """The documents with ``decoded``: the text that ``token_ids`` stand for."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_table(definition)
        text_of = lambda ids: decode_ids(ids or b"", pieces)
        for part in (part for ids in batches for part in in_slices(ids)):
            yield pa.array(map(text_of, part.to_pylist()), pa.string())

    return unpacked(packed(docs).withColumn("decoded", decoded(F.col("row.token_ids"))), ["decoded"])


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The JSON definition of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of its ids and decoded text."""
    docs = documents_of(spark, folder).select("doc_id", "text")
    return recode_documents(docs, vocabulary()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
