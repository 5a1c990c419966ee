"""Encoding through the word table against the tokenizer itself, on texts built here."""

from __future__ import annotations

import random

import numpy as np

from receiptwise.llm import bpe
from receiptwise.llm.shared import most_frequent

SCHEMA = "doc_id bigint, text string, token_ids string"


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\u2003", "\u1680", "\x1c", "\x85", "\x00", "a", "word", "don't", "'s",
              "é", "中文", "🙂", "12", ".", "...", "<|endoftext|>", "<|endo", "\u0378", "\u1c89", "\ufeff", "\u0301"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(4_000)]
    return [None, "", " ", "a" * 50_000, "many words " * 30_000, *texts]


def test_ids_and_text_equal_the_tokenizer(spark):
    definition = bpe.vocabulary()
    plain = bpe.tokenizer_of(definition)
    texts = odd_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "null id", None), (1, "", "clash")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = bpe.decode_documents(bpe.encode_documents(docs, definition), definition).collect()
    assert sorted(bpe.recode_documents(docs, definition).collect(), key=str) == sorted(got, key=str)
    assert len(got) == len(rows)
    for r in got:
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids, repr(r.text)
        assert r.decoded == plain.decode(ids, skip_special_tokens=False)


def test_broken_characters_decode_like_the_tokenizer():
    definition = bpe.vocabulary()
    plain, pieces = bpe.tokenizer_of(definition), bpe.piece_table(definition)
    rng = random.Random(4)
    for _ in range(2_000):
        ids = rng.choices(range(0, 300), k=6)
        assert bpe.decode_ids(np.array(ids, "<u4").tobytes(), pieces) == plain.decode(ids, skip_special_tokens=False)


def test_table_takes_whole_frequency_classes(spark):
    counts = spark.createDataFrame([("a", 9), ("b", 5), ("c", 5), ("d", 2), ("e", 1)], "word string, n bigint")
    words = lambda most: {r.word for r in most_frequent(counts, most).collect()}
    assert (words(4), words(3), words(2), words(0)) == ({"a", "b", "c", "d"}, {"a", "b", "c"}, {"a"}, set())
    many = spark.createDataFrame([("a", 90_000), ("b", 50_000), ("c", 20_000)], "word string, n bigint")
    assert {r.word for r in most_frequent(many, 2).collect()} == {"a", "b"}


def test_empty_table(spark):
    assert bpe.encode_documents(spark.createDataFrame([], SCHEMA), bpe.vocabulary()).count() == 0
