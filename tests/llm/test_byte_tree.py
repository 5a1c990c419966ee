"""Tree encoding against the tokenizer library itself, on texts built here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from receiptwise.llm.byte_tree import ByteTree, decode_documents, encode_documents, rank_file, recode_documents

# Made up to break a split pattern: white space of all kinds, contractions, joined scripts, characters of newer Unicode versions.
PIECES = [" ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "\x1c", "\x85", "\x00", "a", "word", "Don't", "'s", "'", "'r", "e", "'ll", "é",
          "中文", "。", "🙂", "12", ".", "...", "!", "<|endoftext|>", "͸", "Ᲊ", "﻿", "́", "ab" * 20, "=" * 30]
SCHEMA = "doc_id bigint, text string, decoded string"


def mixed_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("leaf_chars", [1, 2, 7, 64])
def test_joined_halves_equal_the_whole_text(leaf_chars):
    tree = ByteTree(rank_file(), leaf_chars)
    for text in mixed_texts(1_500):
        ids = tree.encode(text)
        assert ids.tolist() == tree.plain.encode_ordinary(text), repr(text)
        assert tree.decode(ids) == text.encode()


def test_text_without_borders():
    tree = ByteTree(rank_file(), 16)
    for text in ["a" * 3_000, " " * 3_000, "é" * 1_000 + "x", "\n" * 999 + "end"]:
        assert tree.encode(text).tolist() == tree.plain.encode_ordinary(text)


def test_documents(spark):
    texts = [None, "", " ", "a" * 30_000, "many words " * 50_000, *mixed_texts(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", None), (1, "", "clash")]
    docs = spark.createDataFrame(rows, SCHEMA)
    plain = ByteTree(rank_file()).plain
    for recoded in (recode_documents(docs, rank_file()), decode_documents(encode_documents(docs, rank_file()), rank_file())):
        got = recoded.collect()
        assert len(got) == len(rows) and set(recoded.columns) == {"doc_id", "text", "token_ids", "decoded"}
        for r in got:
            assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
            assert r.decoded == (r.text or "").encode()
    assert recode_documents(docs.limit(0), rank_file()).count() == 0
