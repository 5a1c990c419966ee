"""The language model against exact counts and on held-out text, on rows built here."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from receiptwise.llm import language_model as lm

SCHEMA = "doc_id bigint, text string, score string"


def sample():
    """Texts of a made-up language in which a word mostly decides the next one."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        word, words = rng.randrange(300), []
        for _ in range(rng.randrange(60)):
            word = (7 * word + 1) % 300 if rng.random() < 0.8 else rng.randrange(300)
            words.append(f"W{word}")
        rows.append((i, " ".join(words), "clash"))
    return rows + [(900, None, None), (901, "unseenword É\tW1", None), (None, "w1 w8", None), (5, "w1 w8", None)]


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lowered.split(), " "]


@pytest.mark.parametrize("small", [False, True])
def test_base_scores_are_exact_and_pairs_help(spark, monkeypatch, small):
    if small:  # several parts, and few words in the exact table
        monkeypatch.setattr(lm, "FILTER_BYTES", 2_000)
        monkeypatch.setattr(lm, "FREQUENT_WORDS", 20)
    rows = sample()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t, _ in rows if not held(i) for w in words_of(t))
    total = sum(counts.values())
    weight = total + 0.1 * (len(counts) + 1)
    expected = sorted(
        (-1 if i is None else i, held(i), len(words_of(t)), sum(w in counts for w in words_of(t)), total,
         round(sum(math.log10((counts[w] + 0.1) / weight) for w in words_of(t)), 6))
        for i, t, _ in rows
    )
    got = lm.score_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5], round(r.base_score, 6)) for r in got) == expected
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * sum(r.n_tokens for r in unseen)
    assert all(r.score <= 0 for r in got)


@pytest.mark.parametrize("word_filter_bytes", [64 << 20, 10])
def test_scores_do_not_depend_on_the_exact_table(spark, monkeypatch, word_filter_bytes):
    monkeypatch.setattr(lm, "WORD_FILTER_BYTES", word_filter_bytes)
    held = [i for i in range(10_000, 11_000) if zlib.crc32(str(i).encode()) % 10 == 0]
    rows = [(i, " ".join(f"w{k}" for k in range(11) if i % 2**k == 0), None) for i in range(4_000)]
    rows += [(i, f"new{k} w{k}", None) for k, i in enumerate(held[:11])]
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = lambda: [r.score for r in lm.score_documents(docs).where("doc_id >= 10000").orderBy("doc_id").collect()]
    exact = scores()
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 0)
    assert scores() == pytest.approx(exact, abs=1e-9)
    # Each word is half as frequent as the one before it, and its prior says so.
    assert all(a > b for a, b in zip(exact, exact[2:], strict=False))


def test_filter_never_underrates():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 1 << 63, 200_000, np.uint64))
    levels = rng.geometric(0.6, len(grams))
    read = lm.read_levels(lm.filled_block(grams, levels), grams)
    assert (read >= levels).all() and (read > levels).mean() < 0.05
    others = rng.integers(0, 1 << 63, 100_000, np.uint64) | np.uint64(1 << 63)
    assert (lm.read_levels(lm.filled_block(grams, levels), others) > 0).mean() < 0.05


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tokens_of_odd_texts():
    # Made-up bytes; the third text holds some that are no UTF-8.
    texts = [None, b"", b"\xff\xfe A\xc3\x89 \xc2\xa0x", b" \n", b"\tB  a\x0b\x0c\rA b \x00", b"a"]
    column = pa.array([b"before", *texts], pa.binary()).slice(1)
    tokens = lm.tokens_of(column)
    key = lambda word: lm.xxhash.xxh3_64_intdigest(word) & ~1
    words = [[*(t or b"").lower().split(), lm.END] for t in texts]
    assert tokens.keys[tokens.codes].tolist() == [key(w) for text in words for w in text]
    assert tokens.keys[tokens.codes_before].tolist() == [key(w) for text in words for w in [lm.END, *text[:-1]]]
    assert np.diff(tokens.starts, append=len(tokens.codes)).tolist() == list(map(len, words))


def test_entries_by_part(spark):
    grams = [(1 << 54, 3), (-2, 5), (7, 1), (5 << 54, 0)]
    entries = lm.entries_of(spark.createDataFrame(grams, "gram bigint, level int"))
    assert (entries[[0, 1, 5, 1023]] == [1, 3, 0, 5]).all() and entries.sum() == 9
    assert lm.parts_of(entries, 4) == 3 and lm.parts_of(entries * 0, 4) == 1


def test_texts_reach_workers_in_small_batches(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "w1 w2 " * 100) for i in range(50)], "doc_id bigint, text string").coalesce(1)
    monkeypatch.setattr(lm, "BATCH_BYTES", 3_000)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, sizes = spark.conf.get(setting), []
    write = lm.stored

    def watched(df, purpose, *size):
        if purpose in ("grams", "lm_scores"):
            counted = rows.select("text").mapInArrow(lambda batches: (pa.record_batch([pa.array([b.num_rows])], ["n"]) for b in batches), "n bigint")
            sizes.append(max(r.n for r in write(counted, "batches", *size).collect()))
        return write(df, purpose, *size)

    monkeypatch.setattr(lm, "stored", watched)
    assert lm.score_documents(rows).count() == 50
    assert len(sizes) == 2 and max(sizes) < 10 and spark.conf.get(setting) == before
