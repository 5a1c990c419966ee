"""The corpus stages end to end on rows built here; the address in them is made up."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_take_effect(spark, tmp_path):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(i, text(i), "en", f"s{i % 3}", 0) for i in range(30)]
    rows += [(100, text(1), "en", "s1", 0), (101, "too short", "en", "s1", 0), (102, None, None, None, None)]
    rows += [(103, text(103) + " me@example.com", "en", "s2", 0), (103, text(103) + " me@example.com", "en", "s2", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {*range(30), 103}
    assert all(r.token_ids and r.n_chars == len(r.text) for r in got if r.doc_id == 103)
    assert {r.text[-7:] for r in got if r.doc_id == 103} == {"<EMAIL>"}


def test_stages_keep_columns_named_like_their_own(spark):
    words = " ".join(f"w{i}" for i in range(60))
    names = ["n_words", "kept", "place", "pass", "host", "fingerprint", "component_id", "row"]
    rows = [(i, f"{words} {i} " + " ".join(f"v{i}x{k}" for k in range(60)), "en", f"s{i % 2}", 0, *[f"{n}{i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [*SCHEMA.split()[::2], *names], name
    assert {tuple(r)[5:] for r in docs.collect()} == {r[5:] for r in rows}


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
