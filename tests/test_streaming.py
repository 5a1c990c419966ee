"""Streams end equal to their batch counterparts, whatever the arrival order and restarts."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from receiptwise.operators import raw_audit
from receiptwise.plans import business, load
from receiptwise.streaming import landing as streaming

from .compare import assert_same_rows, rows_of_spark
from .conftest import data_dir


def _split(spark, df, parts: int, seed: int):
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    # Put the first line of every file into the last batch, so baselines must be revised late.
    firsts = [r for r in rows if r["line_no"] == 0]
    rest = [r for r in rows if r["line_no"] != 0]
    size = -(-len(rest) // parts)
    chunks = [rest[i : i + size] for i in range(0, len(rest), size)]
    chunks[-1] = chunks[-1] + firsts
    return [spark.createDataFrame(c, df.schema) for c in chunks]


def _run_in_batches(chunks, source: str, start_query):
    """Drop one chunk at a time into ``source`` and restart the stream after each drop."""
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{source}/part={i:03d}")
        start_query().awaitTermination()


def test_landing_audit_stream_equals_batch_audit(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    landing = spark.read.parquet(f"{folder}/landing_lines.parquet")
    work = tempfile.mkdtemp(prefix="rw-stream-")
    source, root, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    chunks = _split(spark, landing, parts=3, seed=7)
    _run_in_batches(chunks, source, lambda: streaming.audit_landing_stream(spark, source, root, ckpt))
    expected = rows_of_spark(raw_audit.quality_audit(landing))
    assert_same_rows(rows_of_spark(streaming.findings_of(spark, root)), expected)
    # A restart with nothing new changes nothing.
    streaming.audit_landing_stream(spark, source, root, ckpt).awaitTermination()
    assert_same_rows(rows_of_spark(streaming.findings_of(spark, root)), expected)
    counts = streaming.finding_counts_of(spark, root)
    batch_counts = raw_audit.findings_report(landing).where(F.col("findings") > 0).select("entity", "rule", "severity", "findings")
    assert_same_rows(rows_of_spark(counts), rows_of_spark(batch_counts))


def test_receipt_upsert_stream_equals_batch_merge(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    landing = spark.read.parquet(f"{folder}/landing_lines.parquet")
    receipts = spark.read.parquet(f"{folder}/fact_receipt.parquet")
    work = tempfile.mkdtemp(prefix="rw-upsert-")
    source, root, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    chunks = _split(spark, landing, parts=4, seed=11)
    _run_in_batches(chunks, source, lambda: streaming.receipt_upsert_stream(spark, source, root, ckpt))
    expected = rows_of_spark(load.upsert_receipts(landing, receipts))
    assert_same_rows(rows_of_spark(streaming.merged_receipts_of(spark, root, receipts)), expected)
    set_aside = spark.read.parquet(f"{root}/quarantine").select("file_path", "line_no", "reason", "line")
    assert_same_rows(rows_of_spark(set_aside), rows_of_spark(raw_audit.quarantine(landing)))


def test_brand_month_stream_equals_rank_history_counts(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    receipts = spark.read.parquet(f"{folder}/fact_receipt.parquet")
    brands = spark.read.parquet(f"{folder}/dim_brand.parquet")
    items = spark.read.parquet(f"{folder}/fact_receipt_item.parquet")
    work = tempfile.mkdtemp(prefix="rw-brand-")
    source, out, ckpt = f"{work}/src", f"{work}/counts", f"{work}/ckpt"
    rows = items.collect()
    random.Random(3).shuffle(rows)
    chunks = [spark.createDataFrame(rows[i::3], items.schema) for i in range(3)]
    _run_in_batches(chunks, source, lambda: streaming.brand_month_receipts_stream(spark, source, receipts, brands, out, ckpt))
    expected = business.brand_rank_history(receipts, items, brands).select("scan_month", "brand_name", "receipt_count")
    assert_same_rows(rows_of_spark(spark.read.parquet(out)), rows_of_spark(expected))
