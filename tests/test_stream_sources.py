"""Streams over tables that are folders of part files. All rows are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from receiptwise import runs
from receiptwise.plans import load
from receiptwise.sources.tables import SCHEMAS

from .compare import assert_same_rows, rows_of_spark


def _receipt(number: int, **fields) -> str:
    return json.dumps({"_id": {"$oid": f"r{number}"}, "userId": "u1", "totalSpent": "-2.50", "rewardsReceiptItemList": [], **fields})


@pytest.fixture
def folder(spark, tmp_path) -> str:
    lines = [("landing/1/receipts.json", i, _receipt(i % 7, purchasedItemCount=i)) for i in range(9)]
    lines.append(("landing/1/receipts.json", 9, "{cut"))
    spark.createDataFrame(lines, "file_path string, line_no bigint, line string").repartition(3).write.parquet(f"{tmp_path}/landing_lines.parquet")
    tables = {
        "fact_receipt": [{"receipt_id": f"r{i}", "scan_date_id": 20260100 + 100 * (i % 2) + 5} for i in range(9)],
        "fact_receipt_item": [{"receipt_id": f"r{i % 9}", "brand_id": f"b{i % 2}"} for i in range(40)],
        "dim_brand": [{"brand_id": "b0", "name": "one"}, {"brand_id": "b1", "name": None}],
    }
    for name, rows in tables.items():
        whole = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows]
        spark.createDataFrame(whole, SCHEMAS[name]).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_audit_of_a_table_in_part_files(spark, folder):
    found = rows_of_spark(runs.stream_audit_landing(spark, folder))
    assert found
    assert_same_rows(found, rows_of_spark(runs.json_quality_audit(spark, folder)))


def test_counts_of_a_table_in_part_files(spark, folder):
    found = runs.json_quality_audit(spark, folder).groupBy("entity", "rule", "severity").agg(F.count(F.lit(1)).alias("findings"))
    counts = rows_of_spark(runs.stream_findings_counts(spark, folder))
    assert counts
    assert_same_rows(counts, rows_of_spark(found))


def test_merge_of_a_table_in_part_files(spark, folder):
    merged = rows_of_spark(runs.stream_receipt_upsert(spark, folder))
    assert len(merged) == 9
    landing, receipts = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("landing_lines", "fact_receipt"))
    assert_same_rows(merged, rows_of_spark(load.upsert_receipts(landing, receipts)))


def test_brand_months_of_a_table_in_part_files(spark, folder):
    # Lines 0 to 39 pair every receipt with both brands; receipts 0, 2, 4, 6 and 8 were scanned in January.
    expected = [(202601, "one", 5), (202602, "one", 4), (202601, None, 5), (202602, None, 4)]
    assert_same_rows(rows_of_spark(runs.stream_brand_month_receipts(spark, folder)), expected)


@pytest.mark.parametrize("lines", [[], [("landing/1/brands.json", 0, json.dumps({"_id": {"$oid": "b1"}, "name": "one"}))]])
def test_audit_of_a_drop_without_findings(spark, tmp_path, lines):
    spark.createDataFrame(lines, "file_path string, line_no bigint, line string").write.parquet(f"{tmp_path}/landing_lines.parquet")
    assert runs.stream_findings_counts(spark, str(tmp_path)).collect() == []
    assert runs.stream_audit_landing(spark, str(tmp_path)).collect() == []
