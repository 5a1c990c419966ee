"""Warehouse checks and field readings on small tables with written-out answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from receiptwise.functions import json as fields
from receiptwise.sources import store


def test_money_is_rounded_once_and_integers_are_whole(spark):
    written = ["1.00499999999999", '"1.00499999999999"', "1.005", "2.5e0", "5", "5.0", "5.00000000001", '"5"', "1e99", "true"]
    values = spark.createDataFrame([(w,) for w in written], "w string").select(F.parse_json("w").alias("v"))
    got = values.select(fields.decimal_value(F.col("v")).alias("money"), fields.int_value(F.col("v")).alias("whole")).collect()
    money = ["1.00", "1.00", "1.01", "2.50", "5.00", "5.00", "5.00", "5.00", None, None]
    assert [r.money for r in got] == [m and Decimal(m) for m in money]
    assert [r.whole for r in got] == [None, None, None, None, 5, 5, None, 5, None, None]


def test_numbers_keep_all_their_digits(spark):
    written = ["1.00499999999999999999", "5.0000000000000000000001", "1e7", "-0.0", "70", "0.70"]
    values = spark.createDataFrame([(w,) for w in written], "w string").select(F.parse_json("w").alias("v"))
    got = values.select(fields.decimal_value(F.col("v")).alias("money"), fields.int_value(F.col("v")).alias("whole"), fields.json_text(F.col("v")).alias("text")).collect()
    assert [r.money for r in got] == list(map(Decimal, ["1.00", "5.00", "10000000.00", "0.00", "70.00", "0.70"]))
    assert [r.whole for r in got] == [None, None, 10_000_000, 0, 70, None]
    assert [r.text for r in got][2:] == ["10000000", "0", "70", "0.7"]
    equal = ["1e20", "100000000000000000000", "100000000000000000000.0", "-1e20", "1e-19", "2e-19", "0.0000000000000000001", "1", "1.0", "10e-1"]
    texts = [r[0] for r in spark.createDataFrame([(w,) for w in equal], "w string").select(fields.json_text(F.parse_json("w"))).collect()]
    assert texts == ["1E20", "1E20", "1E20", "-1E20", "1E-19", "2E-19", "1E-19", "1", "1", "1"]


def test_unreadable_commit_raises(spark, tmp_path):
    root = str(tmp_path)
    assert store.current_versions(spark, root) == {}
    store.commit(spark, root, {"dim_user": "v1"})
    assert store.current_versions(spark, root) == {"dim_user": "v1"}
    # Deliberately corrupted for this test.
    (tmp_path / "commits" / "commit=zz").mkdir()
    (tmp_path / "commits" / "commit=zz" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        store.current_versions(spark, root)
