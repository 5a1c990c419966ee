"""Lines nested far deeper than the JSON parser can follow, through the scan, the audit and a load.

The lines are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from receiptwise.functions.walk import read_json, walk_json
from receiptwise.operators import raw_audit
from receiptwise.plans import jobs, load
from receiptwise.sources.tables import DIM_BRAND_SCHEMA, DIM_CPG_SCHEMA, DIM_USER_SCHEMA, FACT_RECEIPT_ITEM_SCHEMA, FACT_RECEIPT_SCHEMA

LANDING = "file_path string, line_no bigint, line string"


def nested(levels: int, inside: str = "-3") -> str:
    """``levels`` containers, objects and arrays in turn."""
    return '[{"y":' * (levels // 2) + inside + "}]" * (levels // 2)


def deep_drop(spark, levels: int):
    start = '{"_id":{"$oid":"r1"},"totalSpent":"1.00","rewardsReceiptItemList":[{"barcode":"b"}],"n":-4,"x":'
    lines = [start + nested(levels) + "}", start + nested(levels) + "} x", nested(levels), start + nested(levels)[:-1] + "}"]
    lines += ['{"_id":{"$oid":"r2"}}', "[" * 1200 + "]" * 1200, '{"wide":[' + ",".join(["[-1]"] * 1500) + '],"a":{"b":-2}}']
    return spark.createDataFrame([("in/receipts.json", i, line) for i, line in enumerate(lines)], LANDING), lines


@pytest.mark.parametrize("levels", [3_000, 100_000])
def test_scan_and_audit_of_deep_lines(spark, levels):
    landing, lines = deep_drop(spark, levels)
    scanned = {r.line_no: (r.is_valid, r.is_object) for r in raw_audit.ndjson_scan(landing).collect()}
    assert scanned == {0: (True, True), 1: (False, False), 2: (True, False), 3: (False, False), 4: (True, True), 5: (True, False), 6: (True, True)}
    assert {r.line_no: r.line for r in raw_audit.quarantine(landing).collect()} == {i: lines[i] for i in (1, 2, 3, 5)}
    deepest = "x" + "[0].y" * (levels // 2)
    found = raw_audit.quality_audit(landing).where("rule = 'negative_value'").collect()
    assert {(r.record_index, r.path, r.value) for r in found} == {(0, deepest, "-3.0"), (0, "n", "-4.0"), (6, "a.b", "-2.0")}


def test_deep_lines_are_loaded(spark, tmp_path):
    landing, _ = deep_drop(spark, 100_000)
    empty = {"dim_user": DIM_USER_SCHEMA, "dim_cpg": DIM_CPG_SCHEMA, "dim_brand": DIM_BRAND_SCHEMA,
             "fact_receipt": FACT_RECEIPT_SCHEMA, "fact_receipt_item": FACT_RECEIPT_ITEM_SCHEMA}
    tables = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}
    tables["dim_date"] = load.build_dim_date(spark, "2026-01-01", "2026-01-02")
    rows = {r.table_name: r.rows for r in jobs.load_landing_to_warehouse(landing, tables, str(tmp_path)).collect()}
    assert (rows["fact_receipt"], rows["fact_receipt_item"]) == (2, 1)


def test_reader_equals_the_standard_library():
    texts = ["", " ", "1", "-0", "01", "1 2", '"a', '"\\u00e9\\n"', '"\t"', "[1,]", "[,1]", "[]", "[1", '{"a":1,}', '{"a"}', "{1:2}", '{"a":1,"a":-2}',
             "{}", "{]", "[}", "nul", "null", "NaN", "[[],{}]", ' {"a" : [ {"b":"-1"} , 2 ]}\n', "1,2", "]", '{"a":1]', "[1:2]", "{,}", "tru e", "[1 2]"]
    for text in texts:
        try:
            expected = json.loads(text, parse_constant=lambda name: 1 / 0)
        except (ValueError, ZeroDivisionError):
            with pytest.raises(ValueError, match="not exactly one"):
                read_json(text)
        else:
            assert read_json(text) == (expected, text)
    assert read_json('{"a":[1,{"b":[2]},[]],"c":{}}', 1)[1] == '{"a":[],"c":{}}'
    assert read_json('{"a":[1,{"b":[2]},[]]}', 2)[1] == '{"a":[1,{},[]]}'
    assert walk_json('{"[0]":[{"b.c":-1}]}', "p") == [("p.[0][0].b.c", -1.0)]
