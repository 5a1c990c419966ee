"""Raw-record audit: whole landing tables against the Python model, and hand-made edge records."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

from receiptwise.operators import raw_audit

from . import audit_model
from .conftest import data_dir

LINES = "file_path string, line_no bigint, line string"


def _landing_rows(folder: str) -> list[tuple]:
    path = os.path.join(folder, "landing_lines.parquet")
    return duckdb.connect().execute(f"SELECT file_path, line_no, line FROM read_parquet('{path}')").fetchall()


def _norm_finding(row) -> tuple:
    file, index, rule, path, value = row
    if rule == "negative_value":
        value = float(value)
        value = "nan" if math.isnan(value) else round(value, 6)
    elif rule != "date_valid" and rule != "duplicate_oid":
        value = None
    return (file, index, rule, path, value)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quality_audit_matches_model(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    rows = _landing_rows(folder)
    landing = spark.createDataFrame(rows, LINES)
    got = raw_audit.quality_audit(landing).select("file", "record_index", "rule", "path", "value").collect()
    actual = sorted((_norm_finding(tuple(r)) for r in got), key=repr)
    expected = sorted((_norm_finding(r) for r in audit_model.audit(rows)), key=repr)
    assert len(actual) == len(expected)
    assert actual == expected


def _landing(spark, records, name="landing/x/receipts.json"):
    lines = [(name, i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(lines, LINES)


def _rules(df) -> set[tuple]:
    return {(r["record_index"], r["rule"], r["path"]) for r in df.collect()}


def test_small_file_with_one_fault_of_each_kind(spark):
    # Made-up records of a file whose name requires no dates.
    records = [
        {"_id": {"$oid": "aa"}, "tag": "x", "": {"b": 1}, "b": 1},
        {"_id": {"$oid": "bb"}, "tag": "x", "": {"b": -1}, "b": -2},
        {"_id": {"$oid": 7}, "tag": None, "": {"b": 1}, "b": 1},
        {"_id": {"$oid": 7.0}, "tag": "x", "": {"b": 1}, "b": 1},
    ]
    landing = _landing(spark, records, "drop/notes.json")
    exponent = spark.createDataFrame([("drop/notes.json", 4, '{"_id": {"$oid": 7e0}, "tag": [], "": 0, "b": 1}')], landing.schema)
    found = {(r["record_index"], r["rule"], r["path"], r["value"]) for r in raw_audit.quality_audit(landing.union(exponent)).collect()}
    assert found == {
        (1, "negative_value", ".b", "-1.0"), (1, "negative_value", "b", "-2.0"), (2, "null_field", "tag", None),
        (4, "empty_list", "tag", None), (2, "duplicate_oid", "_id.$oid", "7"),
        *((i, "oid_not_string", "_id", None) for i in (2, 3, 4)),
    }


def test_long_and_deep_lines_are_records(spark):
    lines = ['{"a": "' + "x" * 21_000_000 + '"}', '{"a": ' + "[" * 1_200 + "]" * 1_200 + "}", "{'a': 1}", '{"a": NaN}', '{"a": 1} 2']
    rows = [("drop/notes.json", i, line) for i, line in enumerate(lines)]
    scanned = raw_audit.ndjson_scan(spark.createDataFrame(rows, "file_path string, line_no bigint, line string"))
    assert {r.line_no for r in scanned.where("is_valid").collect()} == {0, 1}


def test_edge_records(spark):
    dates = {k: {"$date": 1611955498184} for k in audit_model.REQUIRED["receipts"]}
    base = {"rewardsReceiptStatus": "ACCEPTED", "itemCount": 1, "rewardsReceiptItemList": [{"price": "2.50"}], **dates}

    def rec(i, **change):
        r = {"_id": {"$oid": f"id{i}"}, **base}
        for k, v in change.items():
            if v is KeyError:
                r.pop(k)
            else:
                r[k] = v
        return r

    records = [
        rec(0),
        rec(1, itemCount=-2),
        rec(2, itemCount="-2"),
        rec(3, rewardsReceiptItemList=[{"price": "-2.50"}, -7]),
        rec(4, itemCount=None, rewardsReceiptItemList=[]),
        rec(5, purchaseDate=KeyError),
        rec(6, createDate="2021-01-29", modifyDate={"$date": "5"}),
        rec(7, finishedDate=None),
        rec(8, _id={"$oid": 7}),
        rec(9, _id="x"),
        rec(10, _id={"$oid": "id0"}),
        {"_id": {"$oid": "id11"}},
    ]
    landing = _landing(spark, records)
    found = {(i, rule, path) for i, rule, path in _rules(raw_audit.quality_audit(landing)) if rule != "date_valid"}
    expected = {
        (1, "negative_value", "itemCount"),
        (1, "negative_measure", "itemCount"),
        (2, "negative_value", "itemCount"),
        (3, "negative_value", "rewardsReceiptItemList[0].price"),
        (4, "null_field", "itemCount"),
        (4, "empty_list", "rewardsReceiptItemList"),
        (5, "schema_mismatch", None),
        (5, "date_missing", "purchaseDate"),
        (6, "date_wrong_shape", "createDate"),
        (6, "date_invalid", "modifyDate"),
        (7, "null_field", "finishedDate"),
        (7, "date_wrong_shape", "finishedDate"),
        (8, "oid_not_string", "_id"),
        (9, "id_wrong_shape", "_id"),
        (0, "duplicate_oid", "_id.$oid"),
        (11, "schema_mismatch", None),
        *[(11, "date_missing", k) for k in audit_model.REQUIRED["receipts"]],
    }
    assert found == expected


def test_strict_line_validity(spark):
    # Made-up broken lines: blank, trailing text, bare NaN, a bare array and a repeated key.
    lines = ['{"a":1}', "", "   ", '{"a":1} x', '{"a":1} }', "NaN", '{"a":NaN}', "[1]", "0,0],[0", "1]", '{"a":1,"a":-2}', ' {"b":2} ']
    landing = spark.createDataFrame([("d/users.json", i, s) for i, s in enumerate(lines)], LINES)
    scan = {r["line_no"]: (r["is_valid"], r["is_object"]) for r in raw_audit.ndjson_scan(landing).collect()}
    assert scan == {
        0: (True, True), 1: (False, False), 2: (False, False), 3: (False, False), 4: (False, False),
        5: (False, False), 6: (False, False), 7: (True, False), 8: (False, False), 9: (False, False),
        10: (True, True), 11: (True, True),
    }
    q = {(r["line_no"], r["reason"], r["line"]) for r in raw_audit.quarantine(landing).collect()}
    assert (7, "not_an_object", "[1]") in q and (1, "invalid_json", "") in q and len(q) == 9
    neg = raw_audit.negative_values(landing).collect()
    assert [(r["line_no"], r["path"], r["value"]) for r in neg] == [(10, "a", -2.0)]
    check = raw_audit.load_check(landing).collect()[0]
    assert (check["lines"], check["invalid_lines"], check["first_invalid_line_no"], check["status"]) == (12, 8, 1, "invalid_json")


def test_deep_nesting_beyond_unrolled_levels(spark):
    # Nested deeper than the unrolled levels: the exact walker finishes the rest.
    deep = {"a": [[{"b": {"c": [{"d": -1, "e": "-2.5e1", "f": [-3]}]}}]], "g": "-5d", "h": True, "i": " -inf "}
    landing = _landing(spark, [deep])
    for depth in (1, 2, 3, 8):
        got = {(r["path"], r["value"]) for r in raw_audit.negative_values(landing, max_depth=depth).collect()}
        assert got == {("a[0][0].b.c[0].d", -1.0), ("a[0][0].b.c[0].e", -25.0), ("i", -math.inf)}


def test_per_record_verdict_includes_clean_records(spark):
    landing = _landing(spark, [{"x": 1}, {"y": -1, "z": {"w": "-3"}}, "[2]"])
    got = {r["line_no"]: (r["negative_count"], r["negative_paths"]) for r in raw_audit.negative_by_record(landing).collect()}
    assert got == {0: (0, []), 1: (2, ["y", "z.w"])}


def test_schema_drift_keys(spark):
    landing = _landing(spark, [{"a": 1, "b": 2}, {"a": 1, "c": None}, {"b": 1, "a": 2}], "f/brands.json")
    got = [(r["line_no"], r["missing_keys"], r["extra_keys"]) for r in raw_audit.schema_drift(landing).collect()]
    assert got == [(1, ["b"], ["c"])]


def test_duplicate_ids_string_vs_number(spark):
    records = [{"_id": {"$oid": "1"}}, {"_id": {"$oid": 1}}, {"_id": {"$oid": 1}}, {"_id": {"$oid": "1"}}, {"_id": {"$oid": "1 "}}]
    landing = _landing(spark, records, "f/users.json")
    got = {(r["oid"], r["oid_is_string"], r["occurrences"], r["first_line_no"]) for r in raw_audit.duplicate_ids(landing).collect()}
    assert got == {("1", True, 2, 0), ("1", False, 2, 1)}
    verdict = raw_audit.id_uniqueness(landing).collect()[0]
    assert (verdict["duplicate_ids"], verdict["duplicated_records"], verdict["has_duplicates"]) == (2, 4, True)


def test_uniqueness_skipped_when_first_record_has_no_id(spark):
    landing = _landing(spark, [{"x": 1}, {"_id": {"$oid": "a"}}, {"_id": {"$oid": "a"}}], "f/users.json")
    assert raw_audit.id_uniqueness(landing).count() == 0
    assert not any(r["rule"] == "duplicate_oid" for r in raw_audit.quality_audit(landing).collect())


def test_findings_report_has_every_rule_with_zeros(spark):
    landing = _landing(spark, [{"_id": {"$oid": "a"}, "n": None}], "f/brands.json")
    rep = {r["rule"]: (r["findings"], r["severity"]) for r in raw_audit.findings_report(landing).collect()}
    assert set(rep) == set(raw_audit.RULES)
    assert rep["null_field"] == (1, "WARNING") and rep["date_valid"] == (0, "INFO")
