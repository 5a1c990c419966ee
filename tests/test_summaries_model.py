"""Summaries of the landing drop and the warehouse against plain-Python models and reference SQL."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from receiptwise import runs

from . import audit_model
from .conftest import data_dir


def _lines(folder):
    path = os.path.join(folder, "landing_lines.parquet")
    return duckdb.connect().execute(f"SELECT file_path, line_no, line FROM read_parquet('{path}')").fetchall()


def _records(lines):
    out = []
    for path, no, line in lines:
        ok, doc = audit_model.parse(line)
        if ok and isinstance(doc, dict):
            out.append((path, no, doc))
    return out


def _kind(v):
    if v is None:
        return "nulls"
    if isinstance(v, bool):
        return "booleans"
    if isinstance(v, (int, float)):
        return "numbers"
    if isinstance(v, str):
        return "strings"
    return "lists" if isinstance(v, list) else "objects"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_key_profile_and_entities_match_model(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    lines = _lines(folder)
    recs = _records(lines)
    profile = collections.defaultdict(collections.Counter)
    for path, _, doc in recs:
        for k, v in doc.items():
            c = profile[(audit_model.entity(path), k)]
            c["records"] += 1
            c[_kind(v)] += 1
    cols = ["records", "nulls", "strings", "numbers", "booleans", "lists", "objects"]
    got = {(r["entity"], r["field"]): tuple(r[c] for c in cols) for r in runs.json_key_profile(spark, folder).collect()}
    assert got == {key: tuple(c[x] for x in cols) for key, c in profile.items()}

    findings = collections.Counter(f[0] for f in audit_model.audit(lines))
    expected = {}
    for path in {p for p, _, _ in lines}:
        mine = sorted((no, doc) for p, no, doc in recs if p == path)
        ent = audit_model.entity(path)
        expected[path] = (ent, len(mine), sorted(mine[0][1]) if mine else [], sorted(audit_model.REQUIRED.get(ent, ())),
                          findings.get(path, 0))
    got = {r["file_path"]: (r["entity"], r["records"], r["baseline_keys"], r["required_dates"], r["findings"])
           for r in runs.audit_entities(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_drop_change_summary_matches_model(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    recs = _records(_lines(folder))
    con = duckdb.connect()
    expected = {}
    for entity, table, key in (("users", "dim_user", "user_id"), ("brands", "dim_brand", "brand_id"),
                               ("receipts", "fact_receipt", "receipt_id")):
        known = {r[0] for r in con.execute(f"SELECT {key} FROM read_parquet('{folder}/{table}.parquet') WHERE {key} IS NOT NULL").fetchall()}
        copies = collections.Counter()
        without = 0
        for path, _, doc in recs:
            if path.rsplit("/", 1)[-1] != f"{entity}.json":
                continue
            idv = doc.get("_id")
            if isinstance(idv, dict) and isinstance(idv.get("$oid"), str):
                copies[idv["$oid"]] += 1
            else:
                without += 1
        new = sum(1 for i in copies if i not in known)
        expected[entity] = (len(copies), new, len(copies) - new, sum(1 for n in copies.values() if n > 1), without)
    cols = ["ids", "new_ids", "loaded_ids", "repeated_ids", "records_without_id"]
    got = {r["entity"]: tuple(r[c] for c in cols) for r in runs.drop_change_summary(spark, folder).collect()}
    assert got == expected
