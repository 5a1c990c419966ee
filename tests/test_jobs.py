"""Jobs that publish tables: strict mode, reruns and all-at-once commits."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from receiptwise.plans import jobs
from receiptwise.sources import store
from receiptwise.sources.tables import WAREHOUSE_TABLES, Warehouse

LINES = "file_path string, line_no bigint, line string"


def test_strict_drop_audit_fails_after_writing(spark):
    # Made-up lines: one good record and one cut-short line.
    lines = [("d/users.json", 0, json.dumps({"_id": {"$oid": "a"}, "lastLogin": None})), ("d/users.json", 1, '{"_id":')]
    landing = spark.createDataFrame(lines, LINES)
    out = tempfile.mkdtemp(prefix="rw-audit-")
    with pytest.raises(jobs.InvalidLandingError):
        jobs.audit_landing_drop(landing, out, strict=True)
    findings = {(r["record_index"], r["rule"]) for r in spark.read.parquet(f"{out}/findings").collect()}
    assert (1, "invalid_json") in findings and (0, "null_field") in findings
    assert [r["line_no"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [1]
    summary = jobs.audit_landing_drop(landing, out, strict=False)
    assert summary.where("rule = 'invalid_json' AND findings = 1").count() == 1


def _snapshot(spark, root):
    return {t: sorted(map(tuple, df.collect()), key=repr) for t, df in store.read_current(spark, root).items()}


def test_load_rerun_gives_same_tables(spark, smallest):
    w = Warehouse(spark, smallest)
    root = tempfile.mkdtemp(prefix="rw-load-")
    first = {r["table_name"]: r["rows"] for r in jobs.load_landing_to_warehouse(w.landing, w.all_tables(), root).collect()}
    after_first = _snapshot(spark, root)
    second = {r["table_name"]: r["rows"] for r in jobs.load_landing_to_warehouse(w.landing, w.all_tables(), root).collect()}
    assert first == second and set(first) == set(WAREHOUSE_TABLES)
    assert _snapshot(spark, root) == after_first
    assert first["dim_date"] == w.dates.count()
    audits = os.listdir(os.path.join(root, "key_audit"))
    assert len([a for a in audits if a.startswith("run=")]) == 2
