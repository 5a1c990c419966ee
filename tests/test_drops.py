"""Successive drops, the monthly brand summary and enforced keys on hand-made tables, checked by hand or against a rebuild."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest

from receiptwise.plans import drops, jobs, keys, load
from receiptwise.sources import store
from receiptwise.sources.tables import SCHEMAS, Warehouse

LINES = "file_path string, line_no bigint, line string"
SCANNED = 1_788_220_800_000  # 2026-09-01


def receipt(name: str, modified: int | None, items: list | None, month: int = 0, **more) -> dict:
    out = {"_id": {"$oid": name}, "dateScanned": {"$date": SCANNED + month * 31 * 86_400_000}, **more}
    if modified is not None:
        out["modifyDate"] = {"$date": modified}
    if items is not None:
        out["rewardsReceiptItemList"] = [{"barcode": b, "finalPrice": p, "quantityPurchased": q} for b, p, q in items]
    return out


def landing(spark, folder: str, **files: list):
    rows = [(f"{folder}/{name}.json", i, r if isinstance(r, str) else json.dumps(r)) for name, records in files.items() for i, r in enumerate(records)]
    return spark.createDataFrame(rows, LINES)


def tables(spark, **rows: list[dict]) -> dict:
    """Warehouse tables with the given rows; columns left out are NULL."""
    full = {name: [tuple(r.get(f.name) for f in schema) for r in rows.get(name, [])] for name, schema in SCHEMAS.items()}
    return {name: spark.createDataFrame(full[name], schema) for name, schema in SCHEMAS.items()}


@pytest.fixture
def initial(spark):
    return tables(
        spark,
        dim_brand=[{"brand_id": "b1", "barcode": "1", "name": "Old"}, {"brand_id": "b2", "barcode": "2", "name": "Two"}, {"brand_id": "b2", "barcode": "2", "name": None}],
        fact_receipt=[{"receipt_id": i, "scan_date_id": d} for i, d in [("r0", 20260901), ("r1", 20260901), ("r1", 20260901), ("r2", 20260801), ("r3", None), (None, 20260801)]],
        fact_receipt_item=[{"receipt_id": i, "brand_id": b, "final_price": None if p is None else Decimal(p), "quantity_purchased": q}
                           for i, b, p, q in [("r0", "b1", 2, 3), ("r1", "b2", 1, 1), ("r2", "b2", None, None), ("r2", "b9", 5, 1), (None, "b1", 1, 1), ("r3", "b1", 1, 1)]],
    )


def test_older_versions_never_replace_newer_ones(spark, initial, tmp_path):
    root = str(tmp_path)
    first = landing(spark, "in/1", receipts=[receipt("r1", 50, [("1", "1", 1)]), receipt("n1", 50, []), receipt("n2", None, [("1", "1", 1)]), "[1]"],
                    users=[{"_id": {"$oid": "u1"}}])
    second = landing(spark, "in/2", receipts=[receipt("r1", 40, []), receipt("n1", 50, [("2", "3", 1), ("2", "3", 1)]), receipt("n2", None, None), receipt("n3", 1, None), "{"])
    reports = drops.load_successive_drops([first, second], initial, root).collect()
    got = {(r.drop_no, r.table_name): tuple(r)[2:] for r in reports}
    assert got[1, "fact_receipt"] == (2, 1, 0, 7) and got[1, "fact_receipt_item"] == (2, 1, 0, 7)
    # The older r1 stays out; n1 with an equal date and n2 without one rank by file.
    assert got[2, "fact_receipt"] == (1, 2, 1, 8) and got[2, "fact_receipt_item"] == (1, 2, 1, 8)
    assert got[1, "dim_user"] == (1, 0, 0, 1) and got[2, "dim_user"] == (0, 0, 0, 1) and len(got) == 10
    lines = Counter(r.receipt_id for r in store.read_current(spark, root)["fact_receipt_item"].collect())
    assert lines["r1"] == 1 and lines["n1"] == 2 and lines["n2"] == 0
    assert [r.reason for r in spark.read.parquet(f"{root}/quarantine").orderBy("drop").collect()] == ["not_an_object", "invalid_json"]
    again = drops.load_successive_drops([first, second], initial, root).collect()
    assert {r.table_name: r["rows"] for r in again} == {r.table_name: r["rows"] for r in reports if r.drop_no == 2}


def test_refreshed_summary_equals_a_rebuild(spark, initial, tmp_path):
    root = str(tmp_path)
    drop = landing(
        spark, "in/1",
        brands=[{"_id": {"$oid": "b1"}, "barcode": "1", "name": "New"}, {"_id": {"$oid": "b9"}, "barcode": "9", "name": "Nine"}],
        receipts=[receipt("r1", 1, [("2", "4.00", 2), ("9", None, 1)], month=1), receipt("r5", 1, [("1", "1.50", 2)]), receipt("r3", 1, [])],
    )
    got = drops.refresh_brand_months(drop, initial, root)
    expected = {
        (202608, "Two", 1, None, None), (202608, None, 1, None, None), (202608, "Nine", 1, 1, 5),
        (202609, "New", 2, 5, 9), (202610, "Two", 1, 2, 8), (202610, None, 1, 2, 8), (202610, "Nine", 1, 1, None),
    }
    assert {tuple(r) for r in got.collect()} == expected
    assert {tuple(r) for r in drops.refresh_brand_months(drop, initial, root).collect()} == expected


def test_refreshed_summary_equals_a_rebuild_of_whole_tables(spark, smallest, tmp_path):
    w, root = Warehouse(spark, smallest), str(tmp_path)
    drops.refresh_brand_months(w.landing, w.all_tables(), root)
    stored = store.read_current(spark, root)
    rebuilt = drops.month_sums(
        load.upsert_receipts(w.landing, w.receipts),
        load.upsert_receipt_items(w.landing, w.items, stored["dim_brand"]),
        load.upsert_brands(w.landing, w.brands, w.cpgs)[0],
    )
    summary = stored["brand_months"].select(rebuilt.columns)
    assert summary.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(summary).isEmpty() and not rebuilt.isEmpty()


def test_rejections_pass_from_parents_to_children(spark, tmp_path):
    given = tables(
        spark,
        dim_date=[{"date_id": 20260801}],
        dim_user=[{"user_id": "u1"}, {"user_id": "u1", "state": "WI"}, {"user_id": None}],
        dim_cpg=[{"cpg_id": "c1"}],
        dim_brand=[{"brand_id": "b1", "cpg_id": "c1"}, {"brand_id": "b2", "cpg_id": "c9"}, {"brand_id": "b3"}, {"brand_id": None, "cpg_id": "c9"}],
        fact_receipt=[{"receipt_id": "r1", "user_id": "u1", "scan_date_id": 20260801}, {"receipt_id": "r1", "user_id": "u1"}, {"receipt_id": "r1", "user_id": "u7"},
                      {"receipt_id": "r2", "user_id": "u7"}, {"receipt_id": "r3"}, {"receipt_id": "r4", "finish_date_id": 20260802}],
        fact_receipt_item=[{"receipt_id": i, "brand_id": b} for i, b in [("r1", "b1"), ("r1", "b1"), ("r1", "b2"), ("r2", "b1"), ("r3", None), ("r4", "b3"), (None, "b9")]],
    )
    got = {(r.table_name, r.outcome): r["rows"] for r in keys.enforce_keys(given, str(tmp_path)).collect()}
    expected = {  # null_key, unknown_parent, repeated_key, kept
        "dim_date": (0, 0, 0, 1), "dim_user": (1, 0, 1, 1), "dim_cpg": (0, 0, 0, 1), "dim_brand": (1, 1, 0, 2),
        "fact_receipt": (0, 3, 1, 2), "fact_receipt_item": (1, 3, 0, 3),
    }
    assert got == {(t, o): n for t, counts in expected.items() for o, n in zip(keys.OUTCOMES, counts, strict=True)}
    stored = store.read_current(spark, str(tmp_path))
    assert stored["fact_receipt"].schema == SCHEMAS["fact_receipt"] and stored["rejected_dim_brand"].count() == 2


def test_requested_files(spark, tmp_path):
    # Made-up files: a good one, one with a cut-short and a blank line, an empty one, and one in two parts.
    contents = {"users.json": '{"lastLogin":null}\n', "receipts.json": '{"a":1}\n{"a":\n\n', "brands.json": "",
                "a b%20+/brands.json/part-0": '{"_id":1}\n[2]\n', "a b%20+/brands.json/part-1": '{"x":1}\n'}
    for name, text in contents.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    asked = [f"{tmp_path}/in/{n}" for n in ("users.json", "receipts.json", "brands.json", "a b%20+/brands.json", "none.json")]
    out = f"{tmp_path}/out"
    got = [tuple(r)[1:] for r in sorted(jobs.audit_requested_files(spark, asked, out).collect(), key=lambda r: asked.index(r.file_path))]
    assert got == [("users", "ok", 1, 2), ("receipts", "invalid_json", 3, 8), ("brands", "empty_file", 0, 0), ("brands", "ok", 3, 3), ("none", "file_not_found", 0, 0)]
    written = {(r.file[len(str(tmp_path)) + 4 :], r.record_index, r.rule) for r in spark.read.parquet(f"{out}/findings").collect()}
    assert written >= {("receipts.json", 1, "invalid_json"), ("a b%20+/brands.json", 1, "not_an_object"), ("a b%20+/brands.json", 2, "schema_mismatch")}
    with pytest.raises(FileNotFoundError):
        jobs.audit_requested_files(spark, asked, out, strict=True)
    with pytest.raises(jobs.InvalidLandingError):
        jobs.audit_requested_files(spark, asked[:2], out, strict=True)
