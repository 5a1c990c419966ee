"""Builders, merges and the all-or-nothing table store on small hand-made records."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

from receiptwise.plans import jobs, load
from receiptwise.sources import store
from receiptwise.sources.tables import DIM_BRAND_SCHEMA, DIM_USER_SCHEMA, FACT_RECEIPT_ITEM_SCHEMA

LINES = "file_path string, line_no bigint, line string"


def _lines(spark, name, records):
    return [(name, i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]


def _landing(spark, *files):
    rows = [row for name, records in files for row in _lines(spark, name, records)]
    return spark.createDataFrame(rows, LINES)


def test_build_dim_user_latest_position_and_strict_types(spark):
    users = [
        {"_id": {"$oid": "u1"}, "active": True, "state": "WI", "createdDate": {"$date": 0}},
        {"_id": {"$oid": "u1"}, "active": "true", "state": "wi", "role": 5, "createdDate": {"$date": "0"}},
        {"_id": {"$oid": 7}, "state": "TX"},
        {"_id": {"$oid": "u2"}, "lastLogin": {"$date": 253402300800000}, "signUpSource": " Email "},
        "not json",
    ]
    landing = _landing(spark, ("a/users.json", users), ("a/brands.json", [{"_id": {"$oid": "u9"}}]))
    got = {r["user_id"]: r.asDict() for r in load.build_dim_user(landing).collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"]["active"] is None and got["u1"]["state"] == "wi" and got["u1"]["role"] is None
    assert got["u1"]["created_date"] is None
    assert got["u2"]["last_login"] is None and got["u2"]["sign_up_source"] == " Email "
    assert load.build_dim_user(landing).schema == DIM_USER_SCHEMA


def test_build_fact_receipt_versions_and_money(spark):
    day = int(dt.datetime(2026, 12, 14, 23, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    receipts = [
        {"_id": {"$oid": "r1"}, "modifyDate": {"$date": 2000}, "totalSpent": "10.005", "purchasedItemCount": "500.0",
         "dateScanned": {"$date": day}, "rewardsReceiptItemList": [{"barcode": "b1", "finalPrice": "1.5"}, 3, {"barcode": "zz"}]},
        # A later line holding an older version must not win.
        {"_id": {"$oid": "r1"}, "modifyDate": {"$date": 1000}, "totalSpent": "99.00", "rewardsReceiptItemList": []},
        {"_id": {"$oid": "r2"}, "totalSpent": 12345678901, "pointsEarned": "-inf", "bonusPointsEarned": 1.5},
        {"_id": {"$oid": "r2"}, "totalSpent": "7", "rewardsReceiptStatus": "Rejected "},
    ]
    landing = _landing(spark, ("x/receipts.json", receipts))
    got = {r["receipt_id"]: r.asDict() for r in load.build_fact_receipt(landing).collect()}
    assert got["r1"]["total_spent"] == Decimal("10.01") and got["r1"]["purchased_item_count"] == 500
    assert got["r1"]["scan_date_id"] == 20261214
    assert got["r2"]["total_spent"] == Decimal("7.00") and got["r2"]["receipt_status"] == "Rejected "
    brands = spark.createDataFrame(
        [("B2", None, "b1", None, None, None, "n", None), ("B1", None, "b1", None, None, None, "n", None)], DIM_BRAND_SCHEMA
    )
    items = load.build_fact_receipt_item(landing, brands)
    assert items.schema == FACT_RECEIPT_ITEM_SCHEMA
    got_items = sorted((r["receipt_id"], r["barcode"], r["brand_id"], r["final_price"]) for r in items.collect())
    assert got_items == [("r1", "b1", "B1", Decimal("1.50")), ("r1", "zz", None, None)]


def test_merge_keeps_null_keys_and_replaces_all_copies(spark):
    stored = spark.createDataFrame(
        [(None, None, None, None, None, None, "A"), ("u1", None, None, None, None, None, "B"),
         ("u1", None, None, None, None, None, "C"), ("u2", None, None, None, None, None, "D")],
        DIM_USER_SCHEMA,
    )
    landing = _landing(spark, ("d/users.json", [{"_id": {"$oid": "u1"}, "state": "Z"}]))
    once = load.upsert_users(landing, stored)
    got = sorted((r["user_id"] or "", r["state"]) for r in once.collect())
    assert got == [("", "A"), ("u1", "Z"), ("u2", "D")]
    twice = load.upsert_users(landing, once)
    assert sorted((r["user_id"] or "", r["state"]) for r in twice.collect()) == got


def test_receipt_items_replaced_only_for_receipts_in_the_drop(spark):
    stored = spark.createDataFrame(
        [("r1", None, "old", None, None, Decimal("1.00"), None, None, "1", None, None, None, None, None),
         ("r9", None, "keep", None, None, Decimal("1.00"), None, None, "1", None, None, None, None, None),
         (None, None, "orphan", None, None, Decimal("1.00"), None, None, "1", None, None, None, None, None)],
        FACT_RECEIPT_ITEM_SCHEMA,
    )
    brands = spark.createDataFrame([], DIM_BRAND_SCHEMA)
    landing = _landing(spark, ("d/receipts.json", [{"_id": {"$oid": "r1"}}]))
    got = sorted(r["barcode"] for r in load.upsert_receipt_items(landing, stored, brands).collect())
    assert got == ["keep", "orphan"]


def test_store_commits_all_tables_together(spark):
    root = tempfile.mkdtemp(prefix="rw-store-")
    a = spark.createDataFrame([(1,)], "date_id int")
    store.write_tables(spark, {"dim_date": a}, root)
    # A version written without a commit is never read.
    store.write_table("dim_date", spark.createDataFrame([(2,)], "date_id int"), root, store.new_version())
    assert [r["date_id"] for r in store.read_current(spark, root)["dim_date"].collect()] == [1]


def test_warehouse_write_round_trip(spark, smallest):
    from receiptwise.sources.tables import Warehouse

    w = Warehouse(spark, smallest)
    root = tempfile.mkdtemp(prefix="rw-wh-")
    got = {r["table_name"]: (r["rows"], r["columns"]) for r in jobs.warehouse_write(w.all_tables(), root).collect()}
    for name, df in w.all_tables().items():
        assert got[name] == (df.count(), len(df.columns))
    back = store.read_current(spark, root)
    original = w.table("fact_receipt").exceptAll(back["fact_receipt"]).count()
    assert original == 0 and back["fact_receipt"].exceptAll(w.table("fact_receipt")).count() == 0


def test_bucketed_facts_join_without_shuffle(spark, smallest):
    import contextlib
    import io

    from receiptwise.sources.tables import Warehouse

    w = Warehouse(spark, smallest)
    location = tempfile.mkdtemp(prefix="rw-bucketed-")
    names = store.save_bucketed(
        {"fact_receipt": w.receipts, "fact_receipt_item": w.items}, "rw_test_wh", location, buckets=4
    )
    r = spark.table(names["fact_receipt"])
    i = spark.table(names["fact_receipt_item"])
    joined = r.join(i, "receipt_id")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        plan = out.getvalue()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == w.receipts.join(w.items, "receipt_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_calendar_matches_stored_valid_days(spark, smallest):
    from receiptwise.sources.tables import DIM_DATE_SCHEMA, Warehouse

    w = Warehouse(spark, smallest)
    cal = load.calendar_for(w.receipts)
    assert [(f.name, f.dataType) for f in cal.schema] == [(f.name, f.dataType) for f in DIM_DATE_SCHEMA]
    built = {r["date_id"]: tuple(r) for r in cal.collect()}
    stored = [tuple(r) for r in w.dates.where("full_date IS NOT NULL").collect()]
    covered = [r for r in stored if r[0] in built]
    assert covered and all(built[r[0]] == r for r in covered)
    assert len(built) == len(set(built))
    first = load.build_dim_date(spark, "2024-02-28", "2024-03-01").collect()
    assert [(r["date_id"], r["day_of_week"], r["is_weekend"]) for r in first] == [
        (20240228, 3, False), (20240229, 4, False), (20240301, 5, False)
    ]
