"""Business questions and simple warehouse checks on small tables with written-out answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from receiptwise.plans import business
from tests.test_drops import tables

AS_OF = "2026-01-20T00:00:00Z"  # January, so the month before lies in another year


def answers(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def shop(spark) -> dict:
    """Brands on receipts of December and January; one name has two ids, one brand has no name."""
    brands = {"a": "Ale", "a2": "Ale", "b": "Bun", "c": "Cod", "d": "ale", "n": None}
    bought = {
        ("jan1", 20260101): ["a", "a2", "b", "n"], ("jan2", 20260131): ["a", "b", "n", "d"], ("jan3", 20260115): ["b", "b", "unknown", None, "c"],
        ("dec1", 20251201): ["c", "a", "n"], ("dec2", 20251231): ["c", "b"], ("nov", 20251130): ["d"] * 9, ("feb", 20260201): ["d"] * 9, ("none", None): ["d"],
    }
    receipts = [{"receipt_id": r, "scan_date_id": day, "user_id": "u"} for r, day in bought]
    return tables(
        spark,
        dim_brand=[{"brand_id": i, "name": n} for i, n in brands.items()],
        dim_date=[{"date_id": 20260101}],
        fact_receipt=[*receipts, receipts[0]],  # a repeated row counts once
        fact_receipt_item=[{"receipt_id": r, "brand_id": b} for (r, _), ids in bought.items() for b in ids],
    )


def facts(shop: dict) -> list:
    return [shop[t] for t in ("fact_receipt", "fact_receipt_item", "dim_brand", "dim_date")]


def test_top_brands_break_ties_by_name_with_null_last(shop):
    got = answers(business.top_brands_month(*facts(shop), AS_OF))
    assert got == [("Bun", 3), ("Ale", 2), (None, 2), ("Cod", 1), ("ale", 1)]
    assert answers(business.top_brands_month(*facts(shop), AS_OF, top_n=2)) == [("Bun", 3), ("Ale", 2)]
    assert answers(business.top_brands_month(*facts(shop), "2026-02-10T00:00:00Z")) == []  # not in the calendar


def test_ranks_move_across_the_turn_of_the_year(shop):
    got = business.brand_rank_change(*facts(shop), AS_OF).select("brand_name", "current_rank", "previous_rank", "rank_change")
    # December: Cod 2, then Ale, Bun and the brand without a name with one receipt each.
    assert answers(got) == [("Bun", 1, 3, 2), ("Ale", 2, 2, 0), (None, 3, 4, 1), ("Cod", 4, 1, -3)]


def test_status_contests(spark):
    rows = [("ACCEPTED", "10.00", 5), ("ACCEPTED", None, None), ("REJECTED", "9.99", 2), ("REJECTED", "10.01", 3), ("accepted", "99.00", 99), (None, "99.00", 99)]
    receipts = spark.createDataFrame([(s, t and Decimal(t), n) for s, t, n in rows], "receipt_status string, total_spent decimal(10,2), purchased_item_count int")
    assert answers(business.status_avg_spend(receipts)) == [("ACCEPTED", Decimal("10.000000"))]
    assert answers(business.status_total_items(receipts)) == [("ACCEPTED", 5)]
    rejected = receipts.where("receipt_status = 'REJECTED'")
    assert answers(business.status_total_items(receipts.unionByName(rejected))) == [("REJECTED", 10)]
    assert answers(business.status_avg_spend(receipts.where("receipt_status = 'accepted'"))) == []


def test_new_users_start_exactly_six_months_ago(spark):
    users = [("new", dt.datetime(2025, 7, 20)), ("new", dt.datetime(2025, 8, 1)), ("old", dt.datetime(2025, 7, 19, 23, 59, 59)), ("undated", None), (None, dt.datetime(2026, 1, 1))]
    lines = [("r1", "a", 3, 2), ("r2", "b", 1, 1), ("r3", "b", 1, 1), ("r4", "c", 500, 9), ("r5", "c", 500, 9), ("r2", "b", None, 5)]
    owners = {"r1": "new", "r2": "new", "r3": "new", "r4": "old", "r5": None}
    t = tables(
        spark,
        dim_user=[{"user_id": u, "created_date": created} for u, created in users],
        dim_brand=[{"brand_id": b, "name": b.upper()} for b in "abc"],
        fact_receipt=[{"receipt_id": r, "user_id": u} for r, u in owners.items()],
        fact_receipt_item=[{"receipt_id": r, "brand_id": b, "final_price": p and Decimal(p), "quantity_purchased": q} for r, b, p, q in lines],
    )
    given = [t[n] for n in ("dim_user", "fact_receipt", "fact_receipt_item", "dim_brand")]
    # The user stored twice counts twice in the spend and once in the receipts.
    assert answers(business.new_user_top_brand_spend(*given, AS_OF)) == [("A", Decimal("12.00"))]
    assert answers(business.new_user_top_brand_txns(*given, AS_OF)) == [("B", 2)]
