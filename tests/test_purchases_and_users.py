"""Resubmitted purchases, linked accounts, user history and the lapse forecast on hand-made tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from receiptwise.plans import purchases, users

RECEIPTS = "receipt_id string, user_id string, purchase_date_id int, scan_date_id int"
ITEMS = "receipt_id string, barcode string, final_price decimal(10,2), quantity_purchased int, description string"
USERS = "user_id string, last_login timestamp, state string, role string, active boolean"


def test_resubmitted_receipts_compare_lines_as_multisets(spark):
    basket = [("a", "1.00", 1), ("a", "1.00", 1), (None, None, 2)]
    baskets = {"r3": basket, "r1": basket[::-1], "r2": [basket[0], basket[2], basket[2]], "r4": basket, "r5": basket[:2], "r6": basket[:2],
               "r7": [("a", None, 1)] * 3, "r8": [(None, None, 1)] * 3, "r9": basket}
    items = [(i, b, p and Decimal(p), q, f"{i} {k}") for i, lines in baskets.items() for k, (b, p, q) in enumerate(lines)]
    dates = {i: 20260901 for i in baskets} | {"r4": 20260902, "r9": None}
    headers = [(i, f"u{i[1]}", d, None) for i, d in dates.items()] + [("r3", "u3", 20260901, None), ("r3", None, 20260901, None), ("r1", "u3", 20260902, None)]
    got = purchases.resubmitted_receipts(spark.createDataFrame(headers, RECEIPTS), spark.createDataFrame(items, ITEMS)).drop("user_ids").collect()
    assert sorted(map(tuple, got)) == [(20260901, "r1", ["r1", "r3"], 3, 2), (20260902, "r1", ["r1", "r4"], 3, 2)]


def test_accounts_are_linked_through_chains(spark):
    chain = [(1, f"p{k}", [f"u{k:02}", f"u{k + 1:02}"]) for k in range(20)]
    random.Random(1).shuffle(chain)
    rows = [*chain, (2, "q", ["x", "y", "z"]), (3, "q", ["y", "z"]), (4, "own", ["alone"]), (5, "none", [])]
    table = spark.createDataFrame(rows, "purchase_date_id int, first_receipt_id string, user_ids array<string>")
    got = {r.user_id: tuple(r)[1:] for r in purchases.linked_accounts(table).collect()}
    assert got == {f"u{k:02}": ("u00", 21, 1 if k in (0, 20) else 2) for k in range(21)} | {"x": ("x", 3, 1), "y": ("x", 3, 2), "z": ("x", 3, 2)}


def test_user_history(spark):
    login = lambda day: dt.datetime(2026, 1, day)
    first = [("a", login(1), "WI", "consumer", True), ("a", login(2), "TX", "consumer", None), ("b", None, None, None, None), (None, login(1), "CA", None, True),
             ("c", login(1), "CA", None, False), ("c", login(1), "CA", None, True)]
    second = [("a", login(9), "CA", "consumer", None), ("b", login(5), None, None, None), ("d", None, "NY", None, True)]
    third = [("a", None, "TX", "consumer", None), ("c", None, "CA", None, False)]
    one, two = dt.date(2026, 12, 15), dt.date(2026, 12, 22)
    seen = [(day, spark.createDataFrame(rows, USERS)) for day, rows in ((None, first), (one, second), (two, third))]
    got = {(r.user_id, r.version): (r.state, r.active, r.valid_from, r.valid_to, r.is_current) for r in users.user_history(seen).collect()}
    assert got == {
        ("a", 1): ("TX", None, None, one, False), ("a", 2): ("CA", None, one, two, False), ("a", 3): ("TX", None, two, None, True),
        ("b", 1): (None, None, None, None, True), ("c", 1): ("CA", True, None, two, False), ("c", 2): ("CA", False, two, None, True),
        ("d", 1): ("NY", True, one, None, True),
    }


def test_lapse_forecast_learns_from_the_past_alone(spark, tmp_path):
    rng, as_of = random.Random(4), dt.date(2026, 9, 1)
    rows = [(None, "u1", None, 20260831), ("r", None, None, 20260831), ("r", "nodate", None, None)]
    for user in range(120):
        often = user % 2
        day = dt.date(2025, 9, 1) + dt.timedelta(rng.randrange(20))
        while day < as_of + dt.timedelta(30):
            rows.append((f"r{len(rows)}", f"u{user}", None, users._key(day)))
            day += dt.timedelta(rng.randrange(1, 12) if often else rng.randrange(25, 110))
    forecast = lambda given, out: {r.user_id: tuple(r)[1:] for r in users.lapse_forecast(spark.createDataFrame(given, RECEIPTS), as_of, out).collect()}
    got = forecast(rows, f"{tmp_path}/a")
    quality = spark.read.parquet(f"{tmp_path}/a/quality").first()
    assert quality.users == len(got) and quality.area_under_roc > 0.8 and (tmp_path / "a" / "model").exists()
    assert "nodate" not in got and all(0 <= p <= 1 for _, p in got.values())
    first, last = users._key(as_of - dt.timedelta(180)), users._key(as_of)
    assert all(n == sum(r[1] == user and r[0] is not None and first <= (r[3] or 0) < last for r in rows) for user, (n, _) in got.items())
    past = [r for r in rows if r[3] and r[3] < last]
    again = forecast(past, f"{tmp_path}/b")
    assert again.keys() == got.keys() and all(abs(again[u][1] - got[u][1]) < 1e-6 for u in got)
    # Nobody has a past to learn from.
    assert forecast([("r1", "u1", None, 20260830)], f"{tmp_path}/c") == {"u1": (1, 0.5)}
