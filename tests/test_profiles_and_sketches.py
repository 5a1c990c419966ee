"""Profiles against pandas brute force; sketch answers within their stated error."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from receiptwise import runs
from receiptwise.sources.tables import PRIMARY_KEYS, WAREHOUSE_TABLES

from .conftest import data_dir


def _pandas(folder: str, name: str) -> pd.DataFrame:
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").df()


def _row_key(df: pd.DataFrame) -> pd.Series:
    return df.astype(object).where(df.notna(), "<NULL>").astype(str).agg("\x1f".join, axis=1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_duplicate_rows_audit_brute_force(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    got = {r["table_name"]: tuple(r)[1:] for r in runs.duplicate_rows_audit(spark, folder).collect()}
    for name in WAREHOUSE_TABLES:
        pdf = _pandas(folder, name)
        full = _row_key(pdf)
        keys = PRIMARY_KEYS[name]
        complete = pdf[keys].notna().all(axis=1)
        sub = pd.DataFrame({"k": _row_key(pdf[keys])[complete], "row": full[complete]})
        per_key = sub.groupby("k").agg(n=("row", "size"), variants=("row", "nunique"))
        repeated = per_key[per_key.n > 1]
        expected = (len(pdf), full.nunique(), len(pdf) - full.nunique(), len(repeated), int((repeated.variants > 1).sum()))
        assert got[name] == expected, name


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_null_profile_brute_force(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"]) for r in runs.null_profile(spark, folder).collect()}
    for name in WAREHOUSE_TABLES:
        pdf = _pandas(folder, name)
        for col in pdf.columns:
            assert got[(name, col)] == (len(pdf), int(pdf[col].isna().sum())), (name, col)


def test_table_row_counts(spark, sf001):
    got = {r["table_name"]: (r["rows"], r["distinct_keys"]) for r in runs.table_row_counts(spark, sf001).collect()}
    for name in WAREHOUSE_TABLES:
        pdf = _pandas(sf001, name)
        assert got[name] == (len(pdf), pdf.iloc[:, 0].dropna().nunique())
    assert {"landing_receipts", "landing_users", "landing_brands"} <= set(got)
    assert got["landing_receipts"][0] == 836


def test_approx_brand_user_reach_within_error(spark, sf001):
    got = {(r["scan_month"], r["brand_name"]): r["users"] for r in runs.approx_brand_user_reach(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT CAST(r.scan_date_id // 100 AS INT), b.name, count(DISTINCT r.user_id)
        FROM read_parquet('{sf001}/fact_receipt.parquet') r
        JOIN read_parquet('{sf001}/fact_receipt_item.parquet') i ON r.receipt_id = i.receipt_id
        JOIN read_parquet('{sf001}/dim_brand.parquet') b ON i.brand_id = b.brand_id
        WHERE r.scan_date_id IS NOT NULL AND r.user_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for month, name, n in exact:
        est = got[(month, name)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_approx_spend_percentiles_within_error(spark, sf001):
    pdf = _pandas(sf001, "fact_receipt")
    pdf = pdf[pdf.total_spent.notna()]
    for r in runs.approx_spend_percentiles(spark, sf001).collect():
        group = pdf[pdf.receipt_status.isna()] if r["receipt_status"] is None else pdf[pdf.receipt_status == r["receipt_status"]]
        values = sorted(round(float(v), 2) for v in group.total_spent)
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == round(float(got), 2)]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_top_brands_month_within_error(spark, sf001):
    from receiptwise.plans.business import TOP_BRANDS_MONTH_SQL

    from .compare import duck

    exact_all = duck(sf001).execute(TOP_BRANDS_MONTH_SQL.replace("LIMIT 5", "")).fetchall()
    exact = {name: n for name, n in exact_all}
    e5 = sorted(exact.values(), reverse=True)[4]
    got = {r["brand_name"]: r["receipt_count"] for r in runs.approx_top_brands_month(spark, sf001).collect()}
    assert len(got) == 5
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.03 * exact[name]
        assert exact[name] >= 0.94 * e5
    for name, n in exact.items():
        if n > 1.06 * e5:
            assert name in got
