"""Physical plans: no cartesian or nested-loop joins, no row-at-a-time Python, filters and pruning at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from receiptwise import runs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


WAREHOUSE_QUERIES = [
    runs.top_brands_month, runs.brand_rank_change, runs.brand_rank_history, runs.status_avg_spend,
    runs.status_total_items, runs.status_summary, runs.cohort_brand_summary, runs.new_user_top_brand_spend,
    runs.new_user_top_brand_txns, runs.category_share, runs.late_scan_trend, runs.dq_user_nulls, runs.dq_receipt_nulls, runs.dq_total_mismatch,
    runs.dq_invalid_dates, runs.dq_duplicate_brand_codes, runs.dq_heavy_users, runs.dq_high_spend,
    runs.dq_item_count_mismatch, runs.dq_brands_without_cpg, runs.dq_scan_delay, runs.dq_orphan_items,
    runs.key_constraint_audit, runs.table_row_counts, runs.users_by_state, runs.cpg_brand_counts,
    runs.avg_items_per_receipt, runs.receipts_by_scan_month, runs.null_profile, runs.duplicate_rows_audit,
    runs.approx_top_brands_month, runs.approx_brand_user_reach, runs.approx_spend_percentiles,
]

RAW_QUERIES = [
    runs.ndjson_scan, runs.ndjson_load_check, runs.quarantine_bad_lines, runs.json_schema_drift,
    runs.json_field_types, runs.json_null_fields, runs.json_empty_lists, runs.json_negative_measures,
    runs.json_date_format, runs.json_missing_dates, runs.json_id_type, runs.json_duplicate_ids,
    runs.json_id_uniqueness, runs.json_key_profile, runs.build_dim_user, runs.build_dim_cpg,
    runs.build_dim_brand, runs.build_fact_receipt, runs.build_fact_receipt_item, runs.drop_change_summary,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("run", WAREHOUSE_QUERIES + RAW_QUERIES, ids=lambda r: r.__name__)
def test_no_cartesian_or_python(spark, sf001, run):
    plan = plan_of(run(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, word
    assert "MapInPandas" not in plan


def test_negative_walk_sends_only_findings_to_python(spark, sf001):
    plan = plan_of(runs.json_negative_values(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("MapInPandas") == 1
    for word in FORBIDDEN:
        assert word not in plan


def test_month_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(runs.top_brands_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(scan_date_id), GreaterThanOrEqual(scan_date_id,20261201), LessThan(scan_date_id,20261301)" in plan
    item_scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "brand_id" in line]
    assert item_scans and all("description" not in line for line in item_scans)


def test_distinct_brand_counts_spread_a_hot_brand_over_receipts(spark, sf001):
    import re

    plan = plan_of(runs.top_brands_month(spark, sf001))
    keys = re.findall(r"Exchange\s*\nInput.*\nArguments: hashpartitioning\(([^)]*)\)", plan)
    assert any("brand_name" in k and "receipt_id" in k for k in keys), keys


def test_heavy_users_count_receipts_per_user_before_the_join(spark, sf001):
    plan = plan_of(runs.dq_heavy_users(spark, sf001))
    tree = plan.split("\n\n")[0]
    join_at = min(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    below = tree.splitlines()[join_at:]
    assert any("HashAggregate" in line for line in below)
