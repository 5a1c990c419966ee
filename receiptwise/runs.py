"""One function per named query, each taking ``(spark, folder)``.

``folder`` holds the stored tables (``<name>.parquet``): the six warehouse
tables and ``landing_lines``. Each function pins the session settings the
package relies on (UTC, last-key-wins JSON), reads what it needs and returns a
lazy DataFrame; jobs that publish tables write them under the session's shared
checkpoint folder and return what they wrote, read back.

Questions that speak of "now" use :data:`AS_OF` here, so a run is reproducible;
the operator functions themselves default to the current time.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from receiptwise.functions.json import scan_landing
from receiptwise.operators import profiles, raw_audit, sketches, warehouse_checks
from receiptwise.plans import business, drops, engagement, jobs, keys, load, partners, purchases, removals, users
from receiptwise.session import configure, stable_folder, work_folder
from receiptwise.sources import store
from receiptwise.sources.tables import LANDING_TABLE, NEXT_LANDING_TABLE, Warehouse, table_path
from receiptwise.streaming import landing as streaming

# The clock the named queries run at: the landing drop's arrival.
AS_OF = "2026-12-15T00:00:00Z"


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, folder)


def _parsed(w: Warehouse) -> DataFrame:
    """The landing lines parsed once and checkpointed, for queries whose rules read the parse several times."""
    return scan_landing(w.landing).checkpoint(eager=True)


def _out(spark: SparkSession, folder: str, purpose: str) -> str:
    """Output folder of a job: the same for reruns over the same tables, another once a table has changed.

    Tables are told apart by name, size and modification time of their file or folder.
    """
    home = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = home.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(home)
    tables = sorted((t.getPath().getName(), t.getLen(), t.getModificationTime()) for t in listed)
    digest = hashlib.sha1(repr((folder.rstrip("/"), tables)).encode()).hexdigest()[:12]
    return stable_folder(spark, f"{purpose}/{digest}")


# ---------------------------------------------------------------- business questions


def top_brands_month(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.top_brands_month(w.receipts, w.items, w.brands, w.dates, AS_OF)


def brand_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.brand_rank_change(w.receipts, w.items, w.brands, w.dates, AS_OF)


def brand_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.brand_rank_history(w.receipts, w.items, w.brands)


def status_avg_spend(spark: SparkSession, folder: str) -> DataFrame:
    return business.status_avg_spend(_wh(spark, folder).receipts)


def status_total_items(spark: SparkSession, folder: str) -> DataFrame:
    return business.status_total_items(_wh(spark, folder).receipts)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return business.status_summary(_wh(spark, folder).receipts)


def new_user_top_brand_spend(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.new_user_top_brand_spend(w.users, w.receipts, w.items, w.brands, AS_OF)


def new_user_top_brand_txns(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.new_user_top_brand_txns(w.users, w.receipts, w.items, w.brands, AS_OF)


def cohort_brand_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.cohort_brand_summary(w.users, w.receipts, w.items, w.brands, AS_OF)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.category_share(w.receipts, w.items, w.brands)


def late_scan_trend(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return business.late_scan_trend(w.receipts, w.dates)


def signup_retention(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return engagement.signup_retention(w.users, w.receipts, last_month=202612)


def user_points_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.user_points_ledger(_wh(spark, folder).receipts)


def brand_pairs(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return engagement.brand_pairs(w.receipts, w.items, w.brands)


# ---------------------------------------------------------------- warehouse checks


def dq_user_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_checks.user_nulls(_wh(spark, folder).users)


def dq_receipt_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_checks.receipt_nulls(_wh(spark, folder).receipts)


def dq_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return warehouse_checks.total_mismatch(w.receipts, w.items)


def dq_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_checks.invalid_dates(_wh(spark, folder).dates, AS_OF)


def dq_duplicate_brand_codes(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_checks.duplicate_brand_codes(_wh(spark, folder).brands)


def dq_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return warehouse_checks.heavy_users(w.users, w.receipts)


def dq_high_spend(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_checks.high_spend(_wh(spark, folder).receipts)


def dq_item_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return warehouse_checks.item_count_mismatch(w.receipts, w.items)


def dq_brands_without_cpg(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return warehouse_checks.brands_without_cpg(w.brands, w.cpgs)


def dq_scan_delay(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return warehouse_checks.scan_delay(w.receipts, w.dates)


def dq_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return warehouse_checks.orphan_items(w.items, w.receipts)


def key_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_checks.key_constraint_audit(_wh(spark, folder).all_tables())


# ---------------------------------------------------------------- profiles


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return profiles.table_row_counts(w.all_tables(), w.landing)


def users_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.users_by_state(_wh(spark, folder).users)


def cpg_brand_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return profiles.cpg_brand_counts(w.cpgs, w.brands)


def avg_items_per_receipt(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return profiles.avg_items_per_receipt(w.receipts, w.items)


def receipts_by_scan_month(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.receipts_by_scan_month(_wh(spark, folder).receipts)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_profile(_wh(spark, folder).all_tables())


def duplicate_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_rows_audit(_wh(spark, folder).all_tables())


# ---------------------------------------------------------------- sketches


def approx_top_brands_month(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return sketches.approx_top_brands_month(w.receipts, w.items, w.brands, w.dates, AS_OF)


def approx_brand_user_reach(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return sketches.approx_brand_user_reach(w.receipts, w.items, w.brands)


def approx_spend_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_spend_percentiles(_wh(spark, folder).receipts)


# ---------------------------------------------------------------- raw landing audit


def ndjson_scan(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.ndjson_scan(_wh(spark, folder).landing)


def ndjson_load_check(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.load_check(_wh(spark, folder).landing)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.write_quarantine(_wh(spark, folder).landing, _out(spark, folder, "quarantine"))


def json_negative_values(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.negative_values(_wh(spark, folder).landing)


def json_negative_by_record(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.negative_by_record(_wh(spark, folder).landing)


def json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.schema_drift(_wh(spark, folder).landing)


def json_field_types(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.field_types(_wh(spark, folder).landing)


def json_null_fields(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.null_fields(_wh(spark, folder).landing)


def json_empty_lists(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.empty_lists(_wh(spark, folder).landing)


def json_negative_measures(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.negative_measures(_wh(spark, folder).landing)


def json_date_format(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.date_format_checks(_wh(spark, folder).landing)


def json_missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.missing_dates(_wh(spark, folder).landing)


def json_id_type(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.id_type(_wh(spark, folder).landing)


def json_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.duplicate_ids(_wh(spark, folder).landing)


def json_id_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.id_uniqueness(_wh(spark, folder).landing)


def json_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.quality_audit(_wh(spark, folder).landing)


def json_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.key_profile(_wh(spark, folder).landing)


def findings_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.write_findings_report(_wh(spark, folder).landing, _out(spark, folder, "findings_report"))


def audit_entities(spark: SparkSession, folder: str) -> DataFrame:
    return raw_audit.audit_entities(_wh(spark, folder).landing)


def drop_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return load.drop_change_summary(w.landing, w.users, w.brands, w.receipts)


# ---------------------------------------------------------------- warehouse builders and merges


def build_dim_user(spark: SparkSession, folder: str) -> DataFrame:
    return load.build_dim_user(_wh(spark, folder).landing)


def build_dim_cpg(spark: SparkSession, folder: str) -> DataFrame:
    return load.build_dim_cpg(_wh(spark, folder).landing)


def build_dim_brand(spark: SparkSession, folder: str) -> DataFrame:
    return load.build_dim_brand(_wh(spark, folder).landing)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return load.calendar_for(_wh(spark, folder).receipts)


def build_fact_receipt(spark: SparkSession, folder: str) -> DataFrame:
    return load.build_fact_receipt(_wh(spark, folder).landing)


def build_fact_receipt_item(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return load.build_fact_receipt_item(w.landing, w.brands)


def _upsert(spark: SparkSession, folder: str, table: str) -> DataFrame:
    w = _wh(spark, folder)
    return jobs.upsert_table(_parsed(w), w.all_tables(), _out(spark, folder, "warehouse"), table)


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, "dim_user")


def upsert_brands(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, "dim_brand")


def upsert_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, "fact_receipt")


def upsert_receipt_items(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, "fact_receipt_item")


def load_landing_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return jobs.load_landing_to_warehouse(w.landing, w.all_tables(), _out(spark, folder, "warehouse"))


def warehouse_write(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return jobs.warehouse_write(w.all_tables(), _out(spark, folder, "warehouse_copy"))


# ---------------------------------------------------------------- published reports


def warehouse_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return jobs.warehouse_quality_report(w.all_tables(), _out(spark, folder, "quality_report"), AS_OF)


def business_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return jobs.business_report(w.all_tables(), _out(spark, folder, "business_report"), AS_OF)


def audit_landing_drop(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return jobs.audit_landing_drop(w.landing, _out(spark, folder, "landing_audit"))


# ---------------------------------------------------------------- streams


def _arriving(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds a table's files, and their name: the table's own folder, or one file beside the other tables."""
    path = table_path(folder, name)
    return (path, None) if store.is_folder(spark, path) else (folder, f"{name}.parquet")


def _landing_stream_state(spark: SparkSession, folder: str) -> str:
    root = _out(spark, folder, "stream_landing_audit")
    source, file_glob = _arriving(spark, folder, LANDING_TABLE)
    query = streaming.audit_landing_stream(spark, source, root, f"{root}/_checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return root


def stream_audit_landing(spark: SparkSession, folder: str) -> DataFrame:
    _wh(spark, folder)
    return streaming.findings_of(spark, _landing_stream_state(spark, folder))


def stream_findings_counts(spark: SparkSession, folder: str) -> DataFrame:
    _wh(spark, folder)
    counts = streaming.finding_counts_of(spark, _landing_stream_state(spark, folder))
    return counts.where(counts["findings"] > 0)


def stream_receipt_upsert(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    root = _out(spark, folder, "stream_receipt_upsert")
    source, file_glob = _arriving(spark, folder, LANDING_TABLE)
    query = streaming.receipt_upsert_stream(spark, source, root, f"{root}/_checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return streaming.merged_receipts_of(spark, root, w.receipts)


def stream_brand_month_receipts(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    root = _out(spark, folder, "stream_brand_month_receipts")
    source, file_glob = _arriving(spark, folder, "fact_receipt_item")
    query = streaming.brand_month_receipts_stream(
        spark, source, w.receipts, w.brands, f"{root}/counts", f"{root}/_checkpoint", file_glob=file_glob
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/counts")


# ---------------------------------------------------------------- successive drops


def load_successive_drops(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return drops.load_successive_drops([w.landing, w.next_landing], w.all_tables(), work_folder(spark, "successive_drops"))


def refresh_brand_months(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return drops.refresh_brand_months(w.landing, w.all_tables(), work_folder(spark, "brand_months"))


def revert_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Both drops are loaded first, into a warehouse of this run's own."""
    w, root = _wh(spark, folder), work_folder(spark, "reverted_drop")
    store.write_tables(spark, {name: w.table(name) for name in drops.DROP_TABLES}, root)
    drops.load_successive_drops([w.landing, w.next_landing], {}, root)
    return drops.revert_drop(1, [w.next_landing], root)


def archive_receipts(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return removals.archive_receipts({"fact_receipt": w.receipts, "fact_receipt_item": w.items}, work_folder(spark, "archive"), 20250101)


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    tables = {name: w.table(name) for name in ("dim_user", "fact_receipt", "fact_receipt_item", LANDING_TABLE, NEXT_LANDING_TABLE)}
    return removals.erase_users(tables, work_folder(spark, "erased_users"))


def enforce_keys(spark: SparkSession, folder: str) -> DataFrame:
    return keys.enforce_keys(_wh(spark, folder).all_tables(), work_folder(spark, "enforced_keys"))


# ---------------------------------------------------------------- purchases and users over time


def _resubmitted(w: Warehouse) -> DataFrame:
    return purchases.resubmitted_receipts(*purchases.merged_facts([w.landing, w.next_landing], w.receipts, w.items))


def resubmitted_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _resubmitted(_wh(spark, folder)).drop("user_ids")


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.linked_accounts(_resubmitted(_wh(spark, folder)))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    drops_seen = [(dt.date(2026, 12, 15), w.landing), (dt.date(2026, 12, 22), w.next_landing)]
    return users.user_history([(None, w.users), *[(day, load.build_dim_user(lines)) for day, lines in drops_seen]])


def user_lapse_forecast(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return users.lapse_forecast(w.receipts, dt.date(2026, 11, 15), work_folder(spark, "lapse_forecast"))


# ---------------------------------------------------------------- partners


def manufacturer_reports(spark: SparkSession, folder: str) -> DataFrame:
    return partners.manufacturer_reports(_wh(spark, folder).all_tables(), _out(spark, folder, "manufacturer_reports"))


def brand_switching(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return partners.brand_switching(w.receipts, w.items, w.brands, (20251215, 20260614), (20260615, 20261214))
