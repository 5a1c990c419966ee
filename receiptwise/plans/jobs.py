"""Jobs that publish tables: audit a landing drop, load it, write the warehouse, report.

Each job takes its inputs as DataFrames and an output folder, writes its
tables, and returns a small summary DataFrame read back from what it wrote.
Written tables cut the lineage of later steps, so a lost executor re-runs at
most one step, and Spark's file commit protocol keeps half-written folders
invisible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptwise.functions.dates import as_of_instant
from receiptwise.functions.json import scan_landing
from receiptwise.operators import raw_audit, warehouse_checks
from receiptwise.plans import business, load
from receiptwise.sources import ndjson, store
from receiptwise.sources.tables import WAREHOUSE_TABLES


class InvalidLandingError(RuntimeError):
    """Raised in strict mode when a landing drop holds lines that are not one JSON value."""


def audit_landing_drop(landing: DataFrame, out: str, strict: bool = False) -> DataFrame:
    """Audit a whole drop; write findings, the per-(entity, rule) summary and the quarantine.

    The drop is read once, into a narrow table of facts that every output comes
    from. Outputs are overwritten, so a rerun of the same drop replaces them with
    the same rows. In strict mode the run fails after writing its outputs when any
    line is invalid.
    """
    spark = landing.sparkSession
    facts = raw_audit.as_facts(landing)
    raw_audit.quality_audit(facts).write.mode("overwrite").parquet(f"{out}/findings")
    written = spark.read.parquet(f"{out}/findings")
    write_quarantine(facts, f"{out}/quarantine")
    summary = raw_audit.findings_report(facts, written).select("entity", "rule", "severity", "findings")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    if strict:
        require_valid(written, out)
    return spark.read.parquet(f"{out}/summary")


def require_valid(findings: DataFrame, out: str) -> None:
    if not findings.where(F.col("rule") == "invalid_json").isEmpty():
        raise InvalidLandingError(f"landing files hold invalid JSON lines; findings are in {out}/findings")


def write_quarantine(landing: DataFrame, out: str) -> DataFrame:
    """Write the lines that cannot be loaded, with the reason, and read them back; all others go on to the load."""
    raw_audit.quarantine(landing).write.mode("overwrite").parquet(out)
    return landing.sparkSession.read.parquet(out)


def audit_requested_files(spark: SparkSession, paths: list[str], out: str, strict: bool = False) -> DataFrame:
    """Audit the NDJSON files named by path and write their findings as one table, replacing the previous run's.

    Returns one row per path: entity, status (``ok``, ``invalid_json``, ``empty_file`` or
    ``file_not_found``), lines and findings. A path may be a file or a folder of part files.
    A missing or bad file never keeps the others from being audited. In strict mode a missing
    file raises before anything is read, and an invalid line after the findings are written.
    """
    found = ndjson.present_files(spark, paths)
    if strict:
        ndjson.require_files(paths, found)
    facts = raw_audit.as_facts(ndjson.read_requested_files(spark, found))
    raw_audit.quality_audit(facts).write.mode("overwrite").parquet(f"{out}/findings")
    written = spark.read.parquet(f"{out}/findings")
    if strict:
        require_valid(written, out)
    invalid = F.count_if(F.coalesce(F.col("rule") == "invalid_json", F.lit(False)))
    checked = facts.groupBy("file_path", "entity").agg(
        (F.count("about") + F.count("line")).alias("lines"),
        invalid.alias("invalid_lines"),
        F.min(F.when(F.col("rule") == "invalid_json", F.col("line_no"))).alias("first_invalid_line_no"),
    ).withColumn("status", F.when(F.col("invalid_lines") > 0, "invalid_json").otherwise("ok"))
    counts = written.groupBy(F.col("file").alias("file_path")).agg(F.count(F.lit(1)).alias("findings"))
    verdicts = ndjson.file_verdicts(spark, paths, found, checked).join(counts, "file_path", "left")
    return verdicts.select(
        "file_path", "entity", "status", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("findings", F.lit(0)).alias("findings")
    )


def write_findings_report(landing: DataFrame, out: str) -> DataFrame:
    """Write the findings count report, replacing the previous run."""
    spark = landing.sparkSession
    raw_audit.findings_report(landing).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def warehouse_write(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the six tables with their layout, commit them together, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    store.write_tables(spark, tables, root)
    back = store.read_current(spark, root)
    parts = [
        back[t].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows", F.lit(len(back[t].columns)).alias("columns")
        )
        for t in WAREHOUSE_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def merged_tables(landing: DataFrame, current: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The warehouse after merging the drop: users, brands, manufacturers, receipts and lines."""
    brands, cpgs = load.upsert_brands(landing, current["dim_brand"], current["dim_cpg"])
    return {
        "dim_user": load.upsert_users(landing, current["dim_user"]),
        "dim_cpg": cpgs,
        "dim_brand": brands,
        "dim_date": current["dim_date"],
        "fact_receipt": load.upsert_receipts(landing, current["fact_receipt"]),
        "fact_receipt_item": load.upsert_receipt_items(landing, current["fact_receipt_item"], brands),
    }


def load_landing_to_warehouse(landing: DataFrame, initial: dict[str, DataFrame], root: str) -> DataFrame:
    """Quarantine bad lines, merge the drop into the warehouse under ``root`` and commit all tables at once.

    The warehouse under ``root`` starts from ``initial`` the first time. The
    merged tables are written as new versions and committed together; the key
    audit of the result is written beside them. Returns rows per table.
    """
    spark = landing.sparkSession
    run = store.new_version()
    lines = scan_landing(landing.select("file_path", "line_no", "line")).checkpoint(eager=True)
    raw_audit.quarantine(lines).write.mode("overwrite").parquet(f"{root}/quarantine/run={run}")
    current, fresh = _current_or_initial(spark, root, initial)
    merged = merged_tables(lines, current)
    store.write_tables(spark, {t: merged[t] for t in WAREHOUSE_TABLES if fresh or t != "dim_date"}, root)
    result = store.read_current(spark, root)
    warehouse_checks.key_constraint_audit(result).write.mode("overwrite").parquet(f"{root}/key_audit/run={run}")
    parts = [result[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in WAREHOUSE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _current_or_initial(spark: SparkSession, root: str, initial: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], bool]:
    """The committed tables under ``root``, or ``initial`` (and True) when nothing is committed yet."""
    current = store.read_current(spark, root)
    if set(current) >= set(WAREHOUSE_TABLES):
        return current, False
    return dict(initial), True


def upsert_table(landing: DataFrame, initial: dict[str, DataFrame], root: str, table: str) -> DataFrame:
    """Merge the drop into one table of the warehouse under ``root`` and commit it; returns the merged table."""
    spark = landing.sparkSession
    current, fresh = _current_or_initial(spark, root, initial)
    if table == "dim_user":
        new = {"dim_user": load.upsert_users(landing, current["dim_user"])}
    elif table == "dim_brand":
        brands, cpgs = load.upsert_brands(landing, current["dim_brand"], current["dim_cpg"])
        new = {"dim_brand": brands, "dim_cpg": cpgs}
    elif table == "fact_receipt":
        new = {"fact_receipt": load.upsert_receipts(landing, current["fact_receipt"])}
    elif table == "fact_receipt_item":
        brands, _ = load.upsert_brands(landing, current["dim_brand"], current["dim_cpg"])
        new = {"fact_receipt_item": load.upsert_receipt_items(landing, current["fact_receipt_item"], brands)}
    else:
        raise ValueError(f"no merge for table {table}")
    if fresh:
        new = {**{t: current[t] for t in WAREHOUSE_TABLES}, **new}
    store.write_tables(spark, new, root)
    return store.read_current(spark, root)[table]


def warehouse_quality_report(tables: dict[str, DataFrame], out: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Run every warehouse check and write one violation count per check, one folder per run date."""
    spark = tables["dim_user"].sparkSession
    day = as_of_instant(as_of).strftime("%Y-%m-%d")
    report = warehouse_checks.quality_report(
        tables["dim_user"], tables["dim_cpg"], tables["dim_brand"], tables["dim_date"],
        tables["fact_receipt"], tables["fact_receipt_item"], as_of,
    )
    path = f"{out}/run_date={day}"
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def business_report(tables: dict[str, DataFrame], out: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Answer the six business questions in one run and publish them as one long table.

    Columns: question, position, subject, measure, value (text). Each question's
    answer rows are numbered from 1 in their ranking order.
    """
    spark = tables["dim_user"].sparkSession
    u, b, d = tables["dim_user"], tables["dim_brand"], tables["dim_date"]
    r, i = tables["fact_receipt"], tables["fact_receipt_item"]

    def long(question: str, df: DataFrame, subject: str, measures: list[str], order: list[str]) -> DataFrame:
        # A tiny ranked answer (at most ten rows): number rows by the question's own order.
        numbered = df.withColumn("position", F.row_number().over(_global(order)))
        stack = ", ".join(f"'{m}', CAST(`{m}` AS STRING)" for m in measures)
        return numbered.selectExpr(
            f"'{question}' AS question", "CAST(position AS INT) AS position", f"CAST(`{subject}` AS STRING) AS subject",
            f"stack({len(measures)}, {stack}) AS (measure, value)",
        )

    parts = [
        long("top_brands_month", business.top_brands_month(r, i, b, d, as_of), "brand_name", ["receipt_count"],
             ["receipt_count DESC", "brand_name ASC NULLS LAST"]),
        long("brand_rank_change", business.brand_rank_change(r, i, b, d, as_of), "brand_name",
             ["current_receipt_count", "current_rank", "previous_receipt_count", "previous_rank", "rank_change"],
             ["current_rank ASC"]),
        long("status_avg_spend", business.status_avg_spend(r), "receipt_status", ["avg_spend"], ["avg_spend DESC"]),
        long("status_total_items", business.status_total_items(r), "receipt_status", ["total_items_purchased"],
             ["total_items_purchased DESC"]),
        long("new_user_top_brand_spend", business.new_user_top_brand_spend(u, r, i, b, as_of), "brand_name",
             ["total_spend"], ["total_spend DESC"]),
        long("new_user_top_brand_txns", business.new_user_top_brand_txns(u, r, i, b, as_of), "brand_name",
             ["transaction_count"], ["transaction_count DESC"]),
    ]
    report = reduce(lambda a, c: a.unionByName(c), parts)
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _global(order: list[str]):
    cols = []
    for o in order:
        name, _, rest = o.partition(" ")
        c = F.col(name)
        rest = rest.upper()
        if rest.startswith("DESC"):
            c = c.desc_nulls_last()
        else:
            c = c.asc_nulls_last()
        cols.append(c)
    return Window.orderBy(*cols)
