"""Profiles of the warehouse: volume, distributions, NULLs and repeated rows.

These answer the questions a data team asks before trusting a load: how big is
each table, how many distinct keys does it hold, how are users spread over
states, how are brands spread over manufacturers, how many lines does a receipt
carry, how does volume move with the season, and where are NULLs and repeats.

Every profile is a set of aggregates; wide tables are profiled in one pass
(one aggregate with a count per column) instead of one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptwise.functions.json import oid_from_members, scan_landing
from receiptwise.sources.tables import PRIMARY_KEYS, WAREHOUSE_TABLES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_row_counts(tables: dict[str, DataFrame], landing: DataFrame | None = None) -> DataFrame:
    """Rows and distinct non-NULL first-column keys per warehouse table and per landing entity."""
    parts = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        first = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(first).alias("distinct_keys")).select(
                F.lit(name).alias("table_name"), "rows", "distinct_keys"
            )
        )
    if landing is not None:
        lines = scan_landing(landing)
        oid = F.when(F.col("is_object"), oid_from_members(F.col("members"))[0])
        parts.append(
            lines.groupBy(F.concat(F.lit("landing_"), F.col("entity")).alias("table_name")).agg(
                F.count(F.lit(1)).alias("rows"), F.countDistinct(oid).alias("distinct_keys")
            )
        )
    return _union(parts)


def users_by_state(users: DataFrame) -> DataFrame:
    """Distinct users per state as stored, and their share of all distinct users."""
    total = users.agg(F.countDistinct("user_id")).scalar()
    per_state = users.groupBy("state").agg(F.countDistinct("user_id").alias("users"))
    return per_state.select("state", "users", (F.col("users") / total).cast("double").alias("share"))


def cpg_brand_counts(cpgs: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct manufacturers, brands and names, and how brands spread over manufacturers."""
    brand_stats = brands.agg(
        F.countDistinct("brand_id").alias("brands"), F.countDistinct("name").alias("brand_names")
    )
    brand_cpgs = brands.where(F.col("cpg_id").isNotNull()).select("cpg_id").distinct()
    with_brands = (
        cpgs.select("cpg_id").where(F.col("cpg_id").isNotNull()).distinct().join(brand_cpgs, "cpg_id", "left_semi")
    ).agg(F.count(F.lit(1)))
    spread = (
        brands.where(F.col("cpg_id").isNotNull())
        .groupBy("cpg_id")
        .agg(F.countDistinct("brand_id").alias("n"))
        .agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint"))
    )
    return brand_stats.select(
        cpgs.agg(F.countDistinct("cpg_id")).scalar().alias("cpgs"),
        "brands",
        "brand_names",
        with_brands.scalar().alias("cpgs_with_brands"),
        spread.scalar().alias("max_brands_per_cpg"),
    )


def avg_items_per_receipt(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Mean and largest line count per receipt, per status as stored and overall ('ALL')."""
    lines = items.where(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(F.count(F.lit(1)).alias("lines"))
    per_receipt_status = receipts.where(F.col("receipt_id").isNotNull()).select("receipt_id", "receipt_status").distinct()
    with_lines = per_receipt_status.join(lines, "receipt_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    by_status = with_lines.groupBy("receipt_status").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("lines").cast("double").alias("avg_lines"),
        F.max("lines").cast("bigint").alias("max_lines"),
    ).withColumn("is_total", F.lit(False))
    receipt_lines = with_lines.select("receipt_id", "lines").distinct()
    overall = receipt_lines.agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("lines").cast("double").alias("avg_lines"),
        F.max("lines").cast("bigint").alias("max_lines"),
    ).select(F.lit("ALL").alias("receipt_status"), "receipts", "avg_lines", "max_lines", F.lit(True).alias("is_total"))
    return by_status.unionByName(overall).select("receipt_status", "is_total", "receipts", "avg_lines", "max_lines")


def receipts_by_scan_month(receipts: DataFrame) -> DataFrame:
    """Distinct receipts and users and total spend per scan month (yyyymm)."""
    month = (F.col("scan_date_id") / 100).cast("int")
    return (
        receipts.where(F.col("scan_date_id").isNotNull())
        .groupBy(month.alias("scan_month"))
        .agg(
            F.countDistinct("receipt_id").alias("receipts"),
            F.countDistinct("user_id").alias("users"),
            F.sum("total_spent").cast("decimal(38,2)").alias("total_spent"),
        )
        .select("scan_month", (F.col("scan_month") % 100).cast("int").alias("month_of_year"), "receipts", "users", "total_spent")
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share for every column of every warehouse table, one aggregate pass per table."""
    parts = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = wide.selectExpr("__rows AS rows", f"stack({len(cols)}, {stack}) AS (column_name, nulls)")
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "rows",
                F.col("nulls").cast("bigint").alias("nulls"),
                F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).cast("double").alias("null_share"),
            )
        )
    return _union(parts)


def duplicate_rows_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows, repeated keys and keys whose rows disagree, per warehouse table.

    Rows are grouped by their full content first (NULLs equal), which collapses
    exact repeats with partial aggregation before the key-level count.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        keys = PRIMARY_KEYS[name]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        totals = distinct_rows.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        per_key = (
            distinct_rows.where(complete)
            .groupBy(*keys)
            .agg(F.sum("copies").alias("rows_with_key"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("rows_with_key") > 1)
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                per_key.agg(F.count(F.lit(1))).scalar().alias("repeated_keys"),
                per_key.agg(F.count_if(F.col("variants") > 1)).scalar().alias("conflicting_keys"),
            )
        )
    return _union(parts)


USERS_BY_STATE_SQL = """
SELECT state, count(DISTINCT user_id) AS users,
       CAST(count(DISTINCT user_id) AS DOUBLE) / (SELECT count(DISTINCT user_id) FROM dim_user) AS share
FROM dim_user GROUP BY state
"""

CPG_BRAND_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT cpg_id) FROM dim_cpg) AS cpgs,
       (SELECT count(DISTINCT brand_id) FROM dim_brand) AS brands,
       (SELECT count(DISTINCT name) FROM dim_brand) AS brand_names,
       (SELECT count(DISTINCT c.cpg_id) FROM dim_cpg c WHERE c.cpg_id IN (SELECT cpg_id FROM dim_brand)) AS cpgs_with_brands,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(DISTINCT brand_id) AS n FROM dim_brand
          WHERE cpg_id IS NOT NULL GROUP BY cpg_id)) AS max_brands_per_cpg
"""

AVG_ITEMS_PER_RECEIPT_SQL = """
WITH l AS (SELECT receipt_id, count(*) AS n FROM fact_receipt_item GROUP BY receipt_id),
rs AS (SELECT DISTINCT receipt_id, receipt_status FROM fact_receipt WHERE receipt_id IS NOT NULL),
x AS (SELECT rs.receipt_id, rs.receipt_status, coalesce(l.n, 0) AS n FROM rs LEFT JOIN l ON rs.receipt_id = l.receipt_id)
SELECT receipt_status, false AS is_total, count(*) AS receipts, avg(n) AS avg_lines, max(n) AS max_lines
FROM x GROUP BY receipt_status
UNION ALL
SELECT 'ALL', true, count(*), avg(n), max(n) FROM (SELECT DISTINCT receipt_id, n FROM x)
"""

RECEIPTS_BY_SCAN_MONTH_SQL = """
SELECT CAST(scan_date_id // 100 AS INT) AS scan_month, CAST((scan_date_id // 100) % 100 AS INT) AS month_of_year,
       count(DISTINCT receipt_id) AS receipts, count(DISTINCT user_id) AS users,
       CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_spent
FROM fact_receipt WHERE scan_date_id IS NOT NULL GROUP BY 1, 2
"""
