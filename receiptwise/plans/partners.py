"""Answers for partners: each manufacturer's monthly figures, and buyers moving between brands.

Ids compare exactly, a line loaded twice counts once, and receipt status is not filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _single_lines(items: DataFrame) -> DataFrame:
    """Quantity and amount of every different line."""
    amount = (F.col("final_price") * F.col("quantity_purchased")).cast("decimal(38,2)")
    return items.distinct().select("receipt_id", "brand_id", "quantity_purchased", amount.alias("amount"))


def manufacturer_months(receipts: DataFrame, items: DataFrame, brands: DataFrame, cpgs: DataFrame) -> DataFrame:
    """Receipts, users, new users, quantity and spend of each manufacturer's brands per scan month."""
    month = F.expr("scan_date_id div 100").cast("int").alias("scan_month")
    headers = receipts.where(F.col("scan_date_id").isNotNull()).select("receipt_id", "user_id", month).distinct()
    makers = cpgs.groupBy("cpg_id").agg(F.max("name").alias("manufacturer"))
    owned = brands.select("brand_id", "cpg_id").distinct().join(makers.select("cpg_id"), "cpg_id")
    bought = headers.join(_single_lines(items), "receipt_id").join(owned, "brand_id")
    # One row per receipt: what the three counts below share, and a large brand is spread over its receipts.
    parts = bought.groupBy("cpg_id", "scan_month", "receipt_id", "user_id").agg(
        F.sum("quantity_purchased").alias("quantity"), F.sum("amount").alias("amount")
    ).checkpoint(eager=True)
    group = ["cpg_id", "scan_month"]
    per_receipt = parts.groupBy(*group, "receipt_id").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    totals = per_receipt.groupBy(*group).agg(
        F.count("receipt_id").alias("receipts"), F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(38,2)").alias("spend")
    )
    buyers = parts.where(F.col("user_id").isNotNull()).select(*group, "user_id").distinct()
    users = buyers.groupBy(*group).agg(F.count("user_id").alias("users"))
    firsts = buyers.groupBy("cpg_id", "user_id").agg(F.min("scan_month").alias("scan_month"))
    new_users = firsts.groupBy(*group).agg(F.count("user_id").alias("new_users"))
    joined = totals.join(users, group, "left").join(new_users, group, "left").join(makers, "cpg_id")
    none = F.lit(0).cast("bigint")
    return joined.select(
        *group, "manufacturer", "receipts", F.coalesce("users", none).alias("users"), F.coalesce("new_users", none).alias("new_users"), "quantity", "spend"
    )


def manufacturer_reports(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each manufacturer's months to a folder of its own below ``out``, replacing earlier reports; returns all of them."""
    months = manufacturer_months(tables["fact_receipt"], tables["fact_receipt_item"], tables["dim_brand"], tables["dim_cpg"])
    by_partner = months.withColumn("partner", F.col("cpg_id"))
    by_partner.repartition("partner").write.mode("overwrite").partitionBy("partner").parquet(out)
    return months.sparkSession.read.schema(by_partner.schema).parquet(out).drop("partner")


def brand_switching(
    receipts: DataFrame, items: DataFrame, brands: DataFrame, first: tuple[int, int], second: tuple[int, int]
) -> DataFrame:
    """Users per category by their brand in two periods, given as first and last scan date key.

    A user's brand is the name they spent most on; names without any amount come last, ties go to
    the smallest name. NULL stands for no purchase in the category.
    """
    day = F.col("scan_date_id")
    period = F.when(day.between(*first), 1).when(day.between(*second), 2)
    headers = receipts.select("receipt_id", "user_id", period.alias("period")).where("user_id IS NOT NULL AND period IS NOT NULL").distinct()
    named = brands.select("brand_id", "category", "name").where("category IS NOT NULL AND name IS NOT NULL").distinct()
    spent = headers.join(_single_lines(items), "receipt_id").join(named, "brand_id").groupBy("category", "user_id", "period", "name").agg(
        F.sum("amount").alias("amount")
    )
    best = F.min_by("name", F.struct(F.col("amount").isNull(), -F.col("amount"), "name"))
    chosen = spent.groupBy("category", "user_id", "period").agg(best.alias("name"))
    moves = chosen.groupBy("category", "user_id").agg(
        F.max(F.when(F.col("period") == 1, F.col("name"))).alias("from_brand"), F.max(F.when(F.col("period") == 2, F.col("name"))).alias("to_brand")
    )
    return moves.groupBy("category", "from_brand", "to_brand").agg(F.count("user_id").alias("users"))


# Reference SQL (DuckDB).

MANUFACTURER_REPORTS_SQL = """
WITH bought AS (
  SELECT c.cpg_id, r.scan_month, r.receipt_id, r.user_id, i.quantity_purchased AS quantity, i.final_price * i.quantity_purchased AS amount
  FROM (SELECT DISTINCT receipt_id, user_id, scan_date_id // 100 AS scan_month FROM fact_receipt WHERE scan_date_id IS NOT NULL) r
  JOIN (SELECT DISTINCT * FROM fact_receipt_item) i USING (receipt_id)
  JOIN (SELECT DISTINCT brand_id, cpg_id FROM dim_brand) b USING (brand_id)
  JOIN (SELECT DISTINCT cpg_id FROM dim_cpg) c ON c.cpg_id = b.cpg_id
), firsts AS (
  SELECT cpg_id, user_id, min(scan_month) AS scan_month FROM bought WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT cpg_id, CAST(scan_month AS INT) AS scan_month, (SELECT max(name) FROM dim_cpg c WHERE c.cpg_id = b.cpg_id) AS manufacturer,
       count(DISTINCT receipt_id) AS receipts, count(DISTINCT user_id) AS users,
       (SELECT count(*) FROM firsts f WHERE f.cpg_id = b.cpg_id AND f.scan_month = b.scan_month) AS new_users,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(38,2)) AS spend
FROM bought b GROUP BY cpg_id, scan_month
"""

BRAND_SWITCHING_SQL = """
WITH r AS (
  SELECT DISTINCT receipt_id, user_id, CASE WHEN scan_date_id BETWEEN 20251215 AND 20260614 THEN 1 ELSE 2 END AS period
  FROM fact_receipt WHERE user_id IS NOT NULL AND scan_date_id BETWEEN 20251215 AND 20261214
), spent AS (
  SELECT category, user_id, period, name, sum(final_price * quantity_purchased) AS amount
  FROM r JOIN (SELECT DISTINCT * FROM fact_receipt_item) USING (receipt_id)
  JOIN (SELECT DISTINCT brand_id, category, name FROM dim_brand WHERE category IS NOT NULL AND name IS NOT NULL) USING (brand_id)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, user_id, period ORDER BY amount DESC NULLS LAST, name) AS place FROM spent
), moves AS (
  SELECT category, user_id, max(name) FILTER (WHERE period = 1) AS from_brand, max(name) FILTER (WHERE period = 2) AS to_brand
  FROM ranked WHERE place = 1 GROUP BY ALL
)
SELECT category, from_brand, to_brand, count(*) AS users FROM moves GROUP BY ALL
"""
