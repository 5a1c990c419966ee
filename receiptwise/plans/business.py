"""Business questions over the receipt warehouse.

* Which brands lead this month by receipts scanned, and how did their ranks move?
* Do accepted or rejected receipts carry more spend and more items?
* What do users who joined in the last six months buy?

Brands are grouped by ``dim_brand.name`` exactly as stored: ids that share a
name merge, case and white-space variants stay apart, and NULL names form one
group. Joins are inner, so unbranded lines and unknown brands drop out; receipt
status is not filtered. Ties are broken by brand name in code-point order with
NULL last.

Plan notes. Receipts are filtered on ``scan_date_id`` before the join, so the
filter reaches the Parquet scan. Distinct receipt counts are exact
(``count(DISTINCT)``), which Spark plans as a two-level aggregate keyed first by
(brand, receipt): a brand that sits on a tenth of all lines is spread over
receipt ids instead of landing in one task. Windows rank at most one row per
brand name and month, so their partitions are bounded by the brand dimension,
not by the facts. The new-user cohort is reduced to one row per user id with a
multiplicity before it meets the receipts, which keeps "a user stored twice
joins twice" exact without a second copy of that user's receipts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptwise.functions.dates import (
    add_months,
    as_of_instant,
    month_key,
    month_start_date_id,
    previous_month,
    previous_month_col,
    timestamp_literal,
)

SPEND = "decimal(38,2)"


def calendar_has(dates: DataFrame, date_id: int) -> Column:
    """True when the calendar holds ``date_id``: a scalar subquery evaluated once per query."""
    return dates.where(F.col("date_id") == date_id).agg((F.count(F.lit(1)) > 0).alias("present")).scalar()


def _brand_order(measure: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), F.col("brand_name").asc_nulls_last()]


def branded_lines(receipts: DataFrame, items: DataFrame, brands: DataFrame, receipt_cols: list[str]) -> DataFrame:
    """Receipt x line x brand rows (inner joins), carrying the brand name as ``brand_name``."""
    r = receipts.select("receipt_id", *receipt_cols)
    i = items.select("receipt_id", "brand_id", "final_price", "quantity_purchased")
    b = brands.select("brand_id", F.col("name").alias("brand_name"))
    return r.join(i, "receipt_id").join(b, "brand_id")


def _month_receipt_counts(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    rows = branded_lines(receipts.where(F.col("scan_date_id").isNotNull()), items, brands, ["scan_date_id"])
    return rows.groupBy((F.col("scan_date_id") / 100).cast("int").alias("scan_month"), "brand_name").agg(
        F.countDistinct("receipt_id").alias("receipt_count")
    )


def top_brands_month(
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame,
    dates: DataFrame,
    as_of: dt.datetime | str | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Top brands by distinct receipts scanned in the calendar month of ``as_of``.

    Empty when the calendar lacks the first day of that month.
    """
    month = month_key(as_of_instant(as_of))
    first = month_start_date_id(month)
    anchor = calendar_has(dates, first)
    scanned = receipts.where((F.col("scan_date_id") >= first) & (F.col("scan_date_id") < first + 100) & anchor)
    rows = branded_lines(scanned, items, brands, [])
    counts = rows.groupBy("brand_name").agg(F.countDistinct("receipt_id").alias("receipt_count"))
    return counts.orderBy(*_brand_order("receipt_count")).limit(top_n)


def brand_rank_change(
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame,
    dates: DataFrame,
    as_of: dt.datetime | str | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Rank movement of the leading brands between the previous and the current month.

    Every brand group is ranked in both months (no shared ranks); groups present in
    both months and within ``top_n`` in either are returned, ordered by current rank.
    ``rank_change = previous_rank - current_rank`` is positive when a brand rose.
    """
    current = month_key(as_of_instant(as_of))
    previous = previous_month(current)
    anchor = calendar_has(dates, month_start_date_id(current))
    lo, hi = month_start_date_id(previous), month_start_date_id(current) + 100
    scanned = receipts.where((F.col("scan_date_id") >= lo) & (F.col("scan_date_id") < hi) & anchor)
    month_of = (F.col("scan_date_id") / 100).cast("int")
    scanned = scanned.where(month_of.isin(current, previous))
    rows = branded_lines(scanned, items, brands, ["scan_date_id"])
    counts = rows.groupBy(month_of.alias("scan_month"), "brand_name").agg(
        F.countDistinct("receipt_id").alias("receipt_count")
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("scan_month").orderBy(*_brand_order("receipt_count")))
    )
    is_cur = F.col("scan_month") == current
    wide = ranked.groupBy("brand_name").agg(
        F.max(F.when(is_cur, F.col("receipt_count"))).alias("current_receipt_count"),
        F.max(F.when(is_cur, F.col("rank"))).cast("int").alias("current_rank"),
        F.max(F.when(~is_cur, F.col("receipt_count"))).alias("previous_receipt_count"),
        F.max(F.when(~is_cur, F.col("rank"))).cast("int").alias("previous_rank"),
    )
    both = wide.where(
        F.col("current_rank").isNotNull()
        & F.col("previous_rank").isNotNull()
        & ((F.col("current_rank") <= top_n) | (F.col("previous_rank") <= top_n))
    )
    return both.withColumn("rank_change", (F.col("previous_rank") - F.col("current_rank")).cast("int")).orderBy(
        "current_rank"
    )


def brand_rank_history(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """Every brand group's distinct receipts and rank in every scan month, with the move from the month before."""
    counts = _month_receipt_counts(receipts, items, brands)
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("scan_month").orderBy(*_brand_order("receipt_count"))).cast("int"),
    )
    by_brand = Window.partitionBy("brand_name").orderBy("scan_month")
    prev_month = F.lag("scan_month").over(by_brand)
    prev_rank = F.lag("rank").over(by_brand)
    out = ranked.withColumn(
        "previous_rank", F.when(prev_month == previous_month_col(F.col("scan_month")), prev_rank).cast("int")
    )
    return out.select(
        "scan_month",
        "brand_name",
        "receipt_count",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def _status_contest(receipts: DataFrame, statuses: tuple[str, str]) -> DataFrame:
    return receipts.where(F.col("receipt_status").isin(*statuses))


def status_avg_spend(receipts: DataFrame, statuses: tuple[str, str] = ("ACCEPTED", "REJECTED")) -> DataFrame:
    """The status (of two, case-sensitive) whose receipts have the greater mean total; the winner only.

    Ranking uses the exact mean (sum / count in decimal); the output is rounded
    half up to 6 decimals. A tie goes to the first status.
    """
    agg = (
        _status_contest(receipts, statuses)
        .groupBy("receipt_status")
        .agg(F.sum("total_spent").alias("s"), F.count("total_spent").alias("n"))
        .where(F.col("n") > 0)
    )
    exact = F.col("s").cast("decimal(38,10)") / F.col("n")
    preference = F.when(F.col("receipt_status") == statuses[0], 0).otherwise(1)
    return (
        agg.withColumn("mean", exact)
        .orderBy(F.col("mean").desc(), preference)
        .limit(1)
        .select("receipt_status", F.round(F.col("s") / F.col("n"), 6).cast("decimal(14,6)").alias("avg_spend"))
    )


def status_total_items(receipts: DataFrame, statuses: tuple[str, str] = ("ACCEPTED", "REJECTED")) -> DataFrame:
    """The status (of two, case-sensitive) whose receipts declare more purchased items in total; the winner only."""
    agg = (
        _status_contest(receipts, statuses)
        .groupBy("receipt_status")
        .agg(F.sum("purchased_item_count").cast("bigint").alias("total_items_purchased"))
    )
    preference = F.when(F.col("receipt_status") == statuses[0], 0).otherwise(1)
    return agg.orderBy(F.col("total_items_purchased").desc_nulls_last(), preference).limit(1)


def status_summary(receipts: DataFrame) -> DataFrame:
    """Receipts, mean spend and total declared items for every status as stored (NULL is a group)."""
    return receipts.groupBy("receipt_status").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.round(F.avg("total_spent"), 6).cast("decimal(14,6)").alias("avg_spend"),
        F.sum("purchased_item_count").cast("bigint").alias("total_items_purchased"),
    )


def new_user_cohort(users: DataFrame, as_of: dt.datetime | str | None = None, months: int = 6) -> DataFrame:
    """Users created on or after ``as_of`` minus ``months``: one row per user id with how often it is stored."""
    cutoff = add_months(as_of_instant(as_of), -months)
    return (
        users.where(F.col("created_date") >= timestamp_literal(cutoff))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def cohort_brand_summary(
    users: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame,
    as_of: dt.datetime | str | None = None,
    months: int = 6,
) -> DataFrame:
    """Spend and distinct receipts per brand group for the new-user cohort, all groups.

    A user stored twice joins twice, so its lines count twice in the spend; the
    distinct receipt count is unaffected.
    """
    cohort = new_user_cohort(users, as_of, months)
    cohort_receipts = receipts.select("receipt_id", "user_id").join(cohort, "user_id")
    rows = branded_lines(cohort_receipts, items, brands, ["copies"])
    line_spend = F.col("final_price") * F.col("quantity_purchased") * F.col("copies")
    return rows.groupBy("brand_name").agg(
        F.sum(line_spend).cast(SPEND).alias("total_spend"),
        F.countDistinct("receipt_id").alias("transaction_count"),
    )


def new_user_top_brand_spend(
    users: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame,
    as_of: dt.datetime | str | None = None,
    months: int = 6,
) -> DataFrame:
    """The brand group with the largest spend among the new-user cohort."""
    summary = cohort_brand_summary(users, receipts, items, brands, as_of, months)
    return summary.orderBy(*_brand_order("total_spend")).limit(1).select("brand_name", "total_spend")


def new_user_top_brand_txns(
    users: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame,
    as_of: dt.datetime | str | None = None,
    months: int = 6,
) -> DataFrame:
    """The brand group on the most distinct receipts among the new-user cohort."""
    cohort = new_user_cohort(users, as_of, months)
    cohort_receipts = receipts.select("receipt_id", "user_id").join(cohort.select("user_id"), "user_id")
    rows = branded_lines(cohort_receipts, items, brands, [])
    counts = rows.groupBy("brand_name").agg(F.countDistinct("receipt_id").alias("transaction_count"))
    return counts.orderBy(*_brand_order("transaction_count")).limit(1)


def category_share(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """Per scan month and product category: distinct receipts with a line of that category, and their share.

    The share is over the month's receipts that carry at least one branded line,
    so a receipt with lines of two categories counts in both.
    """
    r = receipts.where(F.col("scan_date_id").isNotNull() & F.col("receipt_id").isNotNull())
    i = items.select("receipt_id", "brand_id")
    b = brands.select("brand_id", "category")
    rows = r.select("receipt_id", (F.col("scan_date_id") / 100).cast("int").alias("scan_month")).join(i, "receipt_id").join(b, "brand_id")
    per_category = rows.groupBy("scan_month", "category").agg(F.countDistinct("receipt_id").alias("receipts"))
    per_month = rows.groupBy("scan_month").agg(F.countDistinct("receipt_id").alias("month_receipts"))
    return per_category.join(per_month, "scan_month").select(
        "scan_month", "category", "receipts", (F.col("receipts") / F.col("month_receipts")).cast("double").alias("share")
    )


def late_scan_trend(receipts: DataFrame, dates: DataFrame, threshold: int = 30) -> DataFrame:
    """Per scan month: receipts whose both dates are in the calendar, how many were scanned late, and the share.

    Late means scanned more than ``threshold`` days after purchase, as in the
    scan-delay check; repeated receipt rows count each time.
    """
    cal = dates.where(F.col("full_date").isNotNull()).select("date_id", "full_date")
    purchase = cal.select(F.col("date_id").alias("purchase_date_id"), F.col("full_date").alias("purchase_date"))
    scan = cal.select(F.col("date_id").alias("scan_date_id"), F.col("full_date").alias("scan_date"))
    r = receipts.select("purchase_date_id", "scan_date_id").where(
        F.col("purchase_date_id").isNotNull() & F.col("scan_date_id").isNotNull()
    )
    dated = r.join(purchase, "purchase_date_id").join(scan, "scan_date_id")
    late = F.datediff("scan_date", "purchase_date") > threshold
    return dated.groupBy((F.col("scan_date_id") / 100).cast("int").alias("scan_month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(late).alias("late_receipts"),
        (F.count_if(late) / F.count(F.lit(1))).cast("double").alias("late_share"),
    )


# Reference SQL (DuckDB) stating what the questions return, used by the tests.
# The as_of instant is 2026-12-15T00:00:00Z in these texts.

TOP_BRANDS_MONTH_SQL = """
SELECT b.name AS brand_name, count(DISTINCT r.receipt_id) AS receipt_count
FROM fact_receipt r JOIN fact_receipt_item i ON r.receipt_id = i.receipt_id
JOIN dim_brand b ON i.brand_id = b.brand_id
WHERE r.scan_date_id >= 20261201 AND r.scan_date_id < 20261301
  AND EXISTS (SELECT 1 FROM dim_date WHERE date_id = 20261201)
GROUP BY b.name
ORDER BY receipt_count DESC, brand_name ASC NULLS LAST
LIMIT 5
"""

BRAND_RANK_CHANGE_SQL = """
WITH c AS (
  SELECT CAST(r.scan_date_id // 100 AS INT) AS m, b.name AS brand_name, count(DISTINCT r.receipt_id) AS n
  FROM fact_receipt r JOIN fact_receipt_item i ON r.receipt_id = i.receipt_id
  JOIN dim_brand b ON i.brand_id = b.brand_id
  WHERE r.scan_date_id // 100 IN (202612, 202611)
    AND EXISTS (SELECT 1 FROM dim_date WHERE date_id = 20261201)
  GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY n DESC, brand_name ASC NULLS LAST) AS rnk FROM c)
SELECT cur.brand_name, cur.n AS current_receipt_count, CAST(cur.rnk AS INT) AS current_rank,
       prev.n AS previous_receipt_count, CAST(prev.rnk AS INT) AS previous_rank,
       CAST(prev.rnk - cur.rnk AS INT) AS rank_change
FROM rk cur JOIN rk prev ON cur.brand_name IS NOT DISTINCT FROM prev.brand_name
WHERE cur.m = 202612 AND prev.m = 202611 AND (cur.rnk <= 5 OR prev.rnk <= 5)
ORDER BY current_rank
"""

BRAND_RANK_HISTORY_SQL = """
WITH c AS (
  SELECT CAST(r.scan_date_id // 100 AS INT) AS scan_month, b.name AS brand_name,
         count(DISTINCT r.receipt_id) AS receipt_count
  FROM fact_receipt r JOIN fact_receipt_item i ON r.receipt_id = i.receipt_id
  JOIN dim_brand b ON i.brand_id = b.brand_id
  WHERE r.scan_date_id IS NOT NULL
  GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY scan_month
         ORDER BY receipt_count DESC, brand_name ASC NULLS LAST) AS INT) AS rank FROM c)
SELECT cur.scan_month, cur.brand_name, cur.receipt_count, cur.rank, prev.rank AS previous_rank,
       CAST(prev.rank - cur.rank AS INT) AS rank_change
FROM rk cur LEFT JOIN rk prev
  ON prev.brand_name IS NOT DISTINCT FROM cur.brand_name
 AND prev.scan_month = CASE WHEN cur.scan_month % 100 = 1 THEN cur.scan_month - 89 ELSE cur.scan_month - 1 END
"""

STATUS_AVG_SPEND_SQL = """
SELECT receipt_status, CAST(round(avg(total_spent), 6) AS DECIMAL(14,6)) AS avg_spend
FROM fact_receipt WHERE receipt_status IN ('ACCEPTED', 'REJECTED') AND total_spent IS NOT NULL
GROUP BY receipt_status
ORDER BY sum(total_spent) / count(total_spent) DESC, receipt_status = 'ACCEPTED' DESC
LIMIT 1
"""

STATUS_TOTAL_ITEMS_SQL = """
SELECT receipt_status, CAST(sum(purchased_item_count) AS BIGINT) AS total_items_purchased
FROM fact_receipt WHERE receipt_status IN ('ACCEPTED', 'REJECTED')
GROUP BY receipt_status
ORDER BY total_items_purchased DESC NULLS LAST, receipt_status = 'ACCEPTED' DESC
LIMIT 1
"""

STATUS_SUMMARY_SQL = """
SELECT receipt_status, count(*) AS receipts,
       CAST(round(avg(total_spent), 6) AS DECIMAL(14,6)) AS avg_spend,
       CAST(sum(purchased_item_count) AS BIGINT) AS total_items_purchased
FROM fact_receipt GROUP BY receipt_status
"""

_COHORT_ROWS_SQL = """
  FROM dim_user u JOIN fact_receipt r ON u.user_id = r.user_id
  JOIN fact_receipt_item i ON r.receipt_id = i.receipt_id
  JOIN dim_brand b ON i.brand_id = b.brand_id
  WHERE u.created_date >= TIMESTAMPTZ '2026-06-15 00:00:00+00'
"""

COHORT_BRAND_SUMMARY_SQL = f"""
SELECT b.name AS brand_name,
       CAST(sum(i.final_price * i.quantity_purchased) AS DECIMAL(38,2)) AS total_spend,
       count(DISTINCT r.receipt_id) AS transaction_count
{_COHORT_ROWS_SQL}
GROUP BY b.name
"""

NEW_USER_TOP_BRAND_SPEND_SQL = f"""
SELECT b.name AS brand_name, CAST(sum(i.final_price * i.quantity_purchased) AS DECIMAL(38,2)) AS total_spend
{_COHORT_ROWS_SQL}
GROUP BY b.name ORDER BY total_spend DESC NULLS LAST, brand_name ASC NULLS LAST LIMIT 1
"""

NEW_USER_TOP_BRAND_TXNS_SQL = f"""
SELECT b.name AS brand_name, count(DISTINCT r.receipt_id) AS transaction_count
{_COHORT_ROWS_SQL}
GROUP BY b.name ORDER BY transaction_count DESC, brand_name ASC NULLS LAST LIMIT 1
"""

CATEGORY_SHARE_SQL = """
WITH rows AS (
  SELECT CAST(r.scan_date_id // 100 AS INT) AS scan_month, b.category, r.receipt_id
  FROM fact_receipt r JOIN fact_receipt_item i ON r.receipt_id = i.receipt_id
  JOIN dim_brand b ON i.brand_id = b.brand_id
  WHERE r.scan_date_id IS NOT NULL),
m AS (SELECT scan_month, count(DISTINCT receipt_id) AS n FROM rows GROUP BY 1)
SELECT c.scan_month, c.category, c.receipts, CAST(c.receipts AS DOUBLE) / m.n AS share
FROM (SELECT scan_month, category, count(DISTINCT receipt_id) AS receipts FROM rows GROUP BY 1, 2) c
JOIN m ON c.scan_month = m.scan_month
"""

LATE_SCAN_TREND_SQL = """
SELECT CAST(r.scan_date_id // 100 AS INT) AS scan_month, count(*) AS receipts,
       count(*) FILTER (WHERE s.full_date - p.full_date > 30) AS late_receipts,
       CAST(count(*) FILTER (WHERE s.full_date - p.full_date > 30) AS DOUBLE) / count(*) AS late_share
FROM fact_receipt r JOIN dim_date p ON r.purchase_date_id = p.date_id
JOIN dim_date s ON r.scan_date_id = s.date_id
WHERE p.full_date IS NOT NULL AND s.full_date IS NOT NULL
GROUP BY 1
"""
