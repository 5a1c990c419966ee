"""How users stay, what they are owed, and which brands they buy together.

Each question is a function of the warehouse tables. Repeated rows, NULL keys and users
or brands with a large share of all rows are expected: every distinct count groups by the
thing counted first, so no single user or brand meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number(yyyymm: Column) -> Column:
    """Months since year 0, so that month arithmetic is subtraction."""
    return (F.floor(yyyymm / 100) * 12 + yyyymm % 100 - 1).cast("int")


def signup_retention(users: DataFrame, receipts: DataFrame, last_month: int) -> DataFrame:
    """Per sign-up month and month since then: how many of its users scanned a receipt.

    A user loaded several times counts from the earliest ``created_date``. Every month up
    to ``last_month`` (yyyymm) has a row, also without activity.
    """
    last = last_month // 100 * 12 + last_month % 100 - 1
    created = F.year("created_date") * 12 + F.month("created_date") - 1
    cohorts = (
        users.where("user_id IS NOT NULL AND created_date IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min(created).alias("signup"))
        .where(F.col("signup") <= last)
    )
    scan_month = F.floor(F.col("scan_date_id") / 100)
    scans = (
        receipts.where(F.col("user_id").isNotNull() & (F.col("scan_date_id") < (last_month + 1) * 100))
        .where((scan_month % 100).between(1, 12))
        .select("user_id", _month_number(scan_month).alias("scanned"))
        .distinct()
    )
    active = (
        scans.join(cohorts, "user_id")
        .where("scanned >= signup")
        .groupBy("signup", (F.col("scanned") - F.col("signup")).alias("month_no"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    months = (
        cohorts.groupBy("signup")
        .agg(F.count(F.lit(1)).alias("cohort_users"))
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("signup"))))
    )
    active_users = F.coalesce("active_users", F.lit(0))
    return months.join(active, ["signup", "month_no"], "left").select(
        (F.floor(F.col("signup") / 12) * 100 + F.col("signup") % 12 + 1).cast("int").alias("signup_month"),
        "month_no",
        "cohort_users",
        active_users.alias("active_users"),
        (active_users / F.col("cohort_users")).alias("retention"),
    )


def user_points_ledger(receipts: DataFrame) -> DataFrame:
    """Points per user and award day, with the balance up to and including that day.

    Rows equal in every column are one load repeated and count once.
    """
    awarded = receipts.where("user_id IS NOT NULL AND points_awarded_date_id IS NOT NULL AND points_earned IS NOT NULL").distinct()
    day = ["user_id", "points_awarded_date_id"]
    days = (
        awarded.groupBy(*day, "receipt_id")
        .agg(F.sum("points_earned").alias("points"))
        .groupBy(*day)
        .agg(F.count("receipt_id").alias("receipts"), F.sum("points").cast("decimal(38,2)").alias("points"))
    )
    until = Window.partitionBy("user_id").orderBy("points_awarded_date_id").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(*day, "receipts", "points", F.sum("points").over(until).cast("decimal(38,2)").alias("balance"))


def brand_pairs(receipts: DataFrame, items: DataFrame, brands: DataFrame, min_receipts: int = 5) -> DataFrame:
    """Pairs of brand names that share at least ``min_receipts`` receipts, and how far above chance they do.

    A receipt's distinct names are paired within its row, each name with itself too: that
    pair counts the receipts holding the name. A receipt holds at most all brand names.
    """
    names = brands.where("brand_id IS NOT NULL AND name IS NOT NULL").select("brand_id", "name").distinct()
    lines = items.where("receipt_id IS NOT NULL AND brand_id IS NOT NULL").select("receipt_id", "brand_id").distinct()
    baskets = (
        lines.join(names, "brand_id")
        .join(receipts.select("receipt_id"), "receipt_id", "left_semi")
        .groupBy("receipt_id")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
    )
    pairs = F.expr("flatten(transform(names, (a, i) -> transform(slice(names, i + 1, size(names)), b -> struct(a AS brand_a, b AS brand_b))))")
    counts = baskets.select(F.inline(pairs)).groupBy("brand_a", "brand_b").agg(F.count(F.lit(1)).alias("receipts"))
    alone = F.when(F.col("brand_a") == F.col("brand_b"), F.col("receipts"))
    known = counts.select(
        "*",
        F.max(alone).over(Window.partitionBy("brand_a")).alias("with_a"),
        F.max(alone).over(Window.partitionBy("brand_b")).alias("with_b"),
    )
    all_receipts = baskets.agg(F.count(F.lit(1))).scalar()
    return known.where((F.col("brand_a") != F.col("brand_b")) & (F.col("receipts") >= min_receipts)).select(
        "brand_a",
        "brand_b",
        "receipts",
        (F.col("receipts") / F.col("with_a")).alias("share_a"),
        (F.col("receipts") / F.col("with_b")).alias("share_b"),
        (F.col("receipts") * all_receipts / (F.col("with_a") * F.col("with_b"))).alias("lift"),
    )


# Reference SQL of the named queries.

SIGNUP_RETENTION_SQL = """
WITH cohort AS (
  SELECT user_id, date_trunc('month', min(created_date)) AS signup
  FROM dim_user WHERE user_id IS NOT NULL AND created_date IS NOT NULL
  GROUP BY user_id HAVING min(created_date) < TIMESTAMP '2027-01-01'),
months AS (
  SELECT signup, count(*) AS cohort_users,
         unnest(range(date_diff('month', signup, TIMESTAMP '2026-12-01') + 1)) AS month_no
  FROM cohort GROUP BY signup),
active AS (
  SELECT c.signup, r.scan_date_id // 100 AS scan_month, count(DISTINCT c.user_id) AS n
  FROM cohort c JOIN fact_receipt r ON r.user_id = c.user_id GROUP BY 1, 2)
SELECT CAST(strftime(m.signup, '%Y%m') AS INT) AS signup_month, CAST(m.month_no AS INT) AS month_no, m.cohort_users,
       coalesce(a.n, 0) AS active_users, coalesce(a.n, 0) / m.cohort_users AS retention
FROM months m LEFT JOIN active a ON a.signup = m.signup
 AND a.scan_month = CAST(strftime(m.signup + to_months(CAST(m.month_no AS INT)), '%Y%m') AS INT)
"""

USER_POINTS_LEDGER_SQL = """
WITH days AS (
  SELECT user_id, points_awarded_date_id, count(DISTINCT receipt_id) AS receipts, sum(points_earned) AS points
  FROM (SELECT DISTINCT * FROM fact_receipt)
  WHERE user_id IS NOT NULL AND points_awarded_date_id IS NOT NULL AND points_earned IS NOT NULL
  GROUP BY ALL)
SELECT *, sum(points) OVER (PARTITION BY user_id ORDER BY points_awarded_date_id) AS balance FROM days
"""

BRAND_PAIRS_SQL = """
WITH held AS (
  SELECT DISTINCT i.receipt_id, b.name
  FROM fact_receipt_item i JOIN dim_brand b ON i.brand_id = b.brand_id
  WHERE b.name IS NOT NULL AND i.receipt_id IN (SELECT receipt_id FROM fact_receipt WHERE receipt_id IS NOT NULL)),
single AS (SELECT name, count(*) AS n FROM held GROUP BY name),
pair AS (
  SELECT x.name AS brand_a, y.name AS brand_b, count(*) AS receipts
  FROM held x JOIN held y ON x.receipt_id = y.receipt_id AND x.name < y.name
  GROUP BY ALL HAVING count(*) >= 5)
SELECT brand_a, brand_b, receipts, receipts / a.n AS share_a, receipts / b.n AS share_b,
       receipts * (SELECT count(DISTINCT receipt_id) FROM held) / (a.n * b.n) AS lift
FROM pair JOIN single a ON a.name = brand_a JOIN single b ON b.name = brand_b
"""
