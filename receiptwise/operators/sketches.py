"""Approximate answers for dashboards: sketches instead of exact distinct counts.

Distinct counts use Theta sketches (``theta_sketch_agg``): a sketch is exact
while a group holds fewer distinct values than its nominal entries
(2**lg_nom_entries) and has a relative standard error of about
1/sqrt(2**lg_nom_entries) beyond, so small groups come out exact and large ones
within a fraction of a percent at the default size. Sketches are mergeable, so
Spark aggregates them partially before the shuffle and no group ever needs its
distinct values in one place. Percentiles use ``percentile_approx`` (a
Greenwald-Khanna summary) and always return values present in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptwise.functions.dates import as_of_instant, month_key, month_start_date_id
from receiptwise.plans.business import branded_lines, calendar_has

LG_NOM_ENTRIES = 14


def estimated_distinct(col: str, lg_nom_entries: int = LG_NOM_ENTRIES):
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_nom_entries)).cast("double")


def approx_top_brands_month(
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame,
    dates: DataFrame,
    as_of: dt.datetime | str | None = None,
    top_n: int = 5,
    lg_nom_entries: int = LG_NOM_ENTRIES,
) -> DataFrame:
    """Top brands of the month of ``as_of`` by estimated distinct receipts."""
    first = month_start_date_id(month_key(as_of_instant(as_of)))
    anchor = calendar_has(dates, first)
    scanned = receipts.where((F.col("scan_date_id") >= first) & (F.col("scan_date_id") < first + 100) & anchor)
    rows = branded_lines(scanned.where(F.col("receipt_id").isNotNull()), items, brands, [])
    est = rows.groupBy("brand_name").agg(estimated_distinct("receipt_id", lg_nom_entries).alias("receipt_count"))
    return est.orderBy(F.col("receipt_count").desc(), F.col("brand_name").asc_nulls_last()).limit(top_n)


def approx_brand_user_reach(
    receipts: DataFrame, items: DataFrame, brands: DataFrame, lg_nom_entries: int = LG_NOM_ENTRIES
) -> DataFrame:
    """Estimated distinct buyers per brand group and scan month."""
    r = receipts.where(F.col("scan_date_id").isNotNull() & F.col("user_id").isNotNull())
    rows = branded_lines(r, items, brands, ["scan_date_id", "user_id"])
    month = (F.col("scan_date_id") / 100).cast("int")
    return rows.groupBy(month.alias("scan_month"), "brand_name").agg(
        estimated_distinct("user_id", lg_nom_entries).alias("users")
    )


def approx_spend_percentiles(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt totals per status as stored."""
    spent = receipts.where(F.col("total_spent").isNotNull())
    q = F.percentile_approx("total_spent", [0.5, 0.9, 0.99], accuracy)
    agg = spent.groupBy("receipt_status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    money = "decimal(10,2)"
    return agg.select(
        "receipt_status",
        "n",
        F.col("q")[0].cast(money).alias("p50"),
        F.col("q")[1].cast(money).alias("p90"),
        F.col("q")[2].cast(money).alias("p99"),
    )
