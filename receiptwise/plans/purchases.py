"""Purchases submitted more than once, and the users they link.

The same purchase comes back under another receipt id, often from another user, with its
lines in another order. Receipts are compared within a purchase date by the multiset of
their lines (barcode, price, quantity).

A fingerprint that does not depend on the order of the lines -- their number and the sum of
their hashes -- finds the candidates from one small row per receipt. Only the lines of
candidates are then gathered, one receipt's lines at a time, and compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptwise.plans import load

LINE = ("barcode", "final_price", "quantity_purchased")


def resubmitted_receipts(receipts: DataFrame, items: DataFrame, min_lines: int = 3) -> DataFrame:
    """Groups of two or more receipts with the same purchase date and the same lines.

    Receipts with fewer than ``min_lines`` lines are left out, as short ones agree by chance. A
    header stored twice is one receipt. Returns ``purchase_date_id, first_receipt_id, receipt_ids,
    line_count, users`` and, for further analysis, ``user_ids``.
    """
    headers = receipts.where(F.col("receipt_id").isNotNull() & F.col("purchase_date_id").isNotNull())
    dated = headers.groupBy("receipt_id", "purchase_date_id").agg(F.collect_set("user_id").alias("user_ids"))
    # NULLs hash like absent values, so each column's place is hashed with it.
    line_hash = F.xxhash64(*[F.struct(F.lit(k), c) for k, c in enumerate(LINE)]).cast("decimal(38,0)")
    prints = items.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum(line_hash).alias("line_sum"))
    printed = dated.join(prints.where(F.col("line_count") >= min_lines), "receipt_id").checkpoint(eager=True)
    alike = ["purchase_date_id", "line_count", "line_sum"]
    shared = printed.groupBy(*alike).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    candidates = printed.join(shared, alike, "left_semi").drop("line_sum")

    among = items.join(candidates.select("receipt_id").distinct(), "receipt_id", "left_semi")
    lines = among.groupBy("receipt_id").agg(F.array_sort(F.collect_list(F.struct(*LINE))).alias("lines"))
    groups = candidates.join(lines, "receipt_id").groupBy("purchase_date_id", "line_count", "lines").agg(
        F.array_sort(F.collect_list("receipt_id")).alias("receipt_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("user_ids")))).alias("user_ids"),
    )
    return groups.where(F.size("receipt_ids") > 1).select(
        "purchase_date_id",
        F.col("receipt_ids")[0].alias("first_receipt_id"),
        "receipt_ids",
        "line_count",
        F.size("user_ids").cast("bigint").alias("users"),
        "user_ids",
    )


def merged_facts(drops: list[DataFrame], receipts: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Receipt headers and lines after merging several landing drops as one. Lines come without brands."""
    landing = reduce(DataFrame.unionByName, drops)
    versions = load.receipt_versions(landing).checkpoint(eager=True)
    no_brands = landing.sparkSession.createDataFrame([], "barcode string, brand_id string")
    headers = load.merge_by_key(receipts, load.conform(versions, load.FACT_RECEIPT_SCHEMA), "receipt_id")
    return headers, load.replace_lines(items, versions, load.receipt_lines(versions, no_brands))


def linked_accounts(resubmitted: DataFrame) -> DataFrame:
    """Groups of users who submit the same purchases, directly or through others.

    Takes the rows of :func:`resubmitted_receipts`. Every user starts in a group named by the
    smallest user of their purchases; groups then take the smallest name they touch until none
    changes. Returns ``user_id, group_id, group_users, shared_purchases``.
    """
    purchases = resubmitted.where(F.size("user_ids") > 1).select(
        F.struct("purchase_date_id", "first_receipt_id").alias("purchase"), F.explode("user_ids").alias("user_id")
    ).checkpoint(eager=True)
    groups = purchases.select("user_id", F.col("user_id").alias("group_id")).distinct()
    while True:
        smallest = purchases.join(groups, "user_id").groupBy("purchase").agg(F.min("group_id").alias("group_id"))
        reached = purchases.join(smallest, "purchase").groupBy("user_id").agg(F.min("group_id").alias("group_id"))
        # A user's group also takes over the group that its own name has joined meanwhile, which halves long chains.
        jumped = reached.alias("r").join(reached.alias("n"), F.col("r.group_id") == F.col("n.user_id")).select("r.user_id", "n.group_id")
        after = jumped.checkpoint(eager=True)
        if after.exceptAll(groups).isEmpty():
            break
        groups = after
    sizes = groups.groupBy("group_id").agg(F.count("user_id").alias("group_users"))
    shared = purchases.groupBy("user_id").agg(F.count("purchase").alias("shared_purchases"))
    return groups.join(sizes, "group_id").join(shared, "user_id").select("user_id", "group_id", "group_users", "shared_purchases")
