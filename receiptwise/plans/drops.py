"""Drops that follow one another: loads that keep the newest receipts, and a monthly summary kept up to date.

A drop may export a receipt again in a version older than the one already loaded. The
store therefore keeps, beside the warehouse tables, the version that each receipt was
loaded with (``receipt_version``: change time, file and line). A later drop replaces a
receipt only if its version does not rank lower. Receipts that the warehouse held before
its first drop have no version and give way to any.

Every job writes all tables it changes and commits them together, so a run that stops
half-way leaves the tables as they were, and running a drop again gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.functions.joins import stored_side
from receiptwise.plans import load
from receiptwise.plans.jobs import write_quarantine
from receiptwise.sources import store
from receiptwise.sources.tables import DIM_BRAND_SCHEMA, DIM_CPG_SCHEMA, DIM_USER_SCHEMA, FACT_RECEIPT_ITEM_SCHEMA, FACT_RECEIPT_SCHEMA

VERSION_SCHEMA = "receipt_id string, version struct<dated:boolean,modified:timestamp,file_path:string,line_no:bigint>"
# The tables a drop can change, with the key that tells a changed row from a new one.
DROP_TABLES = {
    "dim_user": "user_id",
    "dim_cpg": "cpg_id",
    "dim_brand": "brand_id",
    "fact_receipt": "receipt_id",
    "fact_receipt_item": "receipt_id",
}


def ranked_versions(landing: DataFrame, known: DataFrame) -> DataFrame:
    """The drop's receipts with their item lists and whether each is ``outdated``: older than the ``known`` version."""
    versions = load.receipt_versions(landing)
    version = F.col("version").cast("struct<dated:boolean,modified:timestamp,file_path:string,line_no:bigint>")
    before = known.withColumnRenamed("version", "known_version")
    ranked = versions.withColumn("version", version).join(before, "receipt_id", "left")
    return ranked.withColumn("outdated", F.coalesce(F.col("version") < F.col("known_version"), F.lit(False))).drop("known_version")


def _change_counts(built: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """How many ids of a drop (``key``, ``outdated``) are new to the stored table, replace its rows, or are outdated."""
    known = stored.select(key).where(F.col(key).isNotNull()).distinct().withColumn("loaded", F.lit(True))
    outdated = F.col("outdated")
    return built.where(F.col(key).isNotNull()).join(known, key, "left").agg(
        F.count_if(F.col("loaded").isNull() & ~outdated).alias("new_ids"),
        F.count_if(F.col("loaded") & ~outdated).alias("replaced_ids"),
        F.count_if(outdated).alias("outdated_ids"),
    )


def _merged(landing: DataFrame, current: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame, dict[str, DataFrame]]:
    """The tables after a drop, its ranked receipts, and the dimension rows built from it."""
    known = current.get("receipt_version", landing.sparkSession.createDataFrame([], VERSION_SCHEMA))
    ranked = ranked_versions(landing, known).checkpoint(eager=True)
    accepted = ranked.where("NOT outdated")
    built = {"dim_user": load.build_dim_user(landing), "dim_cpg": load.build_dim_cpg(landing), "dim_brand": load.build_dim_brand(landing)}
    built = {name: df.checkpoint(eager=True) for name, df in built.items()}
    schemas = {"dim_user": DIM_USER_SCHEMA, "dim_cpg": DIM_CPG_SCHEMA, "dim_brand": DIM_BRAND_SCHEMA}
    merged = {name: load.merge_by_key(load.conform(current[name], schemas[name]), built[name], DROP_TABLES[name]) for name in built}
    lines = load.receipt_lines(accepted, merged["dim_brand"])
    facts = {
        "fact_receipt": (load.conform(current["fact_receipt"], FACT_RECEIPT_SCHEMA), load.conform(accepted, FACT_RECEIPT_SCHEMA)),
        "fact_receipt_item": (load.conform(current["fact_receipt_item"], FACT_RECEIPT_ITEM_SCHEMA), lines),
        "receipt_version": (known, accepted.select("receipt_id", "version")),
    }
    merged |= {name: load.replaced_in_place(name, stored, accepted, new) for name, (stored, new) in facts.items()}
    return merged, ranked, built


def merge_drop(landing: DataFrame, current: dict[str, DataFrame], root: str, drop_no: int) -> DataFrame:
    """Merge one drop into the tables under ``root`` and commit them; returns the report, one row per table.

    ``current`` holds the tables before the drop, and the known receipt versions if there are any. What
    the drop replaces stays stored, so that :func:`revert_drop` can bring it back.
    """
    spark = landing.sparkSession
    write_quarantine(landing, f"{root}/quarantine/drop={drop_no}")
    merged, ranked, built = _merged(landing, current)
    store.keep_versions(spark, root, f"before_drop={drop_no}")
    store.write_tables(spark, merged, root)

    after = store.read_current(spark, root)
    reports = []
    for name, key in DROP_TABLES.items():
        ids = ranked.select(key, "outdated") if key == "receipt_id" else built[name].select(key, F.lit(False).alias("outdated"))
        # Lines come and go with their receipts, and so do their counts.
        counts = _change_counts(ids, current["fact_receipt" if key == "receipt_id" else name], key)
        rows = F.lit(after[name].count()).cast("bigint").alias("rows")
        reports.append(counts.select(F.lit(drop_no).alias("drop_no"), F.lit(name).alias("table_name"), "*", rows))
    report = f"{root}/load_report/drop={drop_no}"
    reduce(DataFrame.unionByName, reports).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def load_successive_drops(drops: list[DataFrame], initial: dict[str, DataFrame], root: str) -> DataFrame:
    """Merge drops one after the other into the warehouse under ``root``, which starts from ``initial``.

    Returns one row per drop and table: how many ids were new, replaced or outdated, and the table's rows afterwards.
    """
    spark = drops[0].sparkSession
    reports = []
    for number, landing in enumerate(drops, start=1):
        current = {**initial, **store.read_current(spark, root)}
        reports.append(merge_drop(landing, current, root, number))
    return reduce(DataFrame.unionByName, reports)


def _changed_ids(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: ``removed_ids`` have rows before and none after, ``restored_ids`` rows after that differ from those before."""
    columns = after.columns
    # Sums of row hashes, in halves that cannot overflow, tell whether an id has the same rows equally often.
    # NULLs are hashed as such, or a value would count the same in any column beside them.
    nulls = [F.col(c).isNull() for c in columns]
    halves = {}
    for seed in range(2):
        digest = F.xxhash64(F.lit(seed), *columns, *nulls)
        halves |= {f"high{seed}": F.shiftright(digest, 32), f"low{seed}": digest.bitwiseAND(F.lit(0xFFFFFFFF))}
    side = lambda df, sign: df.where(F.col(key).isNotNull()).select(
        key, F.lit((sign + 1) // 2).alias("now"), F.lit(sign).alias("more"), *[(part * sign).alias(name) for name, part in halves.items()]
    )
    sums = side(before, -1).unionByName(side(after, 1)).groupBy(key).agg(*[F.sum(c).alias(c) for c in ("now", "more", *halves)])
    differs = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in ("more", *halves)])
    return sums.agg(F.count_if(F.col("now") == 0).alias("removed_ids"), F.count_if((F.col("now") > 0) & differs).alias("restored_ids"))


def revert_drop(drop_no: int, later: list[DataFrame], root: str) -> DataFrame:
    """Take a drop back out of the warehouse under ``root``, as if it had never arrived.

    The tables return to what they were before it, and the ``later`` drops, in their order, are merged
    again, so their versions and brands count as they would have without it. All tables are replaced by
    one commit; reverting again changes nothing. Returns one row per table: ids removed and restored,
    and the rows afterwards.
    """
    spark = SparkSession.active()
    before = store.read_current(spark, root)
    tables = store.read_kept(spark, root, f"before_drop={drop_no}")
    for number, landing in enumerate(later):
        merged, _, _ = _merged(landing, tables)
        # A table written per drop cuts the lineage of the next; only the last ones are committed.
        if number < len(later) - 1:
            version = store.new_version()
            merged = {name: spark.read.parquet(store.write_table(name, df, root, version)) for name, df in merged.items()}
        tables = {**tables, **merged}
    store.write_tables(spark, {name: tables[name] for name in (*DROP_TABLES, "receipt_version") if name in tables}, root)
    after = store.read_current(spark, root)
    reports = [
        _changed_ids(before[name], after[name], key).select(F.lit(name).alias("table_name"), "*", F.lit(after[name].count()).cast("bigint").alias("rows"))
        for name, key in DROP_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- brands by month


def month_sums(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """Receipts, quantity and spend per scan month and brand name, with the counts that keep them up to date.

    ``lines`` counts the joined rows, ``quantities`` and ``amounts`` those that add to a sum. Rows are
    summed per receipt first, so a brand on many lines is spread over its receipts.
    """
    headers = receipts.where(F.col("scan_date_id").isNotNull()).select("receipt_id", F.expr("scan_date_id div 100").cast("int").alias("scan_month"))
    lines = items.select("receipt_id", "brand_id", "quantity_purchased", (F.col("final_price") * F.col("quantity_purchased")).alias("amount"))
    joined = headers.join(lines, "receipt_id").join(brands.select("brand_id", F.col("name").alias("brand_name")), "brand_id")
    per_receipt = joined.groupBy("scan_month", "brand_name", "receipt_id").agg(
        F.sum("quantity_purchased").alias("quantity"),
        F.sum("amount").cast("decimal(38,2)").alias("spend"),
        F.count("quantity_purchased").alias("quantities"),
        F.count("amount").alias("amounts"),
        F.count(F.lit(1)).alias("lines"),
    )
    return _added_up(per_receipt.withColumn("receipts", F.lit(1)))


def _added_up(parts: DataFrame) -> DataFrame:
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return parts.groupBy("scan_month", "brand_name").agg(
        *[total(name).cast("bigint").alias(name) for name in ("receipts", "quantity", "quantities", "amounts", "lines")],
        total("spend").cast("decimal(38,2)").alias("spend"),
    )


def _renamed_brands(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of brands that are new or whose names differ between two brand tables."""
    names = lambda brands, side: brands.groupBy("brand_id").agg(F.array_sort(F.collect_list(F.struct("name"))).alias(side))
    both = names(before, "old").join(names(after, "new"), "brand_id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("brand_id")


def refresh_brand_months(landing: DataFrame, initial: dict[str, DataFrame], root: str) -> DataFrame:
    """Merge a drop's receipts and brands under ``root`` and bring the stored summary per month and brand up to date.

    The summary is built once from the tables as they stand. Afterwards only receipts that the drop
    holds, or that have a line of a brand it renames, are counted: their old values are taken out and
    their new ones put in. Tables and summary are committed together.
    """
    spark = landing.sparkSession
    if "brand_months" not in store.current_versions(spark, root):
        tables = [initial[t] for t in ("fact_receipt", "fact_receipt_item", "dim_brand")]
        store.write_tables(spark, {"brand_months": month_sums(*tables)}, root)
    current = {**initial, **store.read_current(spark, root)}
    receipts, items, brands = (current[t] for t in ("fact_receipt", "fact_receipt_item", "dim_brand"))

    versions = load.receipt_versions(landing).checkpoint(eager=True)
    merged_brands = load.merge_by_key(load.conform(brands, DIM_BRAND_SCHEMA), load.build_dim_brand(landing), "brand_id").checkpoint(eager=True)
    headers = load.conform(versions, FACT_RECEIPT_SCHEMA)
    lines = load.receipt_lines(versions, merged_brands).checkpoint(eager=True)
    dropped = versions.select("receipt_id")
    renamed = items.join(stored_side(_renamed_brands(brands, merged_brands)), "brand_id").select("receipt_id")
    kept = renamed.where(F.col("receipt_id").isNotNull()).distinct().join(dropped, "receipt_id", "left_anti").checkpoint(eager=True)
    touched = kept.unionByName(dropped)

    among = lambda table, ids: table.join(ids, "receipt_id", "left_semi")
    old = month_sums(among(receipts, touched), among(items, touched), brands)
    new = month_sums(
        among(load.conform(receipts, FACT_RECEIPT_SCHEMA), kept).unionByName(headers),
        among(load.conform(items, FACT_RECEIPT_ITEM_SCHEMA), kept).unionByName(lines),
        merged_brands,
    )
    sums = [c for c in old.columns if c not in ("scan_month", "brand_name")]
    taken_out = old.select("scan_month", "brand_name", *[(-F.col(c)).alias(c) for c in sums])
    summary = _added_up(current["brand_months"].unionByName(taken_out).unionByName(new)).where("lines > 0")
    merged = {
        "dim_brand": merged_brands,
        "fact_receipt": load.merge_by_key(load.conform(receipts, FACT_RECEIPT_SCHEMA), headers, "receipt_id"),
        "fact_receipt_item": load.replace_lines(items, dropped, lines),
        "brand_months": summary,
    }
    store.write_tables(spark, merged, root)
    return brand_months_of(spark, root)


def brand_months_of(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary: a sum to which no row has added is NULL."""
    return store.read_current(spark, root)["brand_months"].select(
        "scan_month",
        "brand_name",
        "receipts",
        F.when(F.col("quantities") > 0, F.col("quantity")).alias("quantity"),
        F.when(F.col("amounts") > 0, F.col("spend")).alias("spend"),
    )
