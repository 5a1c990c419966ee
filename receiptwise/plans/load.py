"""Load raw landing records into the warehouse: build, merge and store tables.

Builders turn the records of one entity (files named ``users.json``,
``brands.json`` or ``receipts.json`` in any folder) into warehouse rows with an
explicit target schema. Every field is extracted by its JSON kind, so a string
column takes only JSON strings as written, a boolean only JSON booleans, money
is a JSON number or numeric string rounded half up to two decimals, and dates
are ``{"$date": epoch ms}`` within years 1..9999, in UTC. Records whose
``_id.$oid`` is not a JSON string are dropped.

Versions: for users and brands the record with the greatest
``(file_path, line_no)`` wins; for receipts the greatest ``modifyDate`` wins
(missing lowest), then ``(file_path, line_no)``. Winners are picked with
``max_by`` in a keyed aggregate, which Spark pre-aggregates before the shuffle,
so an id repeated many times never gathers its copies in one place.

Merges replace every stored row whose key appears in the build and keep all
other rows (including rows with a NULL key) exactly as they are; rerunning the
same drop gives the same tables. Anti joins run on non-NULL keys only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.functions.dates import date_key
from receiptwise.functions.json import (
    boolean_value,
    decimal_value,
    epoch_ms_instant,
    int_value,
    landing_records,
    string_value,
)
from receiptwise.sources import store
from receiptwise.sources.tables import (
    DIM_BRAND_SCHEMA,
    DIM_CPG_SCHEMA,
    DIM_DATE_SCHEMA,
    DIM_USER_SCHEMA,
    FACT_RECEIPT_ITEM_SCHEMA,
    FACT_RECEIPT_SCHEMA,
)

Extract = Callable[[Column], Column]


def _date_id(v: Column) -> Column:
    return date_key(epoch_ms_instant(v))


# Target column -> (JSON key, extractor). The builders select exactly these
# columns and cast them to the declared warehouse schema.
USER_FIELDS: dict[str, tuple[str, Extract]] = {
    "active": ("active", boolean_value),
    "created_date": ("createdDate", epoch_ms_instant),
    "last_login": ("lastLogin", epoch_ms_instant),
    "role": ("role", string_value),
    "sign_up_source": ("signUpSource", string_value),
    "state": ("state", string_value),
}

BRAND_FIELDS: dict[str, tuple[str, Extract]] = {
    "cpg_id": ("cpgId", string_value),
    "barcode": ("barcode", string_value),
    "brand_code": ("brandCode", string_value),
    "category": ("category", string_value),
    "category_code": ("categoryCode", string_value),
    "name": ("name", string_value),
    "top_brand": ("topBrand", boolean_value),
}

RECEIPT_FIELDS: dict[str, tuple[str, Extract]] = {
    "user_id": ("userId", string_value),
    "purchase_date_id": ("purchaseDate", _date_id),
    "scan_date_id": ("dateScanned", _date_id),
    "finish_date_id": ("finishedDate", _date_id),
    "points_awarded_date_id": ("pointsAwardedDate", _date_id),
    "bonus_points_earned": ("bonusPointsEarned", int_value),
    "bonus_points_earned_reason": ("bonusPointsEarnedReason", string_value),
    "points_earned": ("pointsEarned", decimal_value),
    "purchased_item_count": ("purchasedItemCount", int_value),
    "total_spent": ("totalSpent", decimal_value),
    "receipt_status": ("rewardsReceiptStatus", string_value),
}

ITEM_FIELDS: dict[str, tuple[str, Extract]] = {
    "barcode": ("barcode", string_value),
    "description": ("description", string_value),
    "final_price": ("finalPrice", decimal_value),
    "item_price": ("itemPrice", decimal_value),
    "quantity_purchased": ("quantityPurchased", int_value),
    "needs_review": ("needsReview", boolean_value),
    "partner_item_id": ("partnerItemId", string_value),
    "prevent_target_gap_points": ("preventTargetGapPoints", boolean_value),
    "user_flagged_barcode": ("userFlaggedBarcode", string_value),
    "user_flagged_new_item": ("userFlaggedNewItem", boolean_value),
    "user_flagged_price": ("userFlaggedPrice", decimal_value),
    "user_flagged_quantity": ("userFlaggedQuantity", int_value),
}


def entity_records(landing: DataFrame, file_name: str) -> DataFrame:
    """Records of files named ``file_name`` (any folder) that carry a string ``_id.$oid``."""
    name = F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1)
    return landing_records(landing.where(name == file_name)).where(F.col("oid_string").isNotNull())


def _fields(members: Column, fields: dict[str, tuple[str, Extract]]) -> list[Column]:
    return [extract(F.element_at(members, F.lit(key))).alias(col) for col, (key, extract) in fields.items()]


def conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _latest(df: DataFrame, key: str, order: Column, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, order).alias("v"))
        .select(key, *[F.col(f"v.{c}").alias(c) for c in value_cols])
    )


def _position() -> Column:
    return F.struct(F.col("file_path"), F.col("line_no"))


def build_dim_user(landing: DataFrame) -> DataFrame:
    """The user dimension from ``users.json`` records, one row per user id."""
    r = entity_records(landing, "users.json")
    rows = r.select(F.col("oid_string").alias("user_id"), _position().alias("pos"), *_fields(F.col("members"), USER_FIELDS))
    return conform(_latest(rows, "user_id", F.col("pos"), list(USER_FIELDS)), DIM_USER_SCHEMA)


def build_dim_brand(landing: DataFrame) -> DataFrame:
    """The brand dimension from ``brands.json`` records, one row per brand id."""
    r = entity_records(landing, "brands.json")
    rows = r.select(F.col("oid_string").alias("brand_id"), _position().alias("pos"), *_fields(F.col("members"), BRAND_FIELDS))
    return conform(_latest(rows, "brand_id", F.col("pos"), list(BRAND_FIELDS)), DIM_BRAND_SCHEMA)


def build_dim_cpg(landing: DataFrame) -> DataFrame:
    """The manufacturer dimension from the ``cpgId`` / ``cpgName`` fields of brands records."""
    r = entity_records(landing, "brands.json")
    m = F.col("members")
    rows = r.select(
        string_value(F.element_at(m, F.lit("cpgId"))).alias("cpg_id"),
        string_value(F.element_at(m, F.lit("cpgName"))).alias("name"),
    ).where(F.col("cpg_id").isNotNull())
    return conform(rows.groupBy("cpg_id").agg(F.max("name").alias("name")), DIM_CPG_SCHEMA)


def receipt_versions(landing: DataFrame, with_items: bool = True) -> DataFrame:
    """Winning version per receipt id: header columns, its item list (variant) on request, and the version rank."""
    r = entity_records(landing, "receipts.json")
    m = F.col("members")
    modified = epoch_ms_instant(F.element_at(m, F.lit("modifyDate")))
    version = F.struct(modified.isNotNull(), F.coalesce(modified, F.lit(0).cast("timestamp")), F.col("file_path"), F.col("line_no"))
    rows = r.select(
        F.col("oid_string").alias("receipt_id"),
        version.alias("version"),
        *_fields(m, RECEIPT_FIELDS),
        F.element_at(m, F.lit("rewardsReceiptItemList")).alias("item_list"),
    )
    carried = [*RECEIPT_FIELDS, *(["item_list"] if with_items else []), "version"]
    return _latest(rows, "receipt_id", F.col("version"), carried)


def build_fact_receipt(landing: DataFrame) -> DataFrame:
    """Receipt headers from ``receipts.json`` records: the latest version per receipt id."""
    return conform(receipt_versions(landing, with_items=False), FACT_RECEIPT_SCHEMA)


def barcode_lookup(brands: DataFrame) -> DataFrame:
    """Barcode -> the smallest brand id carrying it (one row per barcode)."""
    return brands.where(F.col("barcode").isNotNull()).groupBy("barcode").agg(F.min("brand_id").alias("brand_id"))


def build_fact_receipt_item(landing: DataFrame, brands: DataFrame) -> DataFrame:
    """Receipt lines of the latest version per receipt id."""
    return receipt_lines(receipt_versions(landing), brands)


def receipt_lines(versions: DataFrame, brands: DataFrame) -> DataFrame:
    """Receipt lines from the item lists of receipt versions, with brands attached by barcode.

    Elements that are not JSON objects are skipped; items without a known
    barcode keep a NULL brand.
    """
    elements = versions.select("receipt_id", F.explode(F.col("item_list").try_cast("array<variant>")).alias("item"))
    objects = elements.select("receipt_id", F.col("item").try_cast("map<string,variant>").alias("m")).where(
        F.col("m").isNotNull()
    )
    items = objects.select("receipt_id", *_fields(F.col("m"), ITEM_FIELDS))
    # Lines without a barcode match nothing; spread over other keys they do not meet in one task.
    spread_nulls = F.coalesce("barcode", F.concat(F.lit("no barcode "), F.pmod(F.xxhash64("receipt_id", "description"), F.lit(4096))))
    lookup = barcode_lookup(brands).withColumnRenamed("barcode", "join_key")
    with_brand = items.withColumn("join_key", spread_nulls).join(lookup, "join_key", "left").drop("join_key")
    return conform(with_brand, FACT_RECEIPT_ITEM_SCHEMA)


def merge_by_key(stored: DataFrame, built: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is NULL or absent from ``built``, kept as they are, plus every built row."""
    built_keys = built.select(key).where(F.col(key).isNotNull()).distinct()
    kept_null = stored.where(F.col(key).isNull())
    kept = stored.where(F.col(key).isNotNull()).join(built_keys, key, "left_anti")
    cols = stored.columns
    return reduce(lambda a, b: a.unionByName(b), [kept_null.select(*cols), kept.select(*cols), built.select(*cols)])


def upsert_users(landing: DataFrame, users: DataFrame) -> DataFrame:
    return merge_by_key(conform(users, DIM_USER_SCHEMA), build_dim_user(landing), "user_id")


def upsert_brands(landing: DataFrame, brands: DataFrame, cpgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged brands, merged manufacturers)."""
    merged_brands = merge_by_key(conform(brands, DIM_BRAND_SCHEMA), build_dim_brand(landing), "brand_id")
    merged_cpgs = merge_by_key(conform(cpgs, DIM_CPG_SCHEMA), build_dim_cpg(landing), "cpg_id")
    return merged_brands, merged_cpgs


def upsert_receipts(landing: DataFrame, receipts: DataFrame) -> DataFrame:
    return merge_by_key(conform(receipts, FACT_RECEIPT_SCHEMA), build_fact_receipt(landing), "receipt_id")


def upsert_receipt_items(landing: DataFrame, items: DataFrame, merged_brands: DataFrame) -> DataFrame:
    """Replace the lines of every receipt in the drop; keep the lines of all other receipts.

    A receipt in the drop whose latest version has no item list ends with no lines.
    """
    return replace_lines(items, build_fact_receipt(landing), build_fact_receipt_item(landing, merged_brands))


def replace_lines(items: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored lines without those of the receipts in ``headers``, plus ``lines``."""
    stored = conform(items, FACT_RECEIPT_ITEM_SCHEMA)
    kept_null = stored.where(F.col("receipt_id").isNull())
    replaced = headers.select("receipt_id").distinct()
    kept = stored.where(F.col("receipt_id").isNotNull()).join(replaced, "receipt_id", "left_anti")
    cols = stored.columns
    return kept_null.select(*cols).unionByName(kept.select(*cols)).unionByName(lines.select(*cols))


def replaced_in_place(name: str, stored: DataFrame, replaced: DataFrame, new: DataFrame) -> DataFrame:
    """A fact table for the store: ``stored`` without the receipts in ``replaced``, plus the ``new`` rows.

    Both are dealt as the store keeps them before the old rows are taken out, so each row is shuffled once.
    """
    both = stored.withColumn("is_new", F.lit(False)).unionByName(new.select(*stored.columns, F.lit(True).alias("is_new")))
    ids = replaced.select(F.col("receipt_id").alias("replaced_id")).hint("shuffle_hash")
    is_old = (F.col("receipt_id") == F.col("replaced_id")) & ~F.col("is_new")
    # An anti join would be moved ahead of the dealing, and the rows shuffled for each.
    return store.distributed(name, both).join(ids, is_old, "left").where("replaced_id IS NULL").select(*stored.columns)


def drop_change_summary(landing: DataFrame, users: DataFrame, brands: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per entity: distinct ids in the drop, how many are new or already loaded, repeated, or without an id."""
    targets = {"users": (users, "user_id"), "brands": (brands, "brand_id"), "receipts": (receipts, "receipt_id")}
    name = F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1)
    parts = []
    for entity, (table, key) in targets.items():
        recs = landing_records(landing.where(name == f"{entity}.json"))
        per_id = recs.groupBy(F.col("oid_string").alias("id")).agg(F.count(F.lit(1)).alias("copies"))
        known = table.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct()
        flagged = per_id.join(known.withColumn("loaded", F.lit(True)), "id", "left")
        has_id = F.col("id").isNotNull()
        stats = flagged.agg(
            F.count_if(has_id).alias("ids"),
            F.count_if(has_id & F.col("loaded").isNull()).alias("new_ids"),
            F.count_if(has_id & (F.col("copies") > 1)).alias("repeated_ids"),
            F.coalesce(F.sum(F.when(~has_id, F.col("copies"))), F.lit(0)).cast("bigint").alias("records_without_id"),
        )
        parts.append(
            stats.select(
                F.lit(entity).alias("entity"),
                "ids",
                "new_ids",
                (F.col("ids") - F.col("new_ids")).alias("loaded_ids"),
                "repeated_ids",
                "records_without_id",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def build_dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The calendar: one row per day from ``start`` to ``end`` inclusive (dates or ISO strings).

    ``date_id`` is yyyymmdd, ``day_of_week`` is ISO (Monday = 1) and weekends are
    Saturday and Sunday. Days are generated with ``spark.range`` over day
    numbers, so the rows are spread over partitions rather than built in one row.
    """
    first = dt.date.fromisoformat(str(start))
    last = dt.date.fromisoformat(str(end))
    epoch = dt.date(1970, 1, 1)
    days = spark.range((first - epoch).days, (last - epoch).days + 1)
    d = F.date_add(F.lit(epoch), F.col("id").cast("int"))
    iso_weekday = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        iso_weekday.alias("day_of_week"),
        (iso_weekday >= 6).alias("is_weekend"),
    )


def calendar_for(receipts: DataFrame) -> DataFrame:
    """The calendar covering, in whole years, every date key the receipts carry."""
    keys = ("purchase_date_id", "scan_date_id", "finish_date_id", "points_awarded_date_id")
    years = receipts.select(F.explode(F.array(*[(F.col(k) / 10000).cast("int") for k in keys])).alias("y"))
    bounds = years.where(F.col("y").isNotNull()).agg(F.min("y").alias("lo"), F.max("y").alias("hi")).first()
    spark = receipts.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], DIM_DATE_SCHEMA)
    return build_dim_date(spark, f"{bounds['lo']:04d}-01-01", f"{bounds['hi']:04d}-12-31")
