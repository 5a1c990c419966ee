"""Warehouse and landing tables stored as Parquet, one folder per table.

A folder holds ``<name>.parquet`` for each table. The schemas below are the
declared warehouse model; reads keep whatever columns the files carry and let
Catalyst prune to the columns a query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSE_TABLES = ("dim_user", "dim_cpg", "dim_brand", "dim_date", "fact_receipt", "fact_receipt_item")
LANDING_TABLE = "landing_lines"
NEXT_LANDING_TABLE = "landing_lines_next"

# Declared primary keys of the warehouse model.
PRIMARY_KEYS = {
    "dim_user": ["user_id"],
    "dim_cpg": ["cpg_id"],
    "dim_brand": ["brand_id"],
    "dim_date": ["date_id"],
    "fact_receipt": ["receipt_id"],
    "fact_receipt_item": ["receipt_id", "brand_id", "barcode"],
}

DIM_USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("last_login", T.TimestampType()),
        T.StructField("role", T.StringType()),
        T.StructField("sign_up_source", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

DIM_CPG_SCHEMA = T.StructType([T.StructField("cpg_id", T.StringType()), T.StructField("name", T.StringType())])

DIM_BRAND_SCHEMA = T.StructType(
    [
        T.StructField("brand_id", T.StringType()),
        T.StructField("cpg_id", T.StringType()),
        T.StructField("barcode", T.StringType()),
        T.StructField("brand_code", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("top_brand", T.BooleanType()),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

MONEY = T.DecimalType(10, 2)

FACT_RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("purchase_date_id", T.IntegerType()),
        T.StructField("scan_date_id", T.IntegerType()),
        T.StructField("finish_date_id", T.IntegerType()),
        T.StructField("points_awarded_date_id", T.IntegerType()),
        T.StructField("bonus_points_earned", T.IntegerType()),
        T.StructField("bonus_points_earned_reason", T.StringType()),
        T.StructField("points_earned", MONEY),
        T.StructField("purchased_item_count", T.IntegerType()),
        T.StructField("total_spent", MONEY),
        T.StructField("receipt_status", T.StringType()),
    ]
)

FACT_RECEIPT_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.StringType()),
        T.StructField("brand_id", T.StringType()),
        T.StructField("barcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("final_price", MONEY),
        T.StructField("item_price", MONEY),
        T.StructField("quantity_purchased", T.IntegerType()),
        T.StructField("needs_review", T.BooleanType()),
        T.StructField("partner_item_id", T.StringType()),
        T.StructField("prevent_target_gap_points", T.BooleanType()),
        T.StructField("user_flagged_barcode", T.StringType()),
        T.StructField("user_flagged_new_item", T.BooleanType()),
        T.StructField("user_flagged_price", MONEY),
        T.StructField("user_flagged_quantity", T.IntegerType()),
    ]
)

SCHEMAS = {
    "dim_user": DIM_USER_SCHEMA,
    "dim_cpg": DIM_CPG_SCHEMA,
    "dim_brand": DIM_BRAND_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "fact_receipt": FACT_RECEIPT_SCHEMA,
    "fact_receipt_item": FACT_RECEIPT_ITEM_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


class Warehouse:
    """Lazy accessors for the six warehouse tables and the landing lines of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def users(self) -> DataFrame:
        return self.table("dim_user")

    @property
    def cpgs(self) -> DataFrame:
        return self.table("dim_cpg")

    @property
    def brands(self) -> DataFrame:
        return self.table("dim_brand")

    @property
    def dates(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def receipts(self) -> DataFrame:
        return self.table("fact_receipt")

    @property
    def items(self) -> DataFrame:
        return self.table("fact_receipt_item")

    @property
    def landing(self) -> DataFrame:
        return self.table(LANDING_TABLE)

    @property
    def next_landing(self) -> DataFrame:
        return self.table(NEXT_LANDING_TABLE)

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}
