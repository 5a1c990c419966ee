"""Enforce the declared keys: clean tables in which they hold, and the rejected rows with the reason.

Tables are checked from parents to children, each against the rows its parents have kept,
so a rejected manufacturer takes its brands with it, and a rejected user the receipts and
their lines. A row gets the first outcome that applies:

* ``null_key``: its primary key is NULL
* ``unknown_parent``: a foreign key is set and no kept parent row has it
* ``repeated_key``: another row with the same primary key is kept
* ``kept``

Receipt lines have no primary key, since unbranded lines and a product bought twice are
genuine; only their receipt must be set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptwise.functions.joins import stored_side
from receiptwise.operators.warehouse_checks import FOREIGN_KEYS
from receiptwise.sources import store

OUTCOMES = ("null_key", "unknown_parent", "repeated_key", "kept")
# Parents first. Table -> its key, and whether the key may occur once only.
CHECKED = {
    "dim_date": ("date_id", True),
    "dim_user": ("user_id", True),
    "dim_cpg": ("cpg_id", True),
    "dim_brand": ("brand_id", True),
    "fact_receipt": ("receipt_id", True),
    "fact_receipt_item": ("receipt_id", False),
}


def _with_parent_check(df: DataFrame, key: str, parents: list[tuple[str, DataFrame]]) -> DataFrame:
    """``outcome`` as far as a row's own key and its parents decide it; ``parents`` pairs a column with the kept keys."""
    unknown = F.lit(False)
    for column, keys in parents:
        known = keys.toDF("parent_key").withColumn(f"found_{column}", F.lit(True))
        df = df.join(known, df[column] == known["parent_key"], "left").drop("parent_key")
        unknown = unknown | (F.col(column).isNotNull() & F.col(f"found_{column}").isNull())
    outcome = F.when(F.col(key).isNull(), "null_key").when(unknown, "unknown_parent")
    return df.withColumn("outcome", outcome).drop(*[f"found_{column}" for column, _ in parents])


def _with_repeats(checked: DataFrame, key: str) -> DataFrame:
    """One row of each key keeps an open outcome, the one with the smallest ``row_id``; the others repeat it."""
    firsts = checked.where(F.col("outcome").isNull()).groupBy(key).agg(F.min("row_id").alias("first_row"), F.count(key).alias("n"))
    repeated = stored_side(firsts.where("n > 1").select(key, "first_row"))
    is_repeat = F.col("outcome").isNull() & (F.col("row_id") != F.col("first_row"))
    joined = checked.join(repeated, key, "left")
    return joined.withColumn("outcome", F.when(is_repeat, "repeated_key").otherwise(F.col("outcome"))).select(checked.columns)


def enforce_keys(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the clean tables and, as ``rejected_<table>``, the rejected rows with their ``outcome``, committed together.

    Returns the number of rows per table and outcome, zeros included.
    """
    spark = tables["dim_user"].sparkSession
    version, counts = store.new_version(), []
    clean: dict[str, DataFrame] = {}
    for name, (key, unique) in CHECKED.items():
        parents = [(column, stored_side(clean[parent].select(parent_key)))
                   for table, _, column, parent, parent_key in FOREIGN_KEYS if table == name]
        # Stored with its row numbers, so that every later step sees the same ones.
        checked = f"{root}/checked/{name}/v={version}"
        _with_parent_check(tables[name], key, parents).withColumn("row_id", F.monotonically_increasing_id()).write.parquet(checked)
        judged = spark.read.parquet(checked)
        judged = _with_repeats(judged, key) if unique else judged
        kept = judged.where(F.col("outcome").isNull()).select(tables[name].columns)
        rejected = judged.where(F.col("outcome").isNotNull()).select("outcome", *tables[name].columns)
        clean[name] = spark.read.parquet(store.write_table(name, kept, root, version))
        refused = spark.read.schema(rejected.schema).parquet(store.write_table(f"rejected_{name}", rejected, root, version))
        outcomes = refused.select("outcome").unionByName(clean[name].select(F.lit("kept").alias("outcome")))
        found = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
        grid = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string").join(found, "outcome", "left")
        counts.append(grid.select(F.lit(name).alias("table_name"), "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    store.commit(spark, root, {prefix + name: version for name in CHECKED for prefix in ("", "rejected_")})
    return reduce(DataFrame.unionByName, counts)
