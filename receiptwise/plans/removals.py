"""Rows that leave the warehouse for good: old receipts move to an archive, closed accounts are erased.

Both jobs write all tables anew and replace them with one commit, so a run that stops
half-way changes nothing, and running a finished one again removes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.functions.joins import MOST_BROADCAST_ROWS, stored_side
from receiptwise.functions.json import scan_landing, string_value
from receiptwise.plans.load import build_dim_user
from receiptwise.sources import store
from receiptwise.sources.tables import LANDING_TABLE, NEXT_LANDING_TABLE

FACTS = ("fact_receipt", "fact_receipt_item")
ARCHIVE = "archived_"


class IncompleteErasureError(RuntimeError):
    """Raised when an erased id is still found in the tables that were to replace the old ones."""


def without(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among ``ids``; those with a NULL key stay, and never meet in one task."""
    kept = table.where(F.col(key).isNotNull()).join(ids, key, "left_anti")
    return kept.unionByName(table.where(F.col(key).isNull()))


def without_receipts(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a fact table whose receipt is not among ``ids``, on their way to the store.

    The join deals the rows by receipt id, as the store keeps them, so they are shuffled once.
    """
    return table.join(ids, "receipt_id", "left_anti")


# ---------------------------------------------------------------- archive


def archive_receipts(initial: dict[str, DataFrame], root: str, keep_from: int) -> DataFrame:
    """Move receipts last scanned before ``keep_from`` (yyyymmdd), with their lines, out of the fact tables.

    Every run adds its own archive tables, with a folder per scan month; :func:`archived` reads them all.
    Receipts without a scan date, rows without a receipt id and lines of unknown receipts stay. Returns
    the receipts, header rows and lines moved per scan month.
    """
    spark = initial["fact_receipt"].sparkSession
    current = {**initial, **store.read_current(spark, root)}
    last_scans = current["fact_receipt"].where(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(F.max("scan_date_id").alias("last_scan"))
    month = F.expr("last_scan div 100").cast("int").alias("scan_month")
    old = last_scans.where(F.col("last_scan") < keep_from).select("receipt_id", month).checkpoint(eager=True)

    # Hashing the narrow side spares the fact tables a sort, which spills when they are large.
    by_hash = old if old.count() <= MOST_BROADCAST_ROWS else old.hint("shuffle_hash")
    moved, archives = {}, {}
    run = store.new_version()
    for name in FACTS:
        rows = current[name].join(by_hash, "receipt_id").select(*current[name].columns, "scan_month")
        path = store.table_dir(root, f"{ARCHIVE}{run}_{name}", run)
        # By range, so that a large month is written by several tasks and a small one to one file.
        rows.repartitionByRange("scan_month", "receipt_id").write.partitionBy("scan_month").parquet(path)
        moved[name] = spark.read.schema(rows.schema).parquet(path)
        if not moved[name].isEmpty():
            archives[f"{ARCHIVE}{run}_{name}"] = run
    if archives:
        remaining = {name: without_receipts(current[name], by_hash.select("receipt_id")) for name in FACTS}
        store.write_tables(spark, remaining, root, written=archives)

    headers = moved["fact_receipt"].groupBy("scan_month").agg(
        F.countDistinct("receipt_id").alias("receipts"), F.count(F.lit(1)).alias("header_rows")
    )
    lines = moved["fact_receipt_item"].groupBy("scan_month").agg(F.count(F.lit(1)).alias("line_rows"))
    return headers.join(lines, "scan_month", "left").select(
        "scan_month", "receipts", "header_rows", F.coalesce("line_rows", F.lit(0)).alias("line_rows")
    )


def archived(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All archived rows of a fact table with their ``scan_month``; None when nothing was archived."""
    runs = [df for table, df in store.read_current(spark, root).items() if table.startswith(ARCHIVE) and table.endswith(f"_{name}")]
    return reduce(DataFrame.unionByName, runs) if runs else None


# ---------------------------------------------------------------- erasure


def _mentions(landing: DataFrame) -> DataFrame:
    """The ids that each landing line is about, without its text: one narrow row per line.

    ``text_hash`` tells lines apart that share a file and number. ``own_ids`` are the ``_id`` and
    ``_id.$oid`` of a record; ``quoted`` is every text between double quotes of a line that is none.
    """
    scanned = scan_landing(landing, keep_text=True)
    member = lambda name: F.element_at("members", F.lit(name))
    oid = string_value(F.element_at(member("_id").try_cast("map<string,variant>"), F.lit("$oid")))
    pieces = F.split("line", '"')
    quoted = F.when(F.size(pieces) > 2, F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0))))
    return scanned.select(
        "file_path", "line_no", F.xxhash64("line").alias("text_hash"), "entity", "is_object",
        oid.alias("oid"), F.array(oid, string_value(member("_id"))).alias("own_ids"),
        string_value(member("userId")).alias("user_id"), F.when(~F.col("is_object"), F.array_distinct(quoted)).alias("quoted"),
    )


LINE_KEY = ["file_path", "line_no", "text_hash"]


def _lines_about(mentions: DataFrame, users: DataFrame, receipts: DataFrame) -> DataFrame:
    """Keys of the lines that name one of the users or receipts."""
    is_user, is_receipt = (F.col("is_object") & (F.col("entity") == e) for e in ("users", "receipts"))
    named = lambda rows, ids: mentions.where(rows).select(*LINE_KEY, F.explode(ids).alias("id"))
    user_ids, receipt_ids = users.toDF("id"), receipts.toDF("id")
    found = [
        named(is_user, F.col("own_ids")).join(user_ids, "id", "left_semi"),
        named(is_receipt, F.array("user_id")).join(user_ids, "id", "left_semi"),
        named(is_receipt, F.col("own_ids")).join(receipt_ids, "id", "left_semi"),
        named(~F.col("is_object"), F.col("quoted")).join(user_ids.union(receipt_ids), "id", "left_semi"),
    ]
    return reduce(DataFrame.unionByName, found).select(LINE_KEY).distinct()


def erase_users(initial: dict[str, DataFrame], root: str) -> DataFrame:
    """Erase the users whom the newest landing drop reports as inactive, from the warehouse and both drops.

    With them go their receipts and lines, the landing records of either, and unreadable landing lines
    that hold one of these ids in double quotes. The new tables are searched again before they replace
    the old ones: an id still found raises. Returns the rows removed and left per table.
    """
    spark = initial["dim_user"].sparkSession
    names = ("dim_user", *FACTS, LANDING_TABLE, NEXT_LANDING_TABLE)
    stored = store.read_current(spark, root)
    current = {name: stored.get(name, initial.get(name)) for name in names}
    drops = (LANDING_TABLE, NEXT_LANDING_TABLE)
    mentions = {name: _mentions(current[name]).checkpoint(eager=True) for name in drops}

    users = stored_side(build_dim_user(current[NEXT_LANDING_TABLE]).where("NOT active").select("user_id"))
    owned = [current["fact_receipt"].select("user_id", "receipt_id")]
    owned += [m.where("is_object AND entity = 'receipts'").select("user_id", F.col("oid").alias("receipt_id")) for m in mentions.values()]
    receipts = reduce(DataFrame.unionByName, owned).where("receipt_id IS NOT NULL").join(users, "user_id", "left_semi")
    receipts = stored_side(receipts.select("receipt_id").distinct())

    new = {
        "dim_user": without(current["dim_user"], users, "user_id"),
        "fact_receipt": without_receipts(without(current["fact_receipt"], users, "user_id"), receipts),
        "fact_receipt_item": without_receipts(current["fact_receipt_item"], receipts),
    }
    for name in drops:
        about = stored_side(_lines_about(mentions[name], users, receipts))
        lines = current[name].withColumn("text_hash", F.xxhash64("line"))
        new[name] = lines.join(about, LINE_KEY, "left_anti").select(current[name].columns)

    def check(written: dict[str, DataFrame]) -> None:
        left = {
            "dim_user": written["dim_user"].join(users, "user_id", "left_semi"),
            "fact_receipt": written["fact_receipt"].join(users, "user_id", "left_semi"),
            "fact_receipt_item": written["fact_receipt_item"].join(receipts, "receipt_id", "left_semi"),
            **{name: _lines_about(_mentions(written[name]), users, receipts) for name in drops},
        }
        found = [name for name, rows in left.items() if not rows.isEmpty()]
        if found:
            raise IncompleteErasureError(f"erased ids are still in {', '.join(found)}; the tables were not replaced")

    before = {name: current[name].count() for name in names}
    store.write_tables(spark, new, root, check=check)
    after = {name: df.count() for name, df in store.read_current(spark, root).items() if name in names}
    report = [(name, before[name] - after[name], after[name]) for name in names]
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")
