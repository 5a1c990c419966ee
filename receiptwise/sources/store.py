"""A folder of warehouse tables that is replaced all at once.

Layout under ``root``::

    tables/<table>/v=<version>/part-*.parquet   one folder per written table version
    commits/commit=<version>/part-*.parquet      rows (table_name, version), written last

A write first stores every new table version, then writes one commit record
naming the version of every table. Readers follow the newest commit, so a run
that stops half-way leaves only uncommitted folders that nobody reads, and a
rerun simply writes new versions and a new commit. Versions sort by time.

Layout: both fact tables are hash-partitioned by ``receipt_id`` (so a receipt
and its lines land in matching files), then sorted within files --
``fact_receipt`` by (purchase_date_id, scan_date_id), ``fact_receipt_item`` by
(receipt_id, brand_id); dimensions are range-sorted by their key. Sorted files
give Parquet min/max statistics that skip row groups on date-key filters.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.sources.tables import PRIMARY_KEYS

# Table -> (hash-partition columns, sort columns within files). Empty partition
# columns mean a global sort by the sort columns.
LAYOUT = {
    "dim_user": ((), ("user_id",)),
    "dim_cpg": ((), ("cpg_id",)),
    "dim_brand": ((), ("brand_id",)),
    "dim_date": ((), ("date_id",)),
    "fact_receipt": (("receipt_id",), ("purchase_date_id", "scan_date_id")),
    "fact_receipt_item": (("receipt_id",), ("receipt_id", "brand_id")),
    "receipt_version": (("receipt_id",), ("receipt_id",)),
    "landing_lines": ((), ("file_path", "line_no")),
    "landing_lines_next": ((), ("file_path", "line_no")),
}


def new_version() -> str:
    return dt.datetime.now(tz=dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def distributed(name: str, df: DataFrame, partitions: int | None = None) -> DataFrame:
    """A fact table dealt by its partition columns.

    A join by the same columns then leaves the rows where they are, and :func:`laid_out`
    needs no second shuffle.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *LAYOUT[name][0])


def laid_out(name: str, df: DataFrame, partitions: int | None = None) -> DataFrame:
    """The table arranged by its declared distribution and sort keys."""
    by, sort = LAYOUT.get(name, ((), tuple(PRIMARY_KEYS.get(name, df.columns[:1]))))
    if by:
        return distributed(name, df, partitions).sortWithinPartitions(*sort)
    return df.orderBy(*sort)


def table_dir(root: str, name: str, version: str) -> str:
    return f"{root}/tables/{name}/v={version}"


def write_table(name: str, df: DataFrame, root: str, version: str, partitions: int | None = None) -> str:
    path = table_dir(root, name, version)
    laid_out(name, df, partitions).write.mode("overwrite").parquet(path)
    return path


def commit(spark: SparkSession, root: str, versions: dict[str, str], commit_version: str | None = None) -> str:
    """Record the table versions that make up the warehouse from now on."""
    cv = commit_version or new_version()
    rows = [(t, v) for t, v in sorted(versions.items())]
    spark.createDataFrame(rows, "table_name string, version string").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/commits/commit={cv}"
    )
    return cv


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; an unreachable store raises instead of reading as empty."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


class ChangedMeanwhileError(RuntimeError):
    """Raised when another writer has committed since this one read the tables."""


def newest_commit(spark: SparkSession, root: str) -> tuple[str | None, dict[str, str]]:
    """The newest commit with its table versions; (None, {}) when nothing was committed yet."""
    if not path_exists(spark, f"{root}/commits"):
        return None, {}
    commits = spark.read.parquet(f"{root}/commits")
    latest = commits.agg(F.max("commit")).scalar()
    rows = commits.where(F.col("commit") == latest).select("commit", "table_name", "version").collect()
    return (str(rows[0]["commit"]) if rows else None), {r["table_name"]: r["version"] for r in rows}


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Table -> version of the newest commit; empty when nothing was committed yet."""
    return newest_commit(spark, root)[1]


def read_current(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(table_dir(root, t, v)) for t, v in current_versions(spark, root).items()}


def keep_versions(spark: SparkSession, root: str, label: str) -> None:
    """Note the tables as they stand under a label, so that :func:`read_kept` can bring them back."""
    rows = list(current_versions(spark, root).items())
    spark.createDataFrame(rows, "table_name string, version string").coalesce(1).write.mode("overwrite").parquet(f"{root}/kept/{label}")


def read_kept(spark: SparkSession, root: str, label: str) -> dict[str, DataFrame]:
    """The tables as they stood when :func:`keep_versions` noted them."""
    rows = spark.read.parquet(f"{root}/kept/{label}").collect()
    return {r["table_name"]: spark.read.parquet(table_dir(root, r["table_name"], r["version"])) for r in rows}


def write_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    partitions: int | None = None,
    written: dict[str, str] | None = None,
    check: Callable[[dict[str, DataFrame]], None] | None = None,
) -> dict[str, str]:
    """Write new versions of ``tables`` and commit them together with the current versions of the others.

    ``written`` names further tables, stored already, that join the commit. ``check`` gets the new
    tables read back and may raise to leave the old ones in place. A commit made by another writer
    while this one wrote raises too, since its changes would be lost.
    """
    before, versions = newest_commit(spark, root)
    version = new_version()
    paths = {name: write_table(name, df, root, version, partitions) for name, df in tables.items()}
    if check:
        check({name: spark.read.schema(tables[name].schema).parquet(path) for name, path in paths.items()})
    versions |= dict.fromkeys(tables, version) | (written or {})
    if newest_commit(spark, root)[0] != before:
        raise ChangedMeanwhileError(f"the tables in {root} have changed while new ones were written; run the job again")
    commit(spark, root, versions)
    return versions


def save_bucketed(
    tables: dict[str, DataFrame], database: str, location: str, buckets: int = 64
) -> dict[str, str]:
    """Save the tables as catalog tables under ``location``; facts bucketed by ``receipt_id``.

    Both fact tables share the bucket count and key, so a join of receipts and
    their lines read back with ``spark.table`` needs no shuffle: Spark reads the
    bucket spec from the catalog and lines up bucket i with bucket i. Files are
    sorted within buckets by the same keys as :data:`LAYOUT`. Returns table ->
    qualified name. The catalog must be one the cluster keeps (a metastore) for
    the bucket spec to outlive the session.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = {}
    for name, df in tables.items():
        by, sort = LAYOUT.get(name, ((), tuple(PRIMARY_KEYS.get(name, df.columns[:1]))))
        qualified = f"`{database}`.`{name}`"
        if by:
            writer = df.write.bucketBy(buckets, *by).sortBy(*sort)
        else:
            writer = df.orderBy(*sort).write
        writer.mode("overwrite").format("parquet").option("path", f"{location}/{name}").saveAsTable(qualified)
        names[name] = qualified
    return names
