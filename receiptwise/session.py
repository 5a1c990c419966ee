"""Session settings and the shared work folder.

All date logic in this package is defined in UTC, and raw JSON keeps the last
value of a repeated key, so every job pins those two settings on the session it
is given. Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``; a private temporary folder is created only when that
setting is unset on a local master (tests and laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC time and last-key-wins JSON."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "receiptwise") -> SparkSession:
    """A session for local runs and tests: AQE on, UI off, UTC."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The base folder for everything the library writes, the same on every call.

    ``spark.checkpoint.dir`` names it, so a new process over the same cluster finds
    the same folder; on a cluster it must be shared storage. Where the setting is
    absent, a checkpoint folder already set on the session is used, and a private
    temporary folder is created only for a local master.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not named:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            named = tempfile.mkdtemp(prefix="receiptwise-ckpt-")
        sc.setCheckpointDir(named)
        current = sc.getCheckpointDir()
    return (named or current).rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/receiptwise/{purpose}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, purpose: str) -> str:
    """A folder below the shared checkpoint folder that reruns of one job reuse."""
    return f"{checkpoint_dir(spark)}/receiptwise/{purpose}"
