"""Structured Streaming jobs over landing lines and receipt lines.

Lines may arrive in any order and in any batches, and a job may be stopped and
restarted at any point. Progress lives in the query's checkpoint; every output
of a micro-batch is written under that batch's id (or, for per-file state,
rewritten whole with dynamic partition overwrite), so a batch
that is replayed after a failure overwrites its own earlier output instead of
adding to it. Nothing is lost and nothing is counted twice.

* :func:`audit_landing_stream` keeps the findings table of
  :func:`receiptwise.operators.raw_audit.quality_audit`. Rules that look at one
  line are evaluated once per line; the two rules that look across a file (the
  baseline key set of the file's first record, duplicate ids) are recomputed for
  the files a batch touched, from a narrow table of per-record keys, so a late
  line that becomes its file's first record revises that file's findings.
  Finding counts per entity and rule are kept beside the findings.
* :func:`receipt_upsert_stream` stores the receipt versions of every batch and
  sets unusable lines of any file aside; :func:`merged_receipts_of` picks the
  latest version of each receipt, ranked as in the batch builder, so an older
  version arriving late never replaces a newer one.
* :func:`brand_month_receipts_stream` counts distinct receipts per brand and
  scan month with a streaming de-duplication followed by a streaming count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.functions.json import scan_landing
from receiptwise.operators import raw_audit
from receiptwise.plans import load
from receiptwise.session import configure
from receiptwise.sources.ndjson import ndjson_file_stream, number_lines
from receiptwise.sources.store import path_exists
from receiptwise.sources.tables import FACT_RECEIPT_SCHEMA

LANDING_SCHEMA = "file_path string, line_no bigint, line string"
FINDINGS_SCHEMA = "entity string, file string, record_index bigint, rule string, severity string, path string, value string"


def _file_key(col: str = "file_path"):
    return F.xxhash64(F.col(col))


def _dynamic_overwrite(df: DataFrame, path: str, *partition_cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def _kept(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows that a sink has written; a drop without any leaves no files to read a schema from, or no folder."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


class LandingAuditSink:
    """``foreachBatch`` sink that maintains findings and finding counts for a landing stream."""

    def __init__(self, root: str, max_depth: int = 4):
        self.root = root
        self.max_depth = max_depth

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        facts = raw_audit.as_facts(batch, self.max_depth)
        # Findings of single lines: written once under the batch id.
        per_line = raw_audit.line_findings(facts).withColumn("batch", F.lit(batch_id))
        _dynamic_overwrite(per_line, f"{self.root}/line_findings", "batch")
        written = _kept(spark, f"{self.root}/line_findings", per_line.schema).where(F.col("batch") == batch_id)
        counts = written.groupBy("entity", "rule").agg(F.count(F.lit(1)).alias("findings")).withColumn("batch", F.lit(batch_id))
        _dynamic_overwrite(counts, f"{self.root}/line_counts", "batch")
        # Narrow per-record keys, kept per file and batch.
        keys = raw_audit.record_keys(facts).withColumn("file_key", _file_key()).withColumn("batch", F.lit(batch_id))
        _dynamic_overwrite(keys, f"{self.root}/record_keys", "file_key", "batch")
        # Cross-line findings of every touched file, recomputed from all its keys.
        touched = facts.select(_file_key().alias("file_key")).distinct()
        all_keys = _kept(spark, f"{self.root}/record_keys", keys.schema).join(touched, "file_key", "left_semi")
        cross = raw_audit.cross_line_findings(all_keys.drop("file_key", "batch"))
        marker = touched.select(
            F.lit(None).cast("string").alias("entity"), F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("record_index"), F.lit(None).cast("string").alias("rule"),
            F.lit(None).cast("string").alias("severity"), F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("string").alias("value"), "file_key",
        )
        per_file = cross.withColumn("file_key", _file_key("file")).unionByName(marker)
        _dynamic_overwrite(per_file, f"{self.root}/file_findings", "file_key")


def findings_of(spark: SparkSession, root: str) -> DataFrame:
    """The findings table kept by :class:`LandingAuditSink`."""
    line = _kept(spark, f"{root}/line_findings", FINDINGS_SCHEMA)
    cross = _kept(spark, f"{root}/file_findings", FINDINGS_SCHEMA).where(F.col("rule").isNotNull())
    return line.select(*raw_audit.FINDINGS_COLUMNS).unionByName(cross.select(*raw_audit.FINDINGS_COLUMNS))


def finding_counts_of(spark: SparkSession, root: str) -> DataFrame:
    """Findings per (entity, rule), from per-batch and per-file partial counts."""
    line = _kept(spark, f"{root}/line_counts", "entity string, rule string, findings bigint").select("entity", "rule", "findings")
    cross = (
        _kept(spark, f"{root}/file_findings", FINDINGS_SCHEMA)
        .where(F.col("rule").isNotNull())
        .groupBy("entity", "rule")
        .agg(F.count(F.lit(1)).alias("findings"))
    )
    total = line.unionByName(cross).groupBy("entity", "rule").agg(F.sum("findings").cast("bigint").alias("findings"))
    return total.select("entity", "rule", raw_audit.severity_of(F.col("rule")).alias("severity"), "findings")


def _reader(spark: SparkSession, schema, file_glob: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def landing_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing lines as a stream from a folder where Parquet files of lines arrive."""
    return _reader(spark, LANDING_SCHEMA, file_glob, max_files_per_trigger).parquet(source)


def audit_landing_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True, file_glob: str | None = None
):
    """Start the landing audit stream; returns the streaming query."""
    configure(spark)
    writer = landing_stream(spark, source, file_glob).writeStream.foreachBatch(LandingAuditSink(root)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class NdjsonAuditSink(LandingAuditSink):
    """``foreachBatch`` sink for NDJSON files arriving in a folder: numbers each file's lines, then audits them.

    The file source hands every file to exactly one micro-batch, whole, so line
    numbers rebuilt from the batch's splits are the files' own.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        super().__call__(number_lines(batch), batch_id)


def audit_ndjson_stream(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    file_glob: str | None = None,
    recursive: bool = False,
):
    """Start the continuous audit of NDJSON files landing in ``folder``; returns the streaming query."""
    configure(spark)
    writer = ndjson_file_stream(spark, folder, file_glob, recursive).writeStream.foreachBatch(NdjsonAuditSink(root)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- receipt merge


class ReceiptUpsertSink:
    """``foreachBatch`` sink that stores the receipt versions and the unusable lines of each batch.

    A batch writes only folders of its own, so a crash or a replay never touches what
    earlier batches stored, and its cost does not grow with the table.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        lines = scan_landing(batch.select("file_path", "line_no", "line"))
        raw_audit.quarantine(lines).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        versions = load.receipt_versions(lines).drop("item_list")
        versions.write.mode("overwrite").parquet(f"{self.root}/versions/batch={batch_id}")


def receipt_upsert_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True, file_glob: str | None = None
):
    """Start the receipt merge stream over landing lines of all files; returns the streaming query."""
    configure(spark)
    lines = landing_stream(spark, source, file_glob)
    writer = lines.writeStream.foreachBatch(ReceiptUpsertSink(root)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merged_receipts_of(spark: SparkSession, root: str, fact_receipt: DataFrame) -> DataFrame:
    """``fact_receipt`` with every streamed receipt replaced by its latest version."""
    versions = spark.read.parquet(f"{root}/versions").drop("batch")
    fields = F.struct(*[c for c in versions.columns if c not in ("receipt_id", "version")])
    last = versions.groupBy("receipt_id").agg(F.max_by(fields, "version").alias("last"))
    latest = load.conform(last.select("receipt_id", "last.*"), FACT_RECEIPT_SCHEMA)
    return load.merge_by_key(load.conform(fact_receipt, FACT_RECEIPT_SCHEMA), latest, "receipt_id")


# ---------------------------------------------------------------- brand month receipts


def brand_month_receipts_stream(
    spark: SparkSession,
    items_source: str,
    receipts: DataFrame,
    brands: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Running distinct receipts per brand group and scan month as receipt lines stream in.

    The stream of lines is joined to the receipt headers and brands as they
    stand; exact distinct counting is a streaming de-duplication of
    (month, brand, receipt) followed by a streaming count, both kept in the
    checkpoint's state store. The complete result is rewritten each batch.
    """
    configure(spark)
    items = (
        _reader(spark, "receipt_id string, brand_id string", file_glob, None).parquet(items_source).select("receipt_id", "brand_id")
    )
    r = receipts.where(F.col("scan_date_id").isNotNull() & F.col("receipt_id").isNotNull()).select(
        "receipt_id", (F.col("scan_date_id") / 100).cast("int").alias("scan_month")
    )
    b = brands.select("brand_id", F.col("name").alias("brand_name"))
    rows = items.join(r, "receipt_id").join(b, "brand_id")
    counts = rows.dropDuplicates(["scan_month", "brand_name", "receipt_id"]).groupBy("scan_month", "brand_name").count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("scan_month", "brand_name", F.col("count").alias("receipt_count")).write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
